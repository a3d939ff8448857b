"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a share of the corpus' words by its weight. What a share
exceeds the source's own words by is made up with whole repeats; the remaining
budget is filled with a subset of its documents whose lengths add up to it as
exactly as they can. Documents are counted by exact length, so the subset is
first found in those counts (a proportional part of each length, then bounded
knapsack for the rest) and only then drawn among the documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# Budgets up to this many words are fitted exactly by dynamic programming.
EXACT_WORDS = 65_536

# Documents of one length are drawn in parts of about this many.
_PART_ROWS = 1_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def knapsack(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take, at most ``available``, so that their sum
    is the largest possible one up to ``budget``."""
    taken = np.zeros(len(lengths), np.int64)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    last = np.zeros(budget + 1, np.int32)
    items: list[tuple[int, int]] = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= budget) & (available > 0)):
        left, copies = min(int(available[i]), budget // int(lengths[i])), 1
        while left and not reached[budget]:
            copies = min(copies, left)
            left -= copies
            weight = copies * int(lengths[i])
            new = reached[:-weight] & ~reached[weight:]
            reached[weight:] |= new
            last[weight:][new] = len(items)
            items.append((int(i), copies))
            copies *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = items[last[at]]
        taken[i] += copies
        at -= copies * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int, exact: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take for a sum near ``budget``."""
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.random.default_rng(seed).permutation(len(lengths)).tolist():
        more = min(int(counts[i] - taken[i]), max(0, left - exact) // int(lengths[i])) if lengths[i] else 0
        taken[i] += more
        left -= more * int(lengths[i])
    rest = (lengths * (counts - taken))[lengths <= left].sum()
    if rest <= left:  # everything that fits
        return np.where(lengths <= left, counts, taken)
    return taken + knapsack(lengths, counts - taken, left)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``, one
    row per source. Shares follow the weights; none exceeds ``most`` times its
    source, and the excess goes to the others by weight. In the end every
    source has the smaller of its cap and ``level * weight`` for one level.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(table, ((F.row_number().over(named) - 1) % len(weights)).cast("int")))
    full = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = full.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    # The level is that of the first source it does not fill; beyond it, the
    # same formula gives smaller values.
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("final", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    size: str = "size",
    identifier: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 5,
) -> DataFrame:
    """``document`` (a struct of the input's columns), ``source_size``,
    ``target`` and ``copies`` (how often the mix takes the document, from 0)
    for every input row.

    Weights go to the sources in code-point order, a null source last, and
    repeat. Documents of equal length are drawn by a seeded hash of their id,
    so runs agree; rows with the same id are drawn in any order. Documents
    without words are never repeated. An empty table gives an empty result.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(identifier)).alias("draw"),
    )
    lengths = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, most)
    named = targets.withColumnRenamed("source", "name")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        whole = int(target // total) if total else 0
        budget = int(round(target - whole * total))
        extra = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), budget, seed) if budget > 0 else 0
        return group.assign(whole=whole if total else 1, extra=extra)

    plans = stored(
        lengths.join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            plan, "source string, size long, n long, source_size long, target double, whole int, extra long"
        )
    ).select(F.col("source").alias("name"), F.col("size").alias("length"), "n", "source_size", "target", "whole", "extra")
    parts = F.ceil(F.col("n") / _PART_ROWS)
    drawn = rows.join(
        plans, F.col("source").eqNullSafe(F.col("name")) & F.col("size").eqNullSafe(F.col("length"))
    ).withColumn("part", F.when((F.col("extra") > 0) & (F.col("extra") < F.col("n")), F.pmod("draw", parts)))
    settled = drawn.where("part is null").withColumn("chosen", F.col("extra") > 0)
    contested = drawn.where("part is not null")
    # Of the contested lengths, whole parts are taken up to the one where the
    # count runs out; only there does the order of the draws decide.
    keys = ["source", "size", "part"]
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.join(
            plans.where("extra > 0 and extra < n"),
            F.col("source").eqNullSafe(F.col("name")) & F.col("size").eqNullSafe(F.col("length")),
        )
        .groupBy("source", "size", F.pmod("draw", parts).alias("part"))
        .count()
        .withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .select(*[F.col(k).alias(f"{k}_of") for k in keys], "start")
    )
    on = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw"))
    ranked = contested.withColumn("place", place).join(starts, on)
    ranked = ranked.withColumn("chosen", F.col("start") + F.col("place") <= F.col("extra"))
    out = ["document", "source_size", "target", (F.col("whole") + F.col("chosen").cast("int")).alias("copies")]
    return settled.select(*out).unionAll(ranked.select(*out))


def source_mix_job(spark, source_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words
    that the mix takes of it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mix_sources(stored(documents))
    return mixed.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (F.col("document.size") * F.col("copies")).alias("taken"),
    )
