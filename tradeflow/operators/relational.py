"""Relational building blocks shared by the datasets.

They are written to survive skewed keys: "latest row per key" and "first row
per key" are an aggregate (partially combined before the shuffle) joined back
on the key and the extreme value, rather than a window over each key, so a key
that holds a large share of the rows is never sorted inside one task; adaptive
execution splits such a key on the join side.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import stored
from .sizing import broadcast_if_small


def null_safe_match(pairs) -> Column:
    """NULL-safe equality of each ``(left name, right name)`` pair; the names
    must be distinct across the two joined sides."""
    return reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(y)) for x, y in pairs])


def rows_at_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    largest: bool = True,
    keep_all_null: bool = True,
) -> DataFrame:
    """Every row whose ``value`` equals the greatest (or least) non-NULL
    ``value`` of its ``keys`` group, NULL keys grouping together.

    Ties and repeated rows all survive. A group whose values are all NULL keeps
    all its rows when ``keep_all_null`` (``rank() = 1`` with NULLs last) and
    none otherwise. Computed as an aggregate plus a join, not a window.
    """
    agg = F.max if largest else F.min
    tmp = [f"__key{i}" for i in range(len(keys))]
    tops = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tmp)]).agg(
        agg(value).alias("__top")
    )
    cond = null_safe_match(list(zip(keys, tmp)))
    if keep_all_null:
        cond = cond & F.col(value).eqNullSafe(F.col("__top"))
    else:
        cond = cond & (F.col(value) == F.col("__top"))
    return df.join(tops, cond, "inner").select(*df.columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, nulls_first: bool = False
) -> DataFrame:
    """Rows carrying their key's greatest ``version`` (ties kept).

    By default a NULL version ranks lowest, so an undated row never wins over
    a dated one. With ``nulls_first`` a NULL version ranks highest: a key with
    any NULL version keeps exactly its NULL-version rows.
    """
    if not nulls_first:
        return rows_at_extreme(df, keys, version, largest=True)
    tmp = [f"__key{i}" for i in range(len(keys))]
    tops = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tmp)]).agg(
        F.max(version).alias("__top"),
        F.max(F.col(version).isNull()).alias("__undated"),
    )
    keep = F.when(F.col("__undated"), F.col(version).isNull()).otherwise(
        F.col(version) == F.col("__top")
    )
    return (
        df.join(tops, null_safe_match(list(zip(keys, tmp))), "inner")
        .where(keep)
        .select(*df.columns)
    )


def childless_keys(df: DataFrame, parent: str, child: str) -> DataFrame:
    """Parents (NULL forming one group) none of whose rows has a non-NULL child."""
    return (
        df.groupBy(parent)
        .agg(F.count(child).alias("__children"))
        .where(F.col("__children") == 0)
        .select(parent)
    )


def match_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys``; NULL keys never match. Multiplicity kept."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return left.where(present).join(right.where(present), list(keys), "inner")


def with_key_in(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is among ``keys`` ("left_semi") or not ("left_anti").

    ``keys`` is mostly an aggregate, already partitioned by the key. The
    null-safe match makes Spark shuffle both sides all the same, which lets
    adaptive execution split a key that holds a large share of the rows.
    """
    return df.join(keys.select(F.col(key).alias("__key")), F.col(key).eqNullSafe(F.col("__key")), how)


def without_keys(df: DataFrame, taken: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are in no row of ``taken``. Unless
    ``null_safe``, a NULL matches nothing, so rows with one stay.

    Only keys are compared. When few of them are left, as after an upsert, they are
    broadcast, and the whole rows are not shuffled.
    """
    tmp = [f"__key{i}" for i in range(len(keys))]
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    own = df.select(*keys).distinct()
    others = taken.select(*[F.col(k).alias(t) for k, t in zip(keys, tmp)]).distinct()
    if null_safe:
        free = own.join(others, null_safe_match(list(zip(keys, tmp))), "left_anti")
    else:
        free = own.where(present).join(others, [F.col(k) == F.col(t) for k, t in zip(keys, tmp)], "left_anti")
    side, _ = broadcast_if_small(stored(free.select(*[F.col(k).alias(t) for k, t in zip(keys, tmp)])))
    kept = df.join(side, null_safe_match(list(zip(keys, tmp))), "left_semi")
    return kept if null_safe else kept.unionByName(df.where(~present))


def match_on_parent(
    left: DataFrame, right: DataFrame, parent: str, child: str
) -> DataFrame:
    """For non-NULL parents whose ``left`` rows all lack ``child``, pair every
    left row of the parent with every right row of the parent, whatever the
    right row's child. The left child column is kept, the right one dropped."""
    parents = childless_keys(left, parent, child).where(F.col(parent).isNotNull())
    chosen = with_key_in(left.where(F.col(child).isNull()), parents, parent)
    # Only right rows of those parents can pair; drop the rest before the
    # join's shuffle.
    partners = with_key_in(right.drop(child), parents, parent)
    return chosen.join(partners, parent, "inner")


def union_distinct(frames: Iterable[DataFrame]) -> DataFrame:
    """Set union by column name (duplicates removed)."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def duplicate_groups(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows (NULL equal to NULL) that occur more than once, with their count."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
