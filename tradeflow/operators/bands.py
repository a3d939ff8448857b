"""Date-band join: facts whose date lies within a few days of an anchor date.

A band join has no equality key, and Spark would plan it as a nested loop.
Instead each anchor is expanded into the calendar days of its band (at most
``before + after + 1`` rows per anchor) and joined on the day, an equi-join.

The facts side is first reduced to the days any band covers, with a
semi-join against the distinct band days. That set is bounded by the calendar,
not by the data, so it is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sizing import broadcast_if_small

BAND_DAY = "__band_day"

# Parts that each day's facts are split into when the anchors are not broadcast.
DAY_PARTS = 16


def band_days(anchor_date: Column, before: int = 1, after: int = 1) -> Column:
    """The calendar days from ``before`` days before to ``after`` days after."""
    d = F.to_date(anchor_date)
    return F.explode(F.sequence(F.date_sub(d, before), F.date_add(d, after)))


def expand_anchors(anchors: DataFrame, anchor: str, before: int = 1, after: int = 1) -> DataFrame:
    """One row per anchor row and day of its band, in column ``__band_day``."""
    return anchors.where(F.col(anchor).isNotNull()).withColumn(
        BAND_DAY, band_days(F.col(anchor), before, after)
    )


def date_band_join(
    anchors: DataFrame,
    facts: DataFrame,
    anchor: str,
    fact_day: Column,
    before: int = 1,
    after: int = 1,
    distinct_facts: bool = False,
) -> DataFrame:
    """Pairs of an anchor row and a fact row whose ``fact_day`` lies from
    ``before`` days before to ``after`` days after the anchor's calendar date,
    both ends included. NULL dates never match.

    With ``distinct_facts`` the facts are de-duplicated after the band filter,
    so only facts that can match are shuffled for the distinct. The expanded
    anchors are broadcast when they measure small; otherwise the join shuffles
    on the day and one of ``DAY_PARTS`` parts of its facts, because there are
    few days and all of them are heavy.
    """
    expanded = expand_anchors(anchors, anchor, before, after)
    days = expanded.select(BAND_DAY).distinct()
    keyed = facts.withColumn(BAND_DAY, fact_day)
    candidates = keyed.join(F.broadcast(days), BAND_DAY, "left_semi")
    if distinct_facts:
        candidates = candidates.distinct()
    side, small = broadcast_if_small(expanded)
    if small:
        return side.join(candidates, BAND_DAY, "inner").drop(BAND_DAY)
    side = side.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1))))
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(DAY_PARTS)).cast("int")
    return side.join(candidates.withColumn("__part", part), [BAND_DAY, "__part"], "inner").drop(BAND_DAY, "__part")
