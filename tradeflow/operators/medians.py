"""Exact medians per group, for groups of any size.

Spark's exact percentile keeps all values of a group in one task. Here the
values of all groups are sorted over the cluster, and the ones in the middle of
their group are picked by position.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordinal import with_ordinal


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the median of their non-NULL ``value``; of an even number of
    values the mean of the middle two. Rows with a NULL key are left out."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*keys, value)])
    counted = df.where(present).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    placed = with_ordinal(counted, [F.col(c) for c in (*keys, value)], name="__at", weight=F.col("__n"))
    groups = placed.groupBy(*keys).agg(F.min("__at").alias("__first"), F.sum("__n").alias("__size"))
    place = F.col("__at") - F.col("__first")

    def holds(middle: str):
        at = F.expr(middle)
        return ((place <= at) & (at < place + F.col("__n"))).cast("int")

    taken = placed.join(groups, list(keys)).withColumn("__taken", holds("(__size - 1) div 2") + holds("__size div 2"))
    middle = taken.where("__taken > 0").groupBy(*keys)
    return middle.agg((F.sum(F.col(value) * F.col("__taken")) / 2).alias(name))
