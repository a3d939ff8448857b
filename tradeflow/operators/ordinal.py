"""Zero-based positions over a total order, computed without a single-partition
window.

The rows are range-partitioned and sorted by the order (a random tie-breaker
spreads rows with equal keys over partitions, so a heavily repeated key cannot
pile up in one task), then written once as a checkpoint so positions stay
fixed if a task is retried. Within each partition a running sum gives local
offsets; the per-partition totals (one row per partition) give each
partition's starting offset and are broadcast back.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import cut_lineage

_PID = "__ordinal_partition"
_POS = "__ordinal_row"
_WEIGHT = "__ordinal_weight"


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "index",
    weight: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add column ``name``: the number of slots taken by all rows before this
    one in ``order``. Each row takes ``weight`` slots (default 1). Rows equal
    under ``order`` are placed in arbitrary order among themselves.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    staged = df.withColumn(_WEIGHT, w).orderBy(*order, F.rand(seed))
    tagged = cut_lineage(
        staged.withColumn(_PID, F.spark_partition_id()).withColumn(
            _POS, F.monotonically_increasing_id()
        )
    )
    running = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum(_WEIGHT).over(running), F.lit(0)))
    totals = tagged.groupBy(_PID).agg(F.sum(_WEIGHT).alias("__total"))
    # One row per partition: small by construction.
    starts = totals.withColumn(
        "__start",
        F.coalesce(
            F.sum("__total").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(_PID, "__start")
    return (
        local.join(F.broadcast(starts), _PID, "inner")
        .withColumn(name, (F.col("__start") + F.col("__local")).cast("long"))
        .drop(_PID, _POS, _WEIGHT, "__local", "__start")
    )
