"""Broadcast only what is measured to be small.

:func:`broadcast_if_small` measures a side with one aggregate job (row count
and the bytes of its values) and marks it for broadcast only under a byte
limit; above the limit the side is returned unchanged and the join shuffles,
with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ceiling for a measured broadcast side when the session sets none (Spark's
# own default threshold).
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

# Per-row overhead assumed on top of the value bytes (row header, hash table).
ROW_OVERHEAD_BYTES = 48


def _value_bytes(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: value bytes plus a per-row overhead."""
    per_row = F.lit(ROW_OVERHEAD_BYTES)
    for f in df.schema.fields:
        per_row = per_row + _value_bytes(f)
    total = df.agg(F.sum(per_row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (``-1`` disables
    broadcasting), defaulting to Spark's 10 MB."""
    conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if conf is None:
        return DEFAULT_BROADCAST_BYTES
    text = str(conf).strip().lower()
    units = {"k": 1024, "m": 1024**2, "g": 1024**3}
    text = text.removesuffix("b")
    scale = units.get(text[-1:], 1)
    number = text[:-1] if text[-1:] in units else text
    try:
        return int(float(number) * scale)
    except ValueError:
        return DEFAULT_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` measures under ``max_bytes``,
    otherwise ``(df, False)`` so the join shuffles."""
    limit = broadcast_limit(df) if max_bytes is None else max_bytes
    if limit >= 0 and measured_bytes(df) <= limit:
        return F.broadcast(df), True
    return df, False
