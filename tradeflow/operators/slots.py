"""Telling without a shuffle which rows may have one of many keys.

Keys are hashed into numbered slots, and the slots in use are one bit each. That
is small enough to broadcast where the keys are not: a byte for each of them.
Other keys can share a slot, so this fits work that stays right when it takes in
a few rows more than it has to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import stored

# At this many slots a key, about one key in eight is taken for another one at most.
SLOTS_PER_KEY = 8


class KeySlots:
    """The slots of column ``key`` of ``keys``. NULL is a key like any other."""

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        self._slots = max(keys.count(), 1) * SLOTS_PER_KEY
        bucket = F.bitmap_bucket_number("slot")
        # All slots of a bitmap come to one task, so that none is sent in pieces.
        placed = keys.select(self._slot().alias("slot")).select("slot", bucket.alias("bucket")).repartition("bucket")
        self._marks = stored(placed.groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))

    def _slot(self) -> F.Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._slots)) + 1

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        place = F.bitmap_bit_position(self._slot())
        byte = F.substr(F.col("__bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
        marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1
        marks = self._marks.select(F.col("bucket").alias("__bucket"), F.col("bits").alias("__bits"))
        return df.join(F.broadcast(marks), (F.bitmap_bucket_number(self._slot()) == F.col("__bucket")) & marked, how)

    def inside(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose key shares a slot with one of the keys: all rows with
        such a key and a few others. The same keys are inside in every table."""
        return self._match(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """All other rows of ``df``."""
        return self._match(df, "left_anti")
