"""Global shuffle into equal shards: a two-pass external shuffle.

Pass one scatters the records uniformly over buckets that fit in memory, by a
seeded hash. Pass two loads one bucket at a time, shuffles it (Fisher-Yates)
and writes it. Read one after the other, the buckets are a random order of all
records, which is then dealt to the shards in turn, so their record counts
differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from .tables import stored

BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    records: DataFrame, shards: int = 8, seed: int = 11, size: str = "size", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``document`` (a struct of the input's columns), ``shard`` and ``slot``
    (gapless from 0 in every shard) for every input row.

    ``size`` names the column with a record's bytes. Repeated rows are separate
    records and are scattered like any others; nulls in any column are allowed;
    an empty table gives an empty result. The shuffled buckets are written to
    the shared checkpoint folder before positions are counted.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    total = records.agg(F.sum(size)).first()[0] or 0
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(tasks, -(-int(total) // bucket_bytes))
    scattered = records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("document"),
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
    ).withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    def shuffled(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; the draw restores a fixed one first.
        bucket = bucket.take(pa.array(np.argsort(bucket.column("draw").to_numpy(), kind="stable")))
        number = bucket.column("bucket")[0].as_py()
        order = np.random.default_rng([seed, number]).permutation(bucket.num_rows)
        bucket = bucket.select(["document", "bucket"]).take(pa.array(order))
        return bucket.append_column("place", pa.array(np.arange(bucket.num_rows)))

    schema = scattered.select("document", "bucket").schema.add("place", "long")
    written = stored(scattered.groupBy("bucket").applyInArrow(shuffled, schema))
    # One row per bucket, so that the records need no further shuffle.
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        written.groupBy(F.col("bucket").alias("of"))
        .count()
        .select("of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    starts, _ = broadcast_if_small(stored(starts))
    position = F.col("start") + F.col("place")
    return written.join(starts, F.col("bucket") == F.col("of")).select(
        "document",
        (position % shards).cast("int").alias("shard"),
        F.expr(f"(start + place) div {shards}").alias("slot"),
    )


def document_shards_job(spark, source_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal document counts."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size")
    )
    return shuffle_into_shards(documents).select(
        "document.doc_id",
        "document.size",
        F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
