"""Cutting lineage into the cluster's shared checkpoint folder.

Reliable checkpoints are written under the folder named by
``spark.checkpoint.dir`` (read from the session), so a lost executor never
loses a result that later stages depend on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set it from ``spark.checkpoint.dir``
    when only the configuration names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return the stored copy."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, rows_in_group: int | None = None) -> DataFrame:
    """``df`` written as Parquet into the shared checkpoint folder and read
    back, so later jobs neither recompute it nor depend on one executor. Unlike
    a checkpoint it is compressed, read by column, and carries nothing of the
    plan that made it, which matters in loops. The files stay until that folder
    is cleared.

    Spark writes and reads a whole row group, up to 4096 rows, at a time. Rows of
    megabytes need a small ``rows_in_group``, or a task holds its whole file."""
    spark = df.sparkSession
    path = f"{shared_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    writer = df.write
    if rows_in_group:
        writer = writer.option("parquet.block.row.count.limit", rows_in_group)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
