"""Layered catalog: raw sources, harmonized datasets and analytics tables.

Layers are catalog databases. Raw sources are exposed as views over their
files, unchanged, so every published view and stored table reads them through
the catalog and Catalyst sees one plan from scan to result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import OPTIONAL_SOURCE_NAMES, REQUIRED_COLUMNS, SOURCE_NAMES, require_columns, snake_case, source_path

RAW = "raw"
HARMONIZED = "harmonized"
ANALYTICS = "analytics"
LAYERS = (RAW, HARMONIZED, ANALYTICS)


def quote(identifier: str) -> str:
    """Back-quote one identifier part for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(layer: str, name: str) -> str:
    return f"{quote(layer)}.{quote(name)}"


def ensure_layers(spark: SparkSession) -> None:
    """Create the raw, harmonized and analytics databases if they are missing."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(layer)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def register_source(spark: SparkSession, layer: str, name: str, location: str, fmt: str = "parquet") -> None:
    """Expose the files at ``location`` as view ``layer.name``, columns unchanged."""
    loc = location.replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(layer, name)} AS SELECT * FROM {fmt}.`{loc}`"
    )


def register_sources(spark: SparkSession, source_dir: str, names=SOURCE_NAMES, optional=OPTIONAL_SOURCE_NAMES) -> list[str]:
    """Create the layers and expose each source of ``source_dir`` in the raw layer.

    Required sources must exist and carry their required columns; the optional
    auxiliary sources are registered as found when present. Registering again
    replaces the earlier views. Returns the registered names in order.
    """
    ensure_layers(spark)
    registered = []
    for name in list(names) + [n for n in optional if n not in names]:
        path = source_path(source_dir, name)
        if name not in names and not path_exists(spark, path):
            continue
        register_source(spark, RAW, name, path)
        # Display names ("Product Headline") stay as they are in the view.
        found = spark.table(qualified(RAW, name))
        require_columns(found.toDF(*map(snake_case, found.columns)), REQUIRED_COLUMNS.get(name, ()), name)
        registered.append(name)
    return registered


def raw_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(qualified(RAW, name))


def source_report(spark: SparkSession, names) -> DataFrame:
    """One row per registered source: its name, column count and row count,
    computed in one Spark job over all sources."""
    parts = []
    for name in names:
        df = raw_table(spark, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source_name"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.col("row_count").cast("bigint"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_view(spark: SparkSession, layer: str, name: str, sql: str) -> DataFrame:
    """Create or replace persistent view ``layer.name`` from SQL text over
    catalog tables, and return it as a DataFrame."""
    ensure_layers(spark)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(layer, name)} AS {sql}")
    return spark.table(qualified(layer, name))
