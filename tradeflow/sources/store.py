"""Stored tables that are replaced only once their new contents are complete.

Each write goes to a fresh version folder inside the layer database's
location; only after the write has committed is the catalog table pointed at
it (``ALTER TABLE ... SET LOCATION``). A failed write therefore leaves the
previous table readable and unchanged. Earlier version folders are left in
place for the operator's retention policy; nothing here deletes data.

One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import ensure_layers, qualified, quote


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{name}")


def layer_location(spark: SparkSession, layer: str) -> str:
    ensure_layers(spark)
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def new_version_path(spark: SparkSession, layer: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{layer_location(spark, layer)}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def point_table_at(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Make catalog table ``layer.name`` read the Parquet files at ``path``."""
    ensure_layers(spark)
    target = qualified(layer, name)
    loc = path.replace("'", "\\'")
    if table_exists(spark, layer, name):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{loc}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
    else:
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{loc}'")


def _describe(spark: SparkSession, layer: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(layer, name)}").collect()
    return {r[0]: r[1] for r in rows if r[0]}


def remember_source(spark: SparkSession, layer: str, name: str, source_dir: str) -> None:
    """Note on ``layer.name`` that its present version was built from ``source_dir``."""
    built = f"{_describe(spark, layer, name)['Location']} from {source_dir}".replace("'", "\\'")
    spark.sql(f"ALTER TABLE {qualified(layer, name)} SET TBLPROPERTIES ('built' = '{built}')")


def built_from(spark: SparkSession, layer: str, name: str, source_dir: str) -> bool:
    """Whether the present version of ``layer.name`` is noted as built from ``source_dir``."""
    if not table_exists(spark, layer, name):
        return False
    noted = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(layer, name)}").collect()}
    return noted.get("built") == f"{_describe(spark, layer, name)['Location']} from {source_dir}"


def bind_partitioned_table(
    spark: SparkSession, layer: str, name: str, schema: T.StructType, partition: str, partition_type: str, base: str
) -> tuple[str, bool]:
    """Make ``layer.name`` an external Parquet table partitioned by
    ``partition`` whose base location is ``base``; return its qualified name
    and whether it was (re-)created, i.e. has no partitions yet. A table of that name bound to another base (another source's state)
    is re-registered; being external, dropping its catalog entry leaves all
    files in place. A managed table of that name is refused."""
    ensure_layers(spark)
    table = qualified(layer, name)
    base = base.rstrip("/")
    if table_exists(spark, layer, name):
        info = _describe(spark, layer, name)
        if info.get("Location", "").rstrip("/").removeprefix("file:") == base.removeprefix("file:"):
            return table, False
        if info.get("Type", "").upper() != "EXTERNAL":
            raise ValueError(f"{layer}.{name} exists and is not an external table; refusing to replace it")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    loc = base.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({columns}, {quote(partition)} {partition_type}) USING parquet "
        f"PARTITIONED BY ({quote(partition)}) LOCATION '{loc}'"
    )
    return table, True


def ensure_table(spark: SparkSession, layer: str, name: str, schema: T.StructType) -> DataFrame:
    """Create ``layer.name`` as an empty table with ``schema`` if it is missing."""
    if not table_exists(spark, layer, name):
        path = new_version_path(spark, layer, name)
        spark.createDataFrame([], schema).write.parquet(path)
        point_table_at(spark, layer, name, path)
    return spark.table(qualified(layer, name))


def write_version(spark: SparkSession, df: DataFrame, layer: str, name: str) -> tuple[str, int]:
    """Write ``df`` to a new version folder of ``layer.name``, without pointing the
    table at it; return the folder and the number of rows."""
    observed = Observation(f"{layer}_{name}_version")
    path = new_version_path(spark, layer, name)
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return path, int(observed.get["rows"])


def view_text(spark: SparkSession, layer: str, name: str) -> str:
    """The query behind view ``layer.name``."""
    return _describe(spark, layer, name)["View Text"]


def switch_together(
    spark: SparkSession, tables: dict[tuple[str, str], str], views: dict[tuple[str, str], str]
) -> None:
    """Point existing tables at new folders and give existing views new queries,
    all or none: if a step fails, those before it are taken back."""
    before = [(point_table_at, key, _describe(spark, *key)["Location"]) for key in tables]
    before += [(_replace_view, key, view_text(spark, *key)) for key in views]
    steps = [(point_table_at, key, path) for key, path in tables.items()]
    steps += [(_replace_view, key, sql) for key, sql in views.items()]
    done = 0
    try:
        for step, key, value in steps:
            done += 1
            step(spark, *key, value)
    except Exception:
        for step, key, value in before[:done]:
            step(spark, *key, value)
        raise


def _replace_view(spark: SparkSession, layer: str, name: str, sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(layer, name)} AS {sql}")


def replace_table(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write ``df`` as the new contents of ``layer.name`` and return the stored table.

    The rows are written once to a new version folder; the table switches to
    it only after the write succeeded.
    """
    path = new_version_path(spark, layer, name)
    df.write.parquet(path)
    point_table_at(spark, layer, name, path)
    return spark.table(qualified(layer, name))


def replace_table_counted(
    spark: SparkSession, df: DataFrame, layer: str, name: str
) -> tuple[DataFrame, int]:
    """:func:`replace_table`, also returning the number of rows written,
    counted while writing (no second pass)."""
    observed = Observation(f"{layer}_{name}_rows")
    stored = replace_table(spark, df.observe(observed, F.count(F.lit(1)).alias("rows")), layer, name)
    return stored, int(observed.get["rows"])


def stored_row_count(spark: SparkSession, layer: str, name: str) -> int:
    return spark.table(qualified(layer, name)).count()
