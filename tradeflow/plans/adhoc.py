"""Ad hoc access to the published datasets.

* :func:`table_context` describes each published dataset (schema and three
  sample rows) for whoever writes SQL against them.
* :func:`read_only_query` runs a caller's SQL only if it is a single query
  that writes nothing. The text must pass :func:`query_gate` and Spark's
  own parser must read it as a query (``DESCRIBE QUERY``); anything else is
  refused before ``spark.sql`` can run a command.

The gate stops write statements; it is not a sandbox (a query can still read
files by path or call reflective functions).
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import query_gate, statement_body
from ..sources import catalog, store
from ..sources.tables import SOURCE_NAMES
from . import exposure, keywords, metrics, parties

# Published datasets and the layer each lives in, in publishing order.
PUBLISHED = (
    ("shipment_parties", catalog.HARMONIZED),
    ("imports_party_metrics", catalog.ANALYTICS),
    ("flat_imports_events", catalog.HARMONIZED),
    ("imports_product_catalog", catalog.ANALYTICS),
    ("supplier_product_catalog", catalog.ANALYTICS),
)

SAMPLE_ROWS = 3

# Stored tables that hold the rows of a view, so that samples need not compute it.
STORED_ROWS = {"shipment_parties": (catalog.ANALYTICS, metrics.METRICS_TABLE)}

DEFAULT_QUERY = (
    "SELECT port_of_unlading, count(*) AS shipments, sum(estimated_shipment_value) AS total_value "
    "FROM shipment_parties GROUP BY port_of_unlading"
)


class RefusedQuery(ValueError):
    """The SQL text is not a single read-only query."""


def publish_datasets(spark: SparkSession, source_dir: str) -> set[tuple[str, str]]:
    """Register the sources and make every published dataset available:
    views are (re)published, stored tables are built when missing or when their
    present version comes from another source. Return the ``(layer, name)`` of the
    tables built."""
    catalog.register_sources(spark, source_dir)
    parties.publish_shipment_parties(spark)
    exposure.publish_disruption_exposure(spark)
    builders = (
        (catalog.ANALYTICS, metrics.METRICS_TABLE, lambda: metrics.refresh_shipment_metrics(spark)),
        (
            catalog.HARMONIZED,
            keywords.IMPORT_CATALOG,
            lambda: keywords.reload_import_keywords(spark, catalog.raw_table(spark, "imports")),
        ),
        (
            catalog.HARMONIZED,
            keywords.SUPPLIER_CATALOG,
            lambda: keywords.reload_supplier_keywords(spark, catalog.raw_table(spark, "suppliers")),
        ),
    )
    built = set()
    for layer, name, build in builders:
        if not store.built_from(spark, layer, name, source_dir):
            build()
            store.remember_source(spark, layer, name, source_dir)
            built.add((layer, name))
    return built


def expose_for_queries(spark: SparkSession, built: Collection[tuple[str, str]] = ()) -> None:
    """Let ad hoc SQL name each published dataset without its layer. A view whose
    rows are in one of the tables just ``built`` is read from there, so that its
    query does not run a second time."""
    for name, layer in PUBLISHED:
        rows = spark.table(catalog.qualified(layer, name))
        if STORED_ROWS.get(name) in built:
            rows = spark.table(catalog.qualified(*STORED_ROWS[name])).select(*rows.columns)
        rows.createOrReplaceTempView(name)


def _describe(spark: SparkSession, name: str, layer: str, sample_rows: int) -> DataFrame:
    df = spark.table(catalog.qualified(layer, name))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    stored = spark.table(catalog.qualified(*STORED_ROWS[name])).select(*df.columns) if name in STORED_ROWS else df
    samples = stored.limit(sample_rows).select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    return samples.agg(F.collect_list("j").alias("sample_rows")).select(
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(ddl).alias("schema_ddl"),
        "sample_rows",
    )


def table_context(spark: SparkSession, tables=PUBLISHED, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per ``(name, layer)`` in ``tables``: column count, 'name type'
    schema and up to ``sample_rows`` sample rows as JSON objects."""
    parts = [_describe(spark, name, layer, sample_rows) for name, layer in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_read_only(spark: SparkSession, sql: str) -> str:
    """The statement body of ``sql`` if it is one read-only query; raises
    :class:`RefusedQuery` otherwise."""
    gate = spark.sql("SELECT :text AS text", args={"text": sql}).select(query_gate("text"))
    if not gate.first()[0]:
        raise RefusedQuery("only a single read-only query may run")
    body = statement_body(sql)
    try:
        spark.sql(f"DESCRIBE QUERY {body}")
    except Exception as err:
        if "PARSE" in type(err).__name__.upper() or "PARSE_SYNTAX" in str(err):
            raise RefusedQuery(f"not a query Spark can parse: {err}") from err
        raise
    return body


def read_only_query(spark: SparkSession, sql: str, built: Collection[tuple[str, str]] = ()) -> DataFrame:
    """Run ``sql`` over the published datasets if it only reads. ``built`` names the
    stored tables that are known to be as new as the views."""
    expose_for_queries(spark, built)
    return spark.sql(check_read_only(spark, sql))


# ---------------------------------------------------------------- jobs


def register_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw sources and report name, column count and row count."""
    names = catalog.register_sources(spark, source_dir, names=SOURCE_NAMES)
    return catalog.source_report(spark, names)


def table_context_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema and three sample rows of every published dataset."""
    publish_datasets(spark, source_dir)
    return table_context(spark)


def read_only_query_job(spark: SparkSession, source_dir: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    """Run a caller's SQL over the published datasets if it only reads."""
    return read_only_query(spark, sql, publish_datasets(spark, source_dir))
