"""Shipment metrics: unit price and weight in pounds on every shipment-party
row, stored as ``analytics.imports_party_metrics``.

A refresh computes the rows from the shipment-parties view, counts them while
they are written (an observed metric, not a second pass), and switches the
table to the new rows only after the write is complete. An upsert replaces,
NULL-safely, every key group of the stored table that the new rows carry and
keeps the rest.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import parse_double
from ..functions.metrics import kg_to_pounds, price_per_unit, register_functions
from ..operators.lineage import stored
from ..operators.relational import without_keys
from ..operators.sizing import broadcast_if_small
from ..sources import catalog, store
from ..sources.tables import BILL_KEY, read_source
from .parties import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    SHIPMENT_PARTIES_COLUMNS,
    publish_shipment_parties,
    shipment_parties_sql,
)

METRICS_TABLE = "imports_party_metrics"

PRICE = "m_price_per_manifest_quantity_unit"
POUNDS = "m_total_weight_in_pounds"
UPDATED_AT = "meta_updated_at"

# Declared schema of the stored metrics table, in column order.
METRICS_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DoubleType()
            if c in NUMBER_COLUMNS
            else T.DateType()
            if c in DATE_COLUMNS or c == "actual_date_of_arrival"
            else T.StringType(),
            True,
        )
        for c in SHIPMENT_PARTIES_COLUMNS
    ]
    + [
        T.StructField(PRICE, T.DoubleType(), True),
        T.StructField(POUNDS, T.DoubleType(), True),
        T.StructField(UPDATED_AT, T.TimestampType(), True),
    ]
)

METRICS_COLUMNS = tuple(f.name for f in METRICS_SCHEMA.fields)


@dataclass
class RefreshResult:
    """Outcome of one refresh: the dataset, 'ok' or 'failed', the number of
    rows stored and the stored table."""

    dataset: str
    status: str
    row_count: int | None
    rows: DataFrame | None = None


def add_metrics(shipment_parties: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Shipment parties plus unit price, weight in pounds (every weight read as
    kilograms) and the audit time (now unless given), in the declared column
    order."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    rows = shipment_parties.withColumns(
        {
            PRICE: price_per_unit("estimated_shipment_value", "manifest_quantity"),
            POUNDS: kg_to_pounds("total_weight"),
            UPDATED_AT: F.lit(as_of).cast("timestamp"),
        }
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields])


def upsert_rows(target: DataFrame, source: DataFrame, keys=BILL_KEY, null_safe: bool = True) -> DataFrame:
    """Every source row, plus every target row whose key has no source row.

    Keys match NULL-safely by default, and a matched key's target rows are
    replaced as a whole group, so running again with the same source gives the
    same rows.
    """
    return without_keys(target, source, keys, null_safe).unionByName(source.select(*target.columns))


def merge_as_written(target: DataFrame, source: DataFrame, keys=BILL_KEY) -> DataFrame:
    """A merge matching on plain equality of every key column: a matched target
    row takes the values of each source row of its key, unmatched source rows
    are inserted, and other target rows stay. Rows with a NULL key part never
    match, so they are inserted again on every run.

    What comes of a source row is therefore the row itself, once for each target
    row of its key and at least once."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    source = stored(source.select(*target.columns))
    repeated = target.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("__times")).where("__times > 1")
    side, _ = broadcast_if_small(stored(repeated))
    times = F.sequence(F.lit(1).cast("long"), F.coalesce("__times", F.lit(1)))
    taken = source.join(side, list(keys), "left").withColumn("__time", F.explode(times)).select(*target.columns)
    return without_keys(target, source, keys, null_safe=False).unionByName(taken)


def store_metrics(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, int]:
    """Create the metrics table if missing, replace its contents with ``rows``
    once they are written, and return the stored table and its row count,
    counted during the write."""
    store.ensure_table(spark, catalog.ANALYTICS, METRICS_TABLE, METRICS_SCHEMA)
    return store.replace_table_counted(spark, rows, catalog.ANALYTICS, METRICS_TABLE)


def refresh_shipment_metrics(spark: SparkSession, as_of: dt.datetime | None = None) -> RefreshResult:
    """Rebuild the metrics table from the published shipment-parties view."""
    rows = add_metrics(publish_shipment_parties(spark), as_of)
    stored, n = store_metrics(spark, rows)
    return RefreshResult(METRICS_TABLE, "ok", n, stored)


def earlier_metrics(spark: SparkSession, before: dt.date, as_of: dt.datetime) -> DataFrame:
    """Metrics over the filings made before ``before`` (a past state)."""
    day = before.isoformat()
    imp = f"(SELECT * FROM {catalog.qualified(catalog.RAW, 'imports')} WHERE run_date < DATE'{day}')"
    par = f"(SELECT * FROM {catalog.qualified(catalog.RAW, 'party')} WHERE run_date < DATE'{day}')"
    return add_metrics(spark.sql(shipment_parties_sql(imp, par)), as_of)


def upsert_shipment_metrics(spark: SparkSession, fresh: DataFrame, null_safe: bool = True) -> DataFrame:
    """Upsert ``fresh`` metric rows into the stored table and return it. They are
    computed once: both their keys and the rows come from one written copy."""
    fresh = stored(fresh)
    store.ensure_table(spark, catalog.ANALYTICS, METRICS_TABLE, METRICS_SCHEMA)
    current = spark.table(catalog.qualified(catalog.ANALYTICS, METRICS_TABLE))
    merged = upsert_rows(current, fresh, null_safe=null_safe)
    return store.replace_table(spark, merged, catalog.ANALYTICS, METRICS_TABLE)


def preview(metrics: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of bill key and both metrics, in a total order."""
    cols = ["master_bill_of_lading_number", "house_bill_of_lading_number", PRICE, POUNDS]
    return metrics.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


# ---------------------------------------------------------------- per-filing metrics


def price_per_unit_frame(imports: DataFrame) -> DataFrame:
    return imports.select(
        "run_date",
        *BILL_KEY,
        price_per_unit(parse_double("estimated_shipment_value"), parse_double("manifest_quantity")).alias(
            "price_per_unit"
        ),
    )


def weight_in_pounds_frame(imports: DataFrame) -> DataFrame:
    return imports.select(
        "run_date",
        *BILL_KEY,
        "total_weight_unit",
        kg_to_pounds(parse_double("total_weight")).alias("weight_in_pounds"),
    )


def sql_functions_frame(spark: SparkSession) -> DataFrame:
    """Both metrics through the SQL functions, over the registered imports."""
    register_functions(spark)
    value = parse_double("estimated_shipment_value")
    quantity = parse_double("manifest_quantity")
    weight = parse_double("total_weight")
    imports = spark.table(catalog.qualified(catalog.RAW, "imports"))
    return imports.select(
        "run_date",
        *BILL_KEY,
        F.call_function("price_per_manifest", value, quantity).alias("price_per_unit"),
        F.call_function("kg_to_pounds", weight).alias("weight_in_pounds"),
    )


# ---------------------------------------------------------------- jobs


def _register(spark, source_dir):
    catalog.register_sources(spark, source_dir, names=("imports", "party"), optional=())


def price_per_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per imports filing: declared value per manifest unit."""
    return price_per_unit_frame(read_source(spark, source_dir, "imports"))


def weight_in_pounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per imports filing: total weight in pounds, every weight read as kilograms."""
    return weight_in_pounds_frame(read_source(spark, source_dir, "imports"))


def sql_functions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both metrics computed through the functions registered for SQL."""
    catalog.register_sources(spark, source_dir, names=("imports",), optional=())
    return sql_functions_frame(spark)


def shipment_metrics_refresh_job(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Rebuild and store the shipment-metrics table, stamped with the audit time
    ``as_of`` (now unless given); return the stored rows."""
    _register(spark, source_dir)
    return refresh_shipment_metrics(spark, as_of).rows


def metrics_frame_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh's rows without storing them (for reports)."""
    _register(spark, source_dir)
    return add_metrics(publish_shipment_parties(spark))


def metrics_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five bill keys and metrics of the stored shipment metrics."""
    return preview(shipment_metrics_refresh_job(spark, source_dir))
