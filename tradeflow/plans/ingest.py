"""Typed ingest of imports: declared schema, typed values, quarantine.

Text numbers and dates are converted; a row with any present value that does
not parse is kept out of the typed rows and written, with its original text
and the names of the failing columns, to ``harmonized.imports_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import try_double, try_iso_date
from ..sources import catalog, store
from ..sources.tables import IMPORTS_COLUMNS, IMPORTS_SCHEMA, require_columns, source_path

NUMBER_COLUMNS = ("estimated_shipment_value", "manifest_quantity", "teu", "total_weight")
DATE_COLUMNS = ("estimated_arrival_date",)
QUARANTINE_TABLE = "imports_quarantine"


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """Read imports files with the declared 23-column schema, refusing files
    that lack a declared column (a declared schema alone would read them as
    NULLs)."""
    require_columns(spark.read.parquet(path), IMPORTS_COLUMNS, "imports")
    return spark.read.schema(IMPORTS_SCHEMA).parquet(path)


def with_parse_failures(raw: DataFrame) -> DataFrame:
    """Add ``failed_columns``: the names of present values that do not parse,
    comma-separated, or NULL when every value parses."""
    checks = [
        F.when(F.col(c).isNotNull() & try_double(c).isNull(), F.lit(c)) for c in NUMBER_COLUMNS
    ] + [F.when(F.col(c).isNotNull() & try_iso_date(c).isNull(), F.lit(c)) for c in DATE_COLUMNS]
    failed = F.concat_ws(",", *checks)
    return raw.withColumn("failed_columns", F.when(failed != "", failed))


def typed_rows(checked: DataFrame) -> DataFrame:
    """Rows without failures, the five text columns converted, column order kept."""
    good = checked.where(F.col("failed_columns").isNull())
    exprs = {c: try_double(c) for c in NUMBER_COLUMNS}
    exprs.update({c: try_iso_date(c) for c in DATE_COLUMNS})
    return good.withColumns(exprs).select(*IMPORTS_COLUMNS)


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("failed_columns").isNotNull())


def typed_imports(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Write the quarantine table and return the typed rows."""
    checked = with_parse_failures(raw)
    store.replace_table(spark, quarantined_rows(checked), catalog.HARMONIZED, QUARANTINE_TABLE)
    return typed_rows(checked)


def typed_imports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imports with typed numbers and dates; unparseable rows go to the quarantine table."""
    return typed_imports(spark, read_declared(spark, source_path(source_dir, "imports")))
