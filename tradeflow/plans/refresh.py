"""The refresh entry point: rebuild every stored dataset in order.

Each dataset registers its sources and is refreshed on its own; a failure is reported and leaves that
dataset's previous table in place without stopping the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..sources import catalog
from . import keywords, metrics

log = logging.getLogger(__name__)

REPORT_SCHEMA = "dataset string, status string, row_count bigint"


def _metrics(spark, source_dir):
    catalog.register_sources(spark, source_dir, names=("imports", "party"), optional=())
    return metrics.refresh_shipment_metrics(spark).row_count


def _import_catalog(spark, source_dir):
    catalog.register_sources(spark, source_dir, names=("imports",), optional=())
    rows = keywords.import_keywords(catalog.raw_table(spark, "imports"))
    return keywords.reload_catalog(spark, rows, keywords.IMPORT_CATALOG)[1]


def _supplier_catalog(spark, source_dir):
    catalog.register_sources(spark, source_dir, names=("suppliers",), optional=())
    rows = keywords.supplier_keywords(catalog.raw_table(spark, "suppliers"))
    return keywords.reload_catalog(spark, rows, keywords.SUPPLIER_CATALOG)[1]


STEPS = (
    (metrics.METRICS_TABLE, _metrics),
    (keywords.IMPORT_CATALOG, _import_catalog),
    (keywords.SUPPLIER_CATALOG, _supplier_catalog),
)


def refresh_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the three refreshes and report ``(dataset, status, row_count)``."""
    report = []
    for name, step in STEPS:
        try:
            report.append((name, "ok", step(spark, source_dir)))
        except Exception:
            log.exception("refresh of %s failed; its previous table is kept", name)
            report.append((name, "failed", None))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the three stored datasets and report status and stored rows of each."""
    return refresh_datasets(spark, source_dir)
