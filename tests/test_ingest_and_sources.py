"""Typed ingest quarantines rows that do not parse; source registration picks
up optional auxiliary sources and refuses sources missing required columns."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeflow.plans.ingest import QUARANTINE_TABLE, typed_imports_job
from tradeflow.plans.adhoc import register_sources_job
from tradeflow.sources.tables import read_source


@pytest.fixture()
def src(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tradeflow-src-")
    for name in ("party", "disruptions", "suppliers", "messages"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_unparseable_rows_go_to_quarantine(spark, sf0001, src):
    imports = read_source(spark, sf0001, "imports")
    # Deliberately corrupted values, made up for the test.
    ids = F.monotonically_increasing_id()
    corrupted = imports.withColumn("__i", ids).select(
        *[
            F.when((F.col("__i") == 0) & F.lit(c == "teu"), F.lit("1.5x"))
            .when((F.col("__i") == 1) & F.lit(c == "estimated_arrival_date"), F.lit("2024-02-31"))
            .when((F.col("__i") == 2) & F.lit(c == "manifest_quantity"), F.lit("ten"))
            .otherwise(F.col(c))
            .alias(c)
            for c in imports.columns
        ]
    )
    corrupted.coalesce(1).write.parquet(os.path.join(src, "imports.parquet"))
    total = imports.count()
    typed = typed_imports_job(spark, src)
    quarantine = spark.table(f"harmonized.{QUARANTINE_TABLE}")
    assert typed.count() == total - 3
    assert sorted(r.failed_columns for r in quarantine.collect()) == [
        "estimated_arrival_date", "manifest_quantity", "teu",
    ]
    assert dict(typed.dtypes)["estimated_arrival_date"] == "date"


def test_missing_required_column_is_refused(spark, sf0001, src):
    read_source(spark, sf0001, "imports").drop("teu").write.parquet(os.path.join(src, "imports.parquet"))
    with pytest.raises(ValueError, match="teu"):
        typed_imports_job(spark, src)


def test_optional_sources_are_registered_when_present(spark, sf0001, src):
    shutil.copy(os.path.join(sf0001, "imports.parquet"), os.path.join(src, "imports.parquet"))
    spark.range(4).withColumnRenamed("id", "container_id").write.parquet(os.path.join(src, "container.parquet"))
    report = {r.source_name: (r.column_count, r.row_count) for r in register_sources_job(spark, src).collect()}
    assert report["container"] == (1, 4)
    assert "cargo" not in report
    assert report["imports"][0] == 23
    assert spark.table("raw.container").count() == 4
