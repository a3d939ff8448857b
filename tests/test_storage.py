"""Stored tables switch to new contents only after a complete write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeflow.plans import metrics
from tradeflow.sources import catalog, store

AUDITED = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def test_failed_replace_keeps_previous_table(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    store.replace_table(spark, first, catalog.HARMONIZED, "storage_probe")
    # A write that fails part-way: one row raises while the new version is written.
    broken = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).cast("int").alias("id"),
        F.lit("x").alias("v"),
    )
    with pytest.raises(Exception):
        store.replace_table(spark, broken, catalog.HARMONIZED, "storage_probe")
    kept = spark.table("harmonized.storage_probe").collect()
    assert sorted((r.id, r.v) for r in kept) == [(1, "a"), (2, "b")]


def test_refresh_twice_gives_the_same_table(spark, sf0001):
    catalog.register_sources(spark, sf0001, names=("imports", "party"), optional=())
    one = metrics.refresh_shipment_metrics(spark, AUDITED)
    rows_one = sorted(map(tuple, one.rows.collect()), key=repr)
    two = metrics.refresh_shipment_metrics(spark, AUDITED)
    rows_two = sorted(map(tuple, two.rows.collect()), key=repr)
    assert one.row_count == two.row_count == len(rows_two)
    assert rows_one == rows_two
    stored = spark.table("analytics.imports_party_metrics")
    assert [f.name for f in stored.schema.fields] == list(metrics.METRICS_COLUMNS)
