"""Rows of many keys are told apart without a shuffle."""

from pyspark.sql import functions as F

from tradeflow.operators.slots import KeySlots
from tradeflow.plans.delivery import _shipment_counts
from tradeflow.plans.exposure import SHIPMENT_COLUMNS, dated_events


def test_rows_with_a_key_are_inside_and_few_others(spark):
    rows = spark.range(60000).select(F.when(F.col("id") > 0, F.concat(F.lit("bill"), "id")).alias("bill"), "id")
    slots = KeySlots(rows.where("id % 3 = 0"), "bill")
    inside, outside = slots.inside(rows), slots.outside(rows)
    assert "hashpartitioning" not in inside._jdf.queryExecution().executedPlan().toString()
    assert inside.where("id % 3 = 0").count() == 20000
    assert inside.count() < 20000 + 40000 / 7
    assert inside.unionByName(outside).distinct().count() == inside.count() + outside.count() == 60000


def test_no_keys(spark):
    rows = spark.range(9)
    slots = KeySlots(rows.limit(0), "id")
    assert (slots.inside(rows).count(), slots.outside(rows).count()) == (0, 9)


def test_shipments_of_a_day_are_counted_not_listed(spark):
    """Made-up filings: what meets the bulletins does not grow with them."""
    bulletins = spark.sql("SELECT 1L AS event_id, timestamp'2024-05-01' AS event_publication_date, timestamp'2024-05-02' AS event_update_date")
    text = {c: F.lit(None).cast("string").alias(c) for c in SHIPMENT_COLUMNS}
    text["estimated_arrival_date"] = F.lit("2024-05-03").alias("estimated_arrival_date")
    text["master_bill_of_lading_number"] = F.col("id").cast("string").alias("master_bill_of_lading_number")
    known, arrived = (spark.range(*ids).select(*text.values()) for ids in ((0, 500), (400, 700)))
    counts = _shipment_counts(dated_events(bulletins), known, arrived).select("old", "new", "shipments")
    assert sorted(map(tuple, counts.collect())) == [(0, 1, 200), (1, 1, 500)]
