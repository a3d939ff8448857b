"""A delivery that fails leaves every published dataset as it was."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tradeflow.plans import adhoc, delivery
from tradeflow.sources import catalog, store
from tradeflow.sources.tables import read_source


@pytest.fixture
def published(spark, sf0001):
    adhoc.publish_datasets(spark, sf0001)
    return spark


def state(spark):
    counts = [spark.table(catalog.qualified(layer, name)).count() for name, layer in adhoc.PUBLISHED]
    return counts, [store.view_text(spark, catalog.RAW, name) for name in delivery.DELIVERED]


def delivered(spark, sf0001, scratch, value):
    """Twenty bills filed again a year later, with a made-up value."""
    folder = os.path.join(scratch, f"delivery-{uuid.uuid4().hex}")
    bills = read_source(spark, sf0001, "imports").where("house_bill_of_lading_number IS NOT NULL AND run_date IS NOT NULL")
    bills = bills.join(read_source(spark, sf0001, "party"), ["master_bill_of_lading_number", "house_bill_of_lading_number"], "left_semi")
    filed = bills.limit(20).withColumns({"run_date": F.add_months("run_date", 36), "estimated_shipment_value": F.lit(value)})
    filed.write.parquet(f"{folder}/imports.parquet")
    return folder


def test_a_value_that_is_no_number(published, sf0001, scratch):
    before = state(published)
    with pytest.raises(Exception, match="cannot read"):
        delivery.take_delivery(published, delivered(published, sf0001, scratch, "abc"))
    assert state(published) == before


def test_a_failure_while_switching(published, sf0001, scratch, monkeypatch):
    before = state(published)
    folder = delivered(published, sf0001, scratch, "123456.5")
    replace = store._replace_view

    def fail_once(*args):
        monkeypatch.setattr(store, "_replace_view", replace)
        raise OSError("made-up failure")

    monkeypatch.setattr(store, "_replace_view", fail_once)
    with pytest.raises(OSError):
        delivery.take_delivery(published, folder)
    assert state(published) == before
    report = {r.dataset: r for r in delivery.take_delivery(published, folder).collect()}
    assert report["shipment_parties"].added > 0
    assert published.table("harmonized.shipment_parties").where("estimated_shipment_value = 123456.5").count() > 0
    assert published.table("analytics.imports_party_metrics").count() == report["shipment_parties"].rows_after
