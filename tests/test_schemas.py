"""Output column names and types of jobs whose types matter to consumers."""

import pytest

from tradeflow.jobs import JOBS


def _ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_metrics_table_schema(spark, sf0001):
    df = JOBS["shipment_metrics_refresh"](spark, sf0001)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert len(df.columns) == 36
    assert types["estimated_arrival_date"] == "date"
    assert types["manifest_quantity"] == "double"
    assert types["m_price_per_manifest_quantity_unit"] == "double"
    assert types["meta_updated_at"] == "timestamp"
