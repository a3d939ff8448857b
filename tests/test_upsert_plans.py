"""Upserts compare keys only; whole stored rows are not shuffled for a few keys."""

from tradeflow.plans.metrics import merge_as_written, upsert_rows

COLUMNS = "master_bill_of_lading_number string, house_bill_of_lading_number string, v int"


def _states(spark):
    target = spark.createDataFrame([("A", "1", 1), ("A", "1", 2), ("B", None, 3), ("C", "1", 4)], COLUMNS)
    source = spark.createDataFrame([("A", "1", 5), ("B", None, 6), ("D", "1", 7)], COLUMNS)
    return target, source


def _values(rows):
    assert "LeftAnti" not in rows._jdf.queryExecution().executedPlan().toString()
    return sorted(r.v for r in rows.collect())


def test_upsert_replaces_groups_by_key(spark):
    assert _values(upsert_rows(*_states(spark))) == [4, 5, 6, 7]


def test_merge_repeats_a_row_for_each_match(spark):
    assert _values(merge_as_written(*_states(spark))) == [3, 4, 5, 5, 6, 7]
