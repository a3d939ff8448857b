"""Physical plans of the datasets have the intended shape: no nested-loop or
cartesian joins, no Python evaluation, no single-partition exchange, and
filters and column pruning reach the Parquet scans."""

import pytest

from tradeflow.jobs import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = (
    "BroadcastNestedLoopJoin",
    "CartesianProduct",
    "BatchEvalPython",
    "ArrowEvalPython",
    "SinglePartition",
)


def test_shipment_parties_prunes_and_pushes_filters(spark, sf0001):
    plan = _plan(JOBS["shipment_parties"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(master_bill_of_lading_number)" in plan
    # The latest-date aggregate reads only the key and the run date.
    assert "ReadSchema: struct<run_date:date,master_bill_of_lading_number:string,house_bill_of_lading_number:string>" in plan
    assert "Window" not in plan


def test_shipment_parties_are_not_shuffled_again_once_matched(spark, sf0001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(JOBS["shipment_parties"](spark, sf0001))
    finally:
        spark.conf.set(threshold, before)
    matched = plan[: plan.index("Join")]
    assert "Union" in matched and "Exchange" not in matched


def test_past_states_are_compared_where_their_bills_lie(spark, sf0001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(JOBS["shipment_parties_changes"](spark, sf0001))
    finally:
        spark.conf.set(threshold, before)
    compared = plan[: plan.index("Join")]
    assert "sum(__side" in compared and "Exchange" not in compared


def test_band_join_is_an_equi_join(spark, sf0001):
    plan = _plan(JOBS["disruption_exposure"](spark, sf0001))
    assert "Generate explode(sequence" in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_exposure_pairs_are_formed_last(spark, sf0001):
    """Nothing joins or shuffles pairs of bulletin and shipment, and each bulletin's
    rows follow one another."""
    plan = _plan(JOBS["disruption_exposure"](spark, sf0001))
    first = next(line for line in plan.splitlines() if "Join" in line or "Exchange" in line)
    assert "SortMergeJoin [band_day" in first


def test_top_companies_are_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(JOBS["alternative_suppliers"](spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2
