"""A key holding a third of all rows: results stay exact and the hot key is
split across tasks rather than handled by one."""

import datetime as dt
import random

from tradeflow.operators.relational import latest_per_key
from tradeflow.plans.exposure import disruption_exposure_job

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _with_settings(spark, settings, body):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return body()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_latest_per_key_with_a_hot_bill(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            key = ("HOT", "H1")
        else:
            key = (f"M{rnd.randint(0, 300)}", rnd.choice([None, "H1", "H2"]))
        day = rnd.choice([None] + [dt.date(2024, 1, d) for d in range(1, 20)])
        rows.append((key[0], key[1], day, i))
    df = spark.createDataFrame(rows, "m string, h string, d date, i int")

    def run():
        out = latest_per_key(df, ["m", "h"], "d")
        got = sorted(r.i for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()
        return got, plan

    got, plan = _with_settings(spark, SKEW_SETTINGS, run)
    best = {}
    for m, h, d, i in rows:
        if d is not None and (best.get((m, h)) is None or d > best[(m, h)]):
            best[(m, h)] = d
    # A row survives when it carries its bill's latest date; a bill without
    # any date keeps all its rows.
    expected = sorted(i for m, h, d, i in rows if d == best.get((m, h)))
    assert got == expected
    assert "skew=true" in plan


def test_exposure_view_splits_a_day(spark, sf0001):
    def run():
        rows = disruption_exposure_job(spark, sf0001)
        return rows.count(), rows._jdf.queryExecution().executedPlan().toString()

    split, plan = _with_settings(spark, SKEW_SETTINGS, run)
    assert split == disruption_exposure_job(spark, sf0001).count() > 0
    assert any("SortMergeJoin [band_day" in line and "day_part" in line for line in plan.splitlines())
