"""Hot masters, sources of several kinds, and refreshes that partly fail."""

import json

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.components import connected_components
from tradeflow.plans import adhoc, refresh
from tradeflow.plans.parties import orphan_parties
from tradeflow.sources import catalog


def test_components_of_a_long_chain_and_a_shared_site(spark):
    """A chain whose least name lies at its far end, and a site of many names."""
    names = ["a", *[f"m{i:03d}" for i in range(500, 0, -1)]]
    edges = [(n, f"s{i}") for i, n in enumerate(names)] + [(n, f"s{i + 1}") for i, n in enumerate(names[:-1])]
    edges += [(f"z{i}", "shared") for i in range(300)]
    frame = spark.createDataFrame(edges, "name string, site string")
    got = dict(connected_components(frame.select("name").distinct(), frame, "name", "site").collect())
    assert got == {n: "a" for n in names} | {f"z{i}": "z0" for i in range(300)}


def test_a_hot_master_is_split(spark, scratch):
    master = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.concat(F.lit("M"), F.col("id")))
    rows = spark.range(120_000).select(master.alias("master_bill_of_lading_number"), F.sha2(F.col("id").cast("string"), 256).alias("shipper_name"))
    rows.repartition(12).write.parquet(f"{scratch}/hot")
    table = spark.read.parquet(f"{scratch}/hot")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        orphans = orphan_parties(table.where("shipper_name < 'f'"), table)
        orphans.collect()
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_queries_read_the_source_they_name(spark, sf0001, odd):
    sql = "SELECT count(*) FROM imports_product_catalog"
    counts = [adhoc.read_only_query_job(spark, d, sql).first()[0] for d in (sf0001, odd, sf0001)]
    assert counts[0] == counts[2] != counts[1]
    rows = adhoc.table_context(spark).collect()
    assert all(len(json.loads(s)) == r.column_count for r in rows for s in r.sample_rows)


def test_one_broken_source_leaves_the_others(spark, sf0001, scratch):
    """Suppliers lack their columns at first, then come with display names."""
    path = f"{scratch}/mixed"
    for name in ("imports", "party"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    spark.range(3).write.parquet(f"{path}/suppliers.parquet")
    report = {r.dataset: r.status for r in refresh.refresh_datasets(spark, path).collect()}
    assert sorted(report.values()) == ["failed", "ok", "ok"]
    assert report["supplier_product_catalog"] == "failed"
    suppliers = spark.read.parquet(f"{sf0001}/suppliers.parquet")
    display = f"{scratch}/display"
    suppliers.toDF(*[c.replace("_", " ").title() for c in suppliers.columns]).write.parquet(f"{display}/suppliers.parquet")
    assert catalog.register_sources(spark, display, names=("suppliers",), optional=()) == ["suppliers"]
    assert "Product Headline" in catalog.raw_table(spark, "suppliers").columns


@pytest.mark.parametrize("text", ["12d", "NaN", "Infinity", "12\n"])
def test_only_decimal_text_is_a_number(spark, text):
    from tradeflow.functions.casts import parse_double, strict_double_sql

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_double("t", "null")).first()[0] is None
    for strict in (parse_double("t"), F.expr(strict_double_sql("t"))):
        with pytest.raises(Exception, match="cannot read t"):
            df.select(strict).collect()
