"""Ad hoc SQL runs only single read-only queries over the published datasets."""

import pytest

from tradeflow.plans.adhoc import RefusedQuery, publish_datasets, read_only_query, table_context


@pytest.fixture(scope="module")
def published(spark, sf0001):
    publish_datasets(spark, sf0001)
    return spark


def test_query_over_published_datasets(published):
    n = read_only_query(published, "SELECT count(*) AS n FROM shipment_parties;").first().n
    assert n == published.table("harmonized.shipment_parties").count()


def test_query_reads_rows_just_stored_instead_of_matching_filings_again(published):
    view = published.table("harmonized.shipment_parties")
    found = read_only_query(published, "SELECT * FROM shipment_parties", {("analytics", "imports_party_metrics")})
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.dtypes == view.dtypes
    assert found.exceptAll(view).isEmpty() and view.exceptAll(found).isEmpty()


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE shipment_parties",
        "SELECT 1; DROP TABLE shipment_parties",
        "INSERT INTO imports_party_metrics SELECT * FROM imports_party_metrics",
        "/* made-up comment */ DELETE FROM imports_party_metrics",
        "CREATE TABLE copy_of_parties AS SELECT * FROM shipment_parties",
        "SHOW TABLES",
    ],
)
def test_writes_and_commands_are_refused(published, sql):
    before = published.table("analytics.imports_party_metrics").count()
    with pytest.raises(RefusedQuery):
        read_only_query(published, sql)
    assert published.table("analytics.imports_party_metrics").count() == before
    assert not published.catalog.tableExists("copy_of_parties")


def test_table_context_describes_every_dataset(published):
    rows = {r.table_name: r for r in table_context(published).collect()}
    assert set(rows) == {
        "shipment_parties", "imports_party_metrics", "flat_imports_events",
        "imports_product_catalog", "supplier_product_catalog",
    }
    parties = published.table("harmonized.shipment_parties")
    known = {r[0] for r in parties.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))").collect()}
    assert set(rows["shipment_parties"].sample_rows) <= known
    metrics = rows["imports_party_metrics"]
    assert metrics.column_count == 36
    assert metrics.schema_ddl.endswith("meta_updated_at timestamp")
    assert 0 < len(metrics.sample_rows) <= 3
    assert all(s.startswith("{") for s in metrics.sample_rows)
