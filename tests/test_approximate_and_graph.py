"""Approximate reports stay within their error bounds; entity groups equal a
plain union-find over the same rows."""

import math

from pyspark.sql import functions as F

from tradeflow.jobs import JOBS
from tradeflow.operators.components import connected_components

from oracle import duckdb_rows


def _union_find_groups(pairs, names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_site = {}
    for name, site in pairs:
        by_site.setdefault(site, []).append(name)
    for members in by_site.values():
        first = find(members[0])
        for m in members[1:]:
            r = find(m)
            if r != first:
                lo, hi = sorted([r, first])
                parent[hi] = lo
                first = lo
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_party_entity_groups_equal_union_find(spark, sf001):
    _, names = duckdb_rows(
        "SELECT DISTINCT shipper_standardised_name FROM party WHERE shipper_standardised_name IS NOT NULL",
        sf001,
    )
    _, pairs = duckdb_rows(
        "SELECT DISTINCT shipper_standardised_name, shipper_address || chr(0) || shipper_zip_code "
        "FROM party WHERE shipper_standardised_name IS NOT NULL AND shipper_address IS NOT NULL "
        "AND shipper_zip_code IS NOT NULL",
        sf001,
    )
    expected = _union_find_groups(pairs, [n for (n,) in names])
    got = {r[0]: r[1] for r in JOBS["party_entity_groups"](spark, sf001).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A chain a-b-c-d through shared sites, plus a lone node: made-up ids.
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "n string")
    edges = spark.createDataFrame(
        [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3), ("d", 3)], "n string, g int"
    )
    got = dict(connected_components(nodes, edges, "n", "g").collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_approx_distinct_shippers_within_five_percent(spark, sf001):
    exact = dict(
        (r[0], r[1])
        for r in JOBS["shipment_parties"](spark, sf001)
        .groupBy("port_of_unlading")
        .agg(F.countDistinct("shipper_standardised_name"))
        .collect()
    )
    got = dict((r[0], r[1]) for r in JOBS["approx_distinct_shippers_by_port"](spark, sf001).collect())
    assert set(got) == set(exact)
    for port, n in exact.items():
        assert abs(got[port] - n) <= 0.05 * n


def test_approx_unit_price_quantiles_within_rank_bound(spark, sf001):
    prices = {}
    for unit, p in (
        JOBS["shipment_metrics_refresh"](spark, sf001)
        .where("m_price_per_manifest_quantity_unit IS NOT NULL")
        .select("manifest_quantity_unit", "m_price_per_manifest_quantity_unit")
        .collect()
    ):
        prices.setdefault(unit, []).append(p)
    rows = JOBS["approx_unit_price_quantiles"](spark, sf001).collect()
    assert {r[0] for r in rows} == set(prices)
    for unit, n, *qs in rows:
        values = sorted(prices[unit])
        assert n == len(values)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_approx_top_keywords_within_bounds(spark, sf001):
    cols, counts = duckdb_rows(
        "SELECT k, count(*) FROM (SELECT UNNEST(list_transform(string_split(product_keywords, ' '), "
        "lambda x: lower(replace(x, ',', '')))) AS k FROM imports) WHERE k <> '' GROUP BY k",
        sf001,
    )
    true = dict(counts)
    total = sum(true.values())
    got = JOBS["approx_top_keywords"](spark, sf001).collect()
    assert len(got) <= 100
    for token, est in got:
        assert abs(est - true[token]) <= 0.001 * total
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    returned = {t for t, _ in got}
    for token, n in true.items():
        if n > hundredth + 0.002 * total:
            assert token in returned
