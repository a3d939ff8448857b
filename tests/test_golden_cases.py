"""Edge cases on small rows built here (all values are made up for the test)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tradeflow.functions.metrics import kg_to_pounds, price_per_unit, register_functions
from tradeflow.functions.text import punctuation_tokens, space_tokens
from tradeflow.operators.ordinal import with_ordinal
from tradeflow.plans.exposure import disruption_exposure_sql, exposure_windows
from tradeflow.plans.metrics import merge_as_written, upsert_rows
from tradeflow.plans.parties import shipment_parties_frame, shipment_parties_sql
from tradeflow.sources.tables import (
    DISRUPTIONS_SCHEMA,
    IMPORTS_COLUMNS,
    IMPORTS_SCHEMA,
    PARTY_COLUMNS,
    PARTY_SCHEMA,
)


def _rows(columns, values):
    return [tuple(v.get(c) for c in columns) for v in values]


def _imports(spark, specs):
    vals = [
        {"master_bill_of_lading_number": m, "house_bill_of_lading_number": h,
         "run_date": dt.date(2024, 1, d), "product_keywords": label}
        for m, h, d, label in specs
    ]
    return spark.createDataFrame(_rows(IMPORTS_COLUMNS, vals), IMPORTS_SCHEMA)


def _party(spark, specs):
    vals = [
        {"master_bill_of_lading_number": m, "house_bill_of_lading_number": h,
         "run_date": dt.date(2024, 1, d), "shipper_name": label}
        for m, h, d, label in specs
    ]
    return spark.createDataFrame(_rows(PARTY_COLUMNS, vals), PARTY_SCHEMA)


LATEST_IMPORTS = [
    ("A", "H1", 1, "a1"), ("A", "H1", 2, "a2"),
    ("B", "H1", 2, "b1"), ("B", "H1", 2, "b2"),
    ("C", "H1", 2, "c1"), ("C", "H1", 2, "c1"),
    ("D", None, 1, "d1"),
    ("E", None, 1, "e1"), ("E", "H1", 1, "e2"),
    ("F", "H1", 1, "f1"),
    (None, None, 1, "g1"),
]
LATEST_PARTIES = [
    ("A", "H1", 1, "p1"), ("A", "H1", 3, "p2"),
    ("B", "H1", 1, "p3"),
    ("C", "H1", 1, "p4"),
    ("D", None, 1, "p5"), ("D", "H9", 1, "p6"),
    ("E", None, 1, "p7"), ("E", "H1", 1, "p8"),
    ("F", "H2", 1, "p9"),
    (None, None, 1, "p0"),
]
EXPECTED_PAIRS = sorted(
    [("a2", "p2"), ("b1", "p3"), ("b2", "p3"), ("c1", "p4"), ("d1", "p5"), ("d1", "p6"), ("e2", "p8")]
)


def test_latest_filing_and_party_match(spark):
    imp, par = _imports(spark, LATEST_IMPORTS), _party(spark, LATEST_PARTIES)
    frame = shipment_parties_frame(imp, par)
    imp.createOrReplaceTempView("golden_imports")
    par.createOrReplaceTempView("golden_party")
    view = spark.sql(shipment_parties_sql("golden_imports", "golden_party"))
    for df in (frame, view):
        got = sorted((r.product_keywords, r.shipper_name) for r in df.collect())
        assert got == EXPECTED_PAIRS


def test_metric_values(spark):
    df = spark.createDataFrame(
        [(35.0, 100.0, 8.0), (None, None, 0.0), (1.0, 1.0, None)], "w double, v double, q double"
    )
    rows = df.select(kg_to_pounds("w").alias("lb"), price_per_unit("v", "q").alias("p")).collect()
    assert rows[0].lb == pytest.approx(77.16179176470715, rel=0, abs=1e-12)
    assert rows[0].p == 12.5
    assert rows[1].lb is None and rows[1].p is None
    assert rows[2].p is None
    zero = spark.createDataFrame([(1.0, 0.0)], "v double, q double")
    assert zero.select(price_per_unit("v", "q", on_zero="null")).first()[0] is None
    with pytest.raises(Exception):
        zero.select(price_per_unit("v", "q")).collect()
    register_functions(spark)
    assert spark.sql("SELECT kg_to_pounds(35.0), price_per_manifest(100.0, 8.0)").first() == (
        pytest.approx(77.16179176470715), 12.5,
    )


def _bills(spark, rows):
    return spark.createDataFrame(
        rows, "master_bill_of_lading_number string, house_bill_of_lading_number string, value int"
    )


def test_upsert_modes(spark):
    target = _bills(spark, [("A", "H1", 1), ("B", None, 2), ("C", "H1", 3)])
    source = _bills(spark, [("A", "H1", 10), ("B", None, 20), ("D", "H1", 40)])
    once = upsert_rows(target, source)
    assert sorted(r.value for r in once.collect()) == [3, 10, 20, 40]
    assert sorted(r.value for r in upsert_rows(once, source).collect()) == [3, 10, 20, 40]
    merged = merge_as_written(target, source)
    assert sorted(r.value for r in merged.collect()) == [2, 3, 10, 20, 40]
    again = merge_as_written(merged, source)
    assert sorted(r.value for r in again.collect()) == [2, 3, 10, 20, 20, 40]


def test_band_edges_and_first_bulletins(spark):
    def t(d, h=0, m=0):
        return dt.datetime(2024, 3, d, h, m)

    bulletins = [
        (1, t(1, 8), t(1, 8), "x"), (1, t(1, 8), t(2, 9), "y"), (1, t(5, 10), t(10, 23, 30), "z"),
        (2, t(10), None, "w"),
    ]
    cols = DISRUPTIONS_SCHEMA.fieldNames()
    disruptions = spark.createDataFrame(
        [tuple({"event_id": e, "event_publication_date": p, "event_update_date": u,
                "event_warroom_title": label}.get(c) for c in cols) for e, p, u, label in bulletins],
        DISRUPTIONS_SCHEMA,
    )
    ships = [(f"S{d}", f"2024-03-{d:02d}") for d in range(8, 13)] + [("S10", "2024-03-10"), ("S0", None)]
    imports = spark.createDataFrame(
        _rows(IMPORTS_COLUMNS, [{"master_bill_of_lading_number": m, "estimated_arrival_date": d}
                                for m, d in ships]),
        IMPORTS_SCHEMA,
    )
    windows = exposure_windows(disruptions, imports)
    assert sorted(r.master_bill_of_lading_number for r in windows.collect()) == ["S10", "S11", "S9"]
    disruptions.createOrReplaceTempView("golden_bulletins")
    imports.createOrReplaceTempView("golden_shipments")
    exposure = spark.sql(disruption_exposure_sql("golden_bulletins", "golden_shipments"))
    got = sorted((r.event_warroom_title, r.master_bill_of_lading_number) for r in exposure.collect())
    assert got == sorted((b, s) for b in "xy" for s in ("S9", "S10", "S11"))


@pytest.mark.parametrize(
    "text, tokens",
    [("Steel, Pipe", ["steel", "pipe"]), ("nuts,bolts", ["nutsbolts"]),
     ("a  A ", ["a", "", "a", ""]), ("", [""]), (None, None)],
)
def test_space_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(space_tokens("t")).first()[0] == tokens


@pytest.mark.parametrize(
    "headline, keywords, tokens",
    [
        ("Hex Bolt - M8", "Tools & Parts", ["hex", "bolt", "m8", "tools", "parts"]),
        ("Pipe (PVC), 2.5", "x", ["pipe", "pvc", "", "2", "5", "x"]),
        ("Café Table", "Möbel", ["caf", "table", "m", "bel"]),
        ("a\t\tb", "C.", ["a b", "c", ""]),
        ("a b", "", ["a b", ""]),
        ("a\u001cb", "q", ["a b", "q"]),
        ("Bolt", None, None),
    ],
)
def test_punctuation_tokens(spark, headline, keywords, tokens):
    df = spark.createDataFrame([(headline, keywords)], "h string, k string")
    assert df.select(punctuation_tokens("h", "k")).first()[0] == tokens


def test_ordinal_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None]), rnd.randint(0, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, s string, w int").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = with_ordinal(df, order, name="idx", weight=F.col("w")).collect()
    def key(r):
        return ((r.k is not None, r.k or 0), (r.s is not None, r.s or ""))

    by_key = {}
    for r in got:
        by_key.setdefault(key(r), []).append((r.idx, r.w))
    offset = 0
    for k in sorted(by_key):
        group = sorted(by_key[k])
        for idx, w in group:
            assert idx == offset
            offset += w


def test_latest_with_undated_rows_ranked_first(spark):
    from tradeflow.operators.relational import latest_per_key

    rows = [("A", 1, "a1"), ("A", None, "a0"), ("B", 2, "b2"), ("B", 1, "b1"), ("C", None, "c0"), ("C", None, "c1")]
    df = spark.createDataFrame(rows, "k string, v int, label string")
    last = sorted(r.label for r in latest_per_key(df, ["k"], "v").collect())
    first = sorted(r.label for r in latest_per_key(df, ["k"], "v", nulls_first=True).collect())
    assert last == ["a1", "b2", "c0", "c1"]
    assert first == ["a0", "b2", "c0", "c1"]
