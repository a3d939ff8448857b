"""Goods, amendments and impact reports on small made-up rows in which one key
holds a large share, against plain Python."""

import datetime as dt
import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.medians import exact_medians
from tradeflow.plans import amendments, exposure, goods, impact
from tradeflow.sources.tables import DISRUPTIONS_SCHEMA, IMPORTS_SCHEMA, SUPPLIERS_SCHEMA

DAY = dt.date(2024, 3, 1)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_medians_of_a_hot_group(spark):
    draw = random.Random(3)
    rows = [("hot" if i % 3 else f"k{i % 40}", draw.choice([None, 1.5, draw.random()])) for i in range(3000)]
    rows += [("two", 1.0), ("two", 4.0), ("none", None), (None, 3.0)]
    values = defaultdict(list)
    for key, value in rows:
        if key is not None and value is not None:
            values[key].append(value)
    found = exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r.k: r.median for r in found} == {k: statistics.median(v) for k, v in values.items()}
    assert len(found) == len(values)


def words(text):
    return set(re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m.group().lower(), text)))


def test_goods_in_a_catalog_with_a_common_word(spark):
    draw = random.Random(5)
    vocabulary = ["steel", "Pipes", "yarn", "é", "X1", "cotton", "rubber", "K"]
    imports = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 3))) for _ in range(300)] + ["steel"] * 200
    imports += [None, "", "é,;", "steel,PIPES", "unknown goods"]
    products = []
    for i in range(200):
        text = ", ".join(["Steel"] * (i % 3 > 0) + draw.choices(vocabulary, k=3))
        products.append({"product_url": f"u{i}", "company_id": draw.choice([None, "1", "2", "3"]), "product_headline": text})
        products[-1]["company_keywords"] = draw.choice([None, "", "x1/yarn"])
    products += products[:20]
    expected = {}
    for text in imports:
        wanted = words(text or "")
        if wanted:
            offers = [
                p for p in products
                if p["company_keywords"] is not None and wanted <= words(p["product_headline"] + " " + p["company_keywords"])
            ]
            filings = expected.get(" ".join(sorted(wanted)), (0,))[0] + 1
            companies = {p["company_id"] for p in offers} - {None}
            expected[" ".join(sorted(wanted))] = filings, len({p["product_url"] for p in offers}), len(companies)
    found = goods.catalog_coverage(
        frame(spark, IMPORTS_SCHEMA, [{"product_keywords": t} for t in imports]), frame(spark, SUPPLIERS_SCHEMA, products)
    )
    assert {r.goods: tuple(r)[1:] for r in found.collect()} == expected


def test_amendments_of_a_hot_bill(spark):
    draw = random.Random(7)
    rows = []
    for i in range(900):
        bill = ("HOT", None) if i % 3 else (f"M{i % 50}", draw.choice([None, "H"]))
        row = {"master_bill_of_lading_number": bill[0], "house_bill_of_lading_number": bill[1]}
        row["run_date"] = draw.choice([None] + [DAY + dt.timedelta(d) for d in range(9)])
        row["teu"] = draw.choice([None, "1", "10", "2"])
        row["actual_date_of_arrival"] = draw.choice([None, DAY])
        rows.append(row)
    values = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["run_date"]:
            for column in ("teu", "actual_date_of_arrival"):
                key = r["master_bill_of_lading_number"], r["house_bill_of_lading_number"], column
                values[key][r["run_date"]].add(None if r[column] is None else str(r[column]))
    expected = set()
    for (master, house, column), dates in values.items():
        ordered = sorted(dates)
        for old, new in zip(ordered, ordered[1:]):
            if dates[old] != dates[new]:
                sets = [tuple(sorted(dates[d], key=lambda v: (v is not None, v or ""))) for d in (old, new)]
                expected.add((master, house, new, old, column, *sets))
    found = amendments.filing_amendments(frame(spark, IMPORTS_SCHEMA, rows)).collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found} == expected
    assert len(found) == len(expected)


def test_bills_that_arrive_again_count_once_in_a_window(spark):
    rows = [
        {"master_bill_of_lading_number": "M", "house_bill_of_lading_number": house, "run_date": DAY, "port_of_unlading": "P"}
        | {"actual_date_of_arrival": DAY + dt.timedelta(days), "estimated_arrival_date": estimated}
        for house, days, estimated in [
            (None, -15, None),
            (None, -14, "2024-02-20"),
            (None, -1, None),
            (None, 0, "2024-02-28"),
            (None, 13, "2024-03-14"),
            ("H", 13, None),
            ("H", 14, "2024-03-01"),
        ]
    ]
    bulletins = [{"event_id": 1, "event_publication_date": dt.datetime(2024, 3, 1, 23)}, {"event_id": 2}]
    found = impact.disruption_impact(frame(spark, DISRUPTIONS_SCHEMA, bulletins), frame(spark, IMPORTS_SCHEMA, rows))
    assert [tuple(r) for r in found.collect()] == [(1, "P", 1, 2, -4.0, 1.0)]


@pytest.mark.parametrize(
    "name, folded",
    [
        (" Acme  Trading,  Inc. ", "acme trading"),
        ("Zinc", "zinc"),
        ("Vinc LLC", "vinc"),
        ("Acme Ltd Corp", "acme ltd"),
        ("inc.", ""),
        ("Acme Inc..", "acme inc.."),
        ("Acme\n", "acme"),
    ],
)
def test_company_names(spark, name, folded):
    row = spark.createDataFrame([(name,)], "n string").select(impact.company_name(F.col("n"))).first()
    assert row[0] == folded


def test_bills_count_once_per_company_whatever_days_they_arrive_on(spark):
    """Made-up bills with several arrival days, and companies listed for several events."""
    days = {"A": (1, 9), "B": (1, 2), "C": (9,), "D": (20, 5)}
    rows = [
        {"master_bill_of_lading_number": bill, "estimated_arrival_date": f"2024-03-{day:02}"} for bill, due in days.items() for day in due
    ]
    bulletins = [
        {"event_id": day, "event_update_date": dt.datetime(2024, 3, day, 12), "event_companies_potentially_affected": names}
        for day, names in ((2, "Acme Inc, Bolt"), (10, "acme; Cog"), (28, "Cog, Dyn"))
    ]
    tables = [frame(spark, DISRUPTIONS_SCHEMA, bulletins), frame(spark, IMPORTS_SCHEMA, rows), frame(spark, SUPPLIERS_SCHEMA, [])]
    found = impact.exposure_by_company(*tables)
    assert {tuple(r)[:3] for r in found.collect()} == {("acme", 2, 3), ("bolt", 1, 2), ("cog", 1, 2)}


def test_companies_are_not_paired_with_bills(spark):
    """A thousand bills of one day make one row to count for each company."""
    bills = spark.range(1000).select(F.col("id").alias("bill"), F.lit(DAY).alias("arrival_day"))
    counts = exposure.bills_by_days(bills, ["bill"])
    assert [tuple(r) for r in counts.collect()] == [([DAY], 1000)]


def test_bills_are_not_paired_with_regions(spark):
    """Made-up bills without a house number are exposure rows, but no bills. Regions
    meet counts of bills, so nothing counts the distinct bills of a region."""
    rows = [
        {"master_bill_of_lading_number": bill, "house_bill_of_lading_number": house, "estimated_arrival_date": f"2024-03-{day:02}"}
        for bill, house, day in (("A", "1", 1), ("A", "1", 9), ("B", None, 9), ("C", None, 20), ("D", "1", 2), ("D", "1", 2))
    ]
    bulletins = [
        {"event_id": day, "event_publication_date": when, "event_update_date": when, "event_regions_potentially_affected": names}
        for day, names in ((2, "North; South"), (10, "South, "), (20, "East"), (28, "West"))
        for when in [dt.datetime(2024, 3, day, 12)]
    ]
    found = exposure.exposure_by_region(frame(spark, DISRUPTIONS_SCHEMA, bulletins), frame(spark, IMPORTS_SCHEMA, rows))
    rows = {r["region"]: (r["events"], r["bills"], r["exposure_rows"]) for r in found.collect()}
    assert rows == {"North": (1, 2, 2), "South": (2, 2, 4), "East": (1, 0, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct event_id" in plan and "count(distinct bill" not in plan
