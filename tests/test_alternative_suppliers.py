"""Companies ranked for many dates, against plain counting."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tradeflow.plans import keywords


@pytest.mark.parametrize("bits", [1, 100, 1 << 22])
def test_ranking_equals_plain_counts(spark, monkeypatch, bits):
    """Made-up events, shipments and offers, with many ties."""
    monkeypatch.setattr(keywords, "COUNTED_BITS", bits)
    draw = random.Random(bits)
    words = [f"w{i}" for i in range(12)]
    first = dt.date(2024, 5, 1)
    events = [(i, first + dt.timedelta(draw.randrange(40))) for i in range(30)]
    due = [(str(first + dt.timedelta(draw.randrange(45))), " ".join(draw.choices(words, k=2))) for _ in range(40)] + [(None, "w1")]
    offers = [(f"c{draw.randrange(25)}", draw.choice(words)) for _ in range(150)] + [(None, "w1"), ("c1", "")]
    found = keywords.alternative_suppliers(
        spark.createDataFrame(events, "event_id long, anchor_date date"),
        spark.createDataFrame(due, "estimated_arrival_date string, product_keywords string"),
        spark.createDataFrame(offers, "company_id string, product_keywords string"),
    )
    want = set()
    for event, date in events:
        near = {str(date + dt.timedelta(n)) for n in (-1, 0, 1)}
        tokens = {w for day, text in due if day in near for w in text.split(" ")}
        shared = {c: len({w for o, w in offers if o == c} & tokens) for c, _ in offers if c}
        best = sorted((-n, c) for c, n in shared.items() if n)[:5]
        want |= {(event, c, -n, rank) for rank, (n, c) in enumerate(best, 1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_no_pairs_of_date_and_company(spark):
    dates = spark.range(300).select(F.col("id").alias("number"), F.lit("steel").alias("token"))
    companies = spark.range(50).select(F.col("id").cast("string").alias("company_id"), F.lit("steel").alias("token"))
    assert keywords.company_dates(dates, companies, 300).count() == 50
