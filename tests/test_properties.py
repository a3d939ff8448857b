"""Property tests: Spark expressions and operators against plain Python models
on generated inputs (all generated text is made up)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tradeflow.functions.text import punctuation_tokens, space_tokens
from tradeflow.operators.bands import date_band_join

ALPHABET = "aAbZ09 ,,.-&/()\t\n \u001c éÖ|"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=25)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def space_model(text):
    if text is None:
        return None
    return [piece.replace(",", "").lower() for piece in text.split(" ")]


def punctuation_model(headline, keywords):
    if headline is None or keywords is None:
        return None
    text = headline + " " + keywords
    text = re.sub(r"\s*[^A-Za-z0-9\s]\s*", "|", text).replace(" ", "|")
    return [re.sub(r"\s+", " ", piece).lower() for piece in text.split("|")]


@SETTINGS
@given(texts)
def test_space_tokens_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(space_tokens("t")).collect()]
    assert got == [space_model(v) for v in values]


@SETTINGS
@given(texts, texts)
def test_punctuation_tokens_match_python(spark, heads, keys):
    rows = list(zip(heads, keys))
    df = spark.createDataFrame(rows, "h string, k string")
    got = [r[0] for r in df.select(punctuation_tokens("h", "k")).collect()]
    assert got == [punctuation_model(h, k) for h, k in rows]


FENCE_ALPHABET = "`sqlSQL\n\r x;"
messages = st.lists(st.one_of(st.none(), st.text(alphabet=FENCE_ALPHABET, max_size=30)), min_size=1, max_size=40)


days = st.one_of(st.none(), st.integers(min_value=0, max_value=20))


@SETTINGS
@given(st.lists(days, min_size=1, max_size=15), st.lists(days, min_size=1, max_size=40))
def test_band_join_equals_filtered_cross_product(spark, anchor_days, fact_days):
    base = dt.date(2024, 3, 1)

    def day(n):
        return None if n is None else base + dt.timedelta(days=n)

    anchors = spark.createDataFrame(
        [(i, None if n is None else dt.datetime.combine(day(n), dt.time(13, 30))) for i, n in enumerate(anchor_days)],
        "a int, at timestamp_ntz",
    )
    facts = spark.createDataFrame([(j, day(n)) for j, n in enumerate(fact_days)], "f int, fd date")
    got = sorted(
        tuple(r) for r in date_band_join(anchors, facts, "at", facts["fd"]).select("a", "f").collect()
    )
    expected = sorted(
        (i, j)
        for i, a in enumerate(anchor_days)
        for j, f in enumerate(fact_days)
        if a is not None and f is not None and abs(a - f) <= 1
    )
    assert got == expected
