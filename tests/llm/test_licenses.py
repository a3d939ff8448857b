"""Licence mentions and notices against plain regular expressions."""

import random
import re

import pytest

from tradeflow.llm import licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text):
    words = words_of(text)
    places = []
    for phrase, label in licenses.MENTIONS.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    at = [p for p, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), sorted({label for _, label in places})


def invented():
    """Made-up texts around real notices, some of them changed."""
    draw = random.Random(7)
    filler = ["license", "mit", "general", "public", "the", "Éa", "x9", "-", "apache", "日本", "of\x00", "_"]
    texts = [None, "", " \n", "MIT", "mit-license", "MIT\nLICENSE mit license", "general public\tlicense", "license " * 5000]
    for _ in range(60):
        texts.append(" ".join(draw.choices(filler, k=draw.randint(1, 80))))
    return texts


@pytest.fixture(scope="module")
def long_notice():
    return next(t for label, t in licenses.NOTICES if label == "mit" and len(t) > 100)


def test_words_and_mentions_equal_regular_expressions(spark):
    texts = invented()
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(3, texts[3], "b", 2), (None, texts[5], None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, notices string, run int")
    found = licenses.find_licenses(frame.repartition(3)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    got = [(r.doc_id, r.n_words, r.n_mentions, r.first_word, r.last_word, r.mentioned) for r in found]
    assert sorted(got, key=key) == sorted([(r[0], *expected(r[1])) for r in rows], key=key)


def test_notices_are_found_though_changed(spark, long_notice):
    words = long_notice.split()
    changed = words[:20] + ["well", "and"] + words[20:40] + words[43:]
    texts = {
        "whole": ("Before. " + long_notice + " after", ["mit"]),
        "changed": (" ".join(["own"] * 50 + changed + ["end"] * 9), ["mit"]),
        "half": (" ".join(words[: len(words) // 2]), []),
        "twice": ("Licensed under CC BY-NC 4.0. " * 2 + "Licensed under the Apache License, Version 2.0.", ["apache", "cc-by-nc", "cc-by-nc"]),
        "other": ("Licensed under nothing at all, by no one 4.0", []),
    }
    frame = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id string, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert {k: sorted(n.label for n in r.notices) for k, r in found.items()} == {k: e for k, (_, e) in texts.items()}
    assert found["whole"].score == 1 and found["whole"].notices[0].first == 1
    assert licenses.LEAST_SHARE <= found["changed"].score < 1 and found["half"].score == 0


def test_common_words_equal_the_table():
    draw = random.Random(8)
    for _ in range(200):
        a, b = ([draw.randint(0, 4) for _ in range(draw.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert licenses.common_words(a, b) == table[-1][-1]


def test_an_empty_table_and_short_notices(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(empty).count() == 0
    with pytest.raises(ValueError):
        licenses.find_licenses(empty, notices=(("own", "too short"),))


def test_job_equals_regular_expressions(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: expected(r.text) for r in rows}
    found = licenses.document_licenses_job(spark, odd).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, [x for x in r.base_labels.split(",") if x]) for r in found} == want
    assert len(found) == len(rows)
    for r in found:
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        assert ("CC BY-NC 4.0" in (next(d.text for d in rows if d.doc_id == r.doc_id) or "")) == ("cc-by-nc" in r.labels)
