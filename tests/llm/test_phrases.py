"""Phrases against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradeflow.llm import phrases


def counts(rows, most_words):
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return found, totals


def expected(rows, most_words, least):
    found, totals = counts(rows, most_words)
    out = set()
    for lang, f in found.items():
        candidates = {p for p, a in f.items() if a >= least and len(p) > 1}
        for p in candidates:
            inside = any(
                len(q) > len(p) and f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q))) for q in candidates
            )
            if inside:
                continue
            a, n = f[p], totals[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
    return out


def invented(seed, n=120):
    """Made-up texts from few words, so that phrases repeat."""
    draw = random.Random(seed)
    words = ["New", "york", "city", "é", "Ab", "x", "日本", "\x00", "\xa0", "-", "a\x1cb"]
    joints = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "?"]
    rows = [(None, "new york city " * 6), ("und", "New York"), ("a", None), ("a", ""), ("a", " \t."), ("b", "one")]
    for _ in range(n):
        text = "".join(draw.choice(words) + draw.choice(joints) for _ in range(draw.randint(1, 40)))
        rows.append((draw.choice(["a", "a", "b", None]), text + "red blue green grey" * draw.randint(0, 1)))
    return rows + rows[-3:]


@pytest.mark.parametrize("size, most_words, least", [(1, 5, 3), (300, 5, 4), (1 << 24, 5, 2), (1 << 24, 3, 5), (1 << 24, 2, 2)])
def test_phrases_equal_plain_counts(spark, monkeypatch, size, most_words, least):
    monkeypatch.setattr(phrases, "SHARD_BYTES", size)
    rows = invented(size + most_words)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.find_phrases(frame, most_words=most_words, least=least).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, most_words, least)


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Made-up counts whose products need more than 64 bits."""
    big = 10**11
    table = spark.createDataFrame([("a", "x", 3 * big + 1), ("a", "y", 5 * big + 7), ("a", "x y", 2 * big + 3)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("a", 10**13 + 9)], "lang string, total long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: (table, totals))
    row = phrases.find_phrases(None).first()
    assert row.score == 1000 * (2 * big + 3) * (10**13 + 9) // ((3 * big + 1) * (5 * big + 7))


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_phrases(empty).count() == 0


def test_job_ranks_every_language(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    want = []
    by_language = defaultdict(list)
    for row in expected(rows, 5, 100):
        by_language[row[0]].append(row)
    for lang, found in by_language.items():
        found.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        want += [(lang, i, *r[1:]) for i, r in enumerate(found[:50], 1)]
    assert sorted(map(tuple, phrases.document_phrases_job(spark, odd, limit=50).collect())) == sorted(want)


def test_long_phrases_only_grow_from_frequent_ones():
    """Five words whose pairs are all frequent, but of three words only two phrases."""
    text = np.array([0, 1, 2, 3, 4, 0, 5, 1, 2, 3, 0, 2, 3, 4, 5, 0], np.int32)
    frequent = phrases.occurrences(text, np.array([[1, 2, 3], [2, 3, 4]]))
    assert np.flatnonzero(frequent).tolist() == [1, 2, 7, 11]
    assert phrases.frequent_stretches(text, frequent, 3).tolist() == [0, 1, 2, 3, 4, 0]
    assert phrases.frequent_stretches(text, frequent[:0], 3).tolist() == [0]
