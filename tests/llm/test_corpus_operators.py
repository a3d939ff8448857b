"""Corpus operators against brute-force versions on small invented rows.

The rows hold nulls, empty and long texts, exact repeats, ties and columns whose
names clash with the operators' own.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import languages, mixing, shards, simhash, sketches, suffix_dedup, vector_search, warc, word_dedup

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"


def texts():
    """Invented prose in which passages are shared on purpose."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(400)]
    passages = [" ".join(draw.choices(words, k=60)) for _ in range(4)]
    out = [None, "", " \n\t", "one", "x" * 3000, "ab " * 900]
    for i in range(50):
        own = " ".join(draw.choices(words, k=draw.randint(1, 120)))
        out.append(own + draw.choice(["", " ", "\n"]) + draw.choice(passages)[draw.randint(0, 60) :] + " " + own[:50])
    return out + out[6:12]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "kept", "row") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[9], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(sequences, window):
    """Per sequence, which of its items lie in a window that occurs twice."""
    seen = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    marks = []
    for s in sequences:
        mark = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i : i + window])] > 1:
                mark[i : i + window] = [True] * window
        marks.append(mark)
    return marks


@pytest.mark.parametrize("merge_rows", [suffix_dedup.MERGE_ROWS, 3])
def test_repeated_bytes(documents, merge_rows):
    """Also where a seed has too many surroundings to be merged at once."""
    rows = [r.asDict() for r in documents.collect()]
    data = [(r["text"] or "").encode() for r in rows]
    expected = Counter(
        (r["doc_id"], bytes(b for b, gone in zip(d, m) if not gone), len(d), sum(m))
        for r, d, m in zip(rows, data, repeated(data, 60))
    )
    got = suffix_dedup.remove_repeated_bytes(documents, window=60, merge_rows=merge_rows).collect()
    assert Counter((r.document.doc_id, bytes(r.kept), r.n_bytes, r.n_removed) for r in got) == expected
    assert sum(r.n_removed for r in got) > 0


@pytest.mark.parametrize("window", [1, 2, 7, 20])
def test_repeated_words(documents, window):
    rows = [r.asDict() for r in documents.collect()]
    words = [re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in rows]
    expected = Counter(
        (r["doc_id"], " ".join(x for x, gone in zip(w, m) if not gone), len(w), sum(m))
        for r, w, m in zip(rows, words, repeated(words, window))
    )
    got = word_dedup.remove_repeated_words(documents, window=window).collect()
    assert Counter((r.document.doc_id, bytes(r.kept).decode(), r.n_words, r.n_removed) for r in got) == expected


def test_simhash_groups(documents):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, mark(r.text)) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, m, least[g]) for (i, m), g in zip(rows, group))
    got = simhash.near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component) for r in got) == expected


def test_signatures_find_every_pair_within_the_distance():
    draw = random.Random(1)
    for distance in (1, 3, 4, 6):
        masks = simhash.signature_masks(distance)
        for _ in range(200):
            a = draw.getrandbits(64)
            b = a
            for bit in draw.sample(range(64), distance):
                b ^= 1 << bit
            assert ((np.uint64(a) & masks) == (np.uint64(b) & masks)).any()


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", "d", None]), draw.choice([0, 1, 5, 40, 700, None])) for i in range(3000)]
    rows += [(9000, "tiny", 3), (9000, "tiny", 3)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows)
    taken, target, own = Counter(), {}, Counter()
    for r in mixed:
        taken[r.document.source] += (r.document.size or 0) * r.copies
        own[r.document.source] += r.document.size or 0
        target[r.document.source] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(own.values())) < 1
    assert target["tiny"] == 3 * own["tiny"]
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_knapsack_is_exact():
    draw = random.Random(3)
    for _ in range(100):
        lengths = np.array(draw.sample(range(1, 30), 4))
        counts = np.array([draw.randint(0, 3) for _ in lengths])
        budget = draw.randint(0, 90)
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {s + length * k for s in sums for k in range(count + 1)}
        taken = mixing.knapsack(lengths, counts, budget)
        assert (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_shards_are_even_and_gapless(documents):
    sized = documents.selectExpr("*", "coalesce(octet_length(text), 0) + 1L as size")
    got = shards.shuffle_into_shards(sized, shards=5, bucket_bytes=2000).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(r.document.doc_id for r in got) == Counter(r.doc_id for r in documents.collect())


def test_languages_on_unseen_texts(spark):
    draw = random.Random(5)
    letters = {"aa": "abcdef", "bb": "defghi"}
    make = lambda lang: " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(12))
    seen = [(make(lang), lang) for lang in letters for _ in range(60)] + [(None, "aa"), ("abc", None)]
    model = languages.train_language_model(spark.createDataFrame(seen, "text string, lang string"))
    unseen = [(make(lang), lang) for lang in letters for _ in range(30)]
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    got = languages.predict_languages(spark.createDataFrame(unseen + odd, "text string, lang_pred string"), model).collect()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.document.lang_pred == "und")
    right = [r.lang_pred == r.document.lang_pred for r in got if r.document.lang_pred != "und"]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_rare_languages_are_learned(spark):
    rows = [(f"common text {i}", "aa") for i in range(3000)] + [(f"žřž ůěš {i}", "bb") for i in range(4)]
    rows += [("the same", "cc")] * 3000
    model = languages.train_language_model(spark.createDataFrame(rows, "text string, lang string"), rows=50)
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(np.exp(model.prior), [3000 / 6004, 4 / 6004, 3000 / 6004])


def test_texts_without_letters_go_without_labels(spark):
    rows = [(1, None, None), (2, "12 !?", None), (3, "", None), (4, "é 1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [rows[3]]


def test_cut_passages_take_only_broken_characters(spark):
    """The passage's neighbours share a byte; replacement characters stay."""
    passage = " ".join(map(str, range(100)))
    rows = [(1, f"\ufffd one é{passage}é two \ufffd"), (2, f"three ĩ{passage}è four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {tuple(r) for r in got} == {(1, "\ufffd one  two \ufffd"), (2, "three  four")}


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nX: y", None), (4, "u", ""), (None, "u", "z")]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert {r.kind for r in got} == {"record"}
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        (1, "revisit", 2, 9), (2, "response", None, 9), (3, "revisit", 4, 0), (4, "response", None, 0), (None, "response", None, 1)
    }


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_keep_their_other_records(packed):
    """The damage is made for the test."""
    import gzip

    records = [warc.record_bytes(i, "http://a", f"<p>{i}</p>".encode() * 30, None, "2024-01-01T00:00:00Z") for i in range(9)]
    parts = [gzip.compress(r) if packed else r for r in records]
    parts[2] = parts[2][: len(parts[2]) // 2]
    parts[5] = parts[5][:-60] + b"#" * 40 + parts[5][-20:]
    found = list(warc.salvage(b"junk" + b"".join(parts)))
    assert [f["page_id"] for f in found if f["kind"] == "record"] == [0, 1, 3, 4, 6, 7, 8]
    gaps = [(f["offset"], f["length"]) for f in found if f["kind"] == "gap"]
    at = lambda i: 4 + sum(map(len, parts[:i]))
    assert gaps == [(0, 4), (at(2), len(parts[2])), (at(5), len(parts[5]))]


@pytest.mark.parametrize("damage", ["cut", "end of data", "overwritten", "checksum"])
def test_damaged_members_keep_the_records_before_the_damage(damage):
    """The damage is made for the test."""
    import gzip

    draw = random.Random(7)
    records = [warc.record_bytes(i, "http://a", draw.randbytes(90_000), None, "2024-01-01T00:00:00Z") for i in range(5)]
    member, following = gzip.compress(b"".join(records[:4])), gzip.compress(records[4])
    kept = [0, 1, 2]
    if damage == "overwritten":
        member = member[:-50_000] + b"#" * 40 + member[-49_960:]
    elif damage == "checksum":
        member, kept = member[:-8] + b"#" * 8, [0, 1, 2, 3]
    else:
        member = member[:-50_000]
    if damage == "end of data":
        following = b""
    found = list(warc.salvage(member + following))
    sound = [f for f in found if f["kind"] == "record"]
    assert [f["page_id"] for f in sound] == kept + [4] * bool(following)
    assert all("damaged" in f["problem"] for f in sound[: len(kept)])
    (gap,) = [f for f in found if f["kind"] == "gap"]
    assert gap["offset"] == sound[0]["length"] > 90_000 * len(kept)
    assert gap["offset"] + gap["length"] == len(member)


def test_search_is_exact(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-50, 50, (900, 8))
    vectors[100:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, [1] * 8), (901, [3]), (902, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    expected = set()
    whole = np.vstack([vectors, np.zeros((1, 8), int), [[3] + [0] * 7], np.zeros((1, 8), int)])
    use = np.array([i for i in range(903) if i != 900])
    for q in range(0, 900, 90):
        others = use[use != q]
        scores = whole[others] @ whole[q]
        for rank, j in enumerate(np.lexsort((others, -scores))[:10]):
            expected.add((q, rank + 1, int(others[j]), int(scores[j])))
    got = vector_search.top_inner_products(frame, "vec_id % 90 = 0", page_rows=64)
    assert {tuple(r) for r in got.collect()} == expected


def test_sketches(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, " ".join(words)), (4, None), (5, "a b"), (5, "a  b ")]
    got = sketches.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by = {r.doc_id: r for r in got}
    assert len(got) == 6
    assert by[1].sketch == by[3].sketch and by[4].sketch == []
    assert {tuple(r.sketch) for r in got if r.doc_id == 5} == {tuple(by[5].sketch)}
    assert abs(by[1].near_next - 996 / 3996) < 0.06
    assert by[1].edited == rows[0][1][: len(rows[0][1]) - len(rows[0][1]) // 4] + rows[1][1][: len(rows[0][1]) // 4]


def test_sketches_of_short_texts(spark):
    """Short texts are compared exactly, merged sketches are those of both texts
    together, and a short text is found in a long one that holds it."""
    words = [f"w{i}" for i in range(3000)]
    pairs = [(words[i : i + n], words[i : i + n - n // 4] + ["new"] * (n // 4)) for n in range(5, 40) for i in (0, 50, 900)]
    pairs += [(words[i : i + 12], words) for i in range(0, 2900, 100)] + [(words[:90], words[86:180]), (words[:90], words[86:900])]
    frame = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(a + b[4:])) for a, b in pairs], "a string, b string, ab string")
    for name in ("a", "b", "ab"):
        frame = sketches.with_sketch(frame, name, f"{name}_sketch")
    a, b = F.col("a_sketch"), F.col("b_sketch")
    got = frame.select(
        sketches.likeness(a, b).alias("likeness"),
        sketches.containment(a, b).alias("containment"),
        sketches.merged(a, b).alias("merged"),
        "ab_sketch",
    ).collect()
    shingles = lambda text: {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))}
    for (left, right), r in zip(pairs[:-2], got):
        one, other = shingles(left), shingles(right)
        if len(right) < 40:
            assert r.likeness == len(one & other) / len(one | other)
            assert r.containment == len(one & other) / len(one)
        else:
            assert r.containment in (1, None)
    assert sum(r.containment == 1 for r in got[105:-2]) >= 27
    assert all(r.merged == r.ab_sketch for r in got[-2:])


def test_empty_tables(spark, empty, scratch):
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0
    assert word_dedup.remove_repeated_words(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert mixing.mix_sources(empty.selectExpr("*", "1L as size")).count() == 0
    assert shards.shuffle_into_shards(empty.selectExpr("*", "1L as size")).count() == 0
    assert sketches.edit_likeness(empty).count() == 0
    model = languages.train_language_model(empty)
    assert languages.predict_languages(empty, model).count() == 0
    nothing = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(nothing, "true").count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
