"""Token ids against the tokenizer library, and windows against their rules."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tradeflow.llm import packing, tokens

PIECES = ["'s", "'", "'re", "'LL", "s", "ab", "É", "ß", "1", "²", "٣", " ", "  ", "\n", "\t", "　", "!", "中", "😀", "\x1c", "́", "\U00030000", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_equal_the_librarys(vocabulary):
    draw = random.Random(1)
    library = Tokenizer.from_file(vocabulary)
    encoder = tokens.WordEncoder(open(vocabulary, encoding="utf-8").read())
    for _ in range(60):
        texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(20)]
        ids, ends = encoder.encode(texts)
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [p.tolist() for p in np.split(ids, ends)[:-1]] == expected


def test_windows_hold_every_id_once(spark, vocabulary):
    draw = random.Random(2)
    texts = [None, "", "word " * 900] + ["A sentence here. " * draw.randint(0, 30) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(vocabulary)
    pieces = packing.pack_documents(frame, vocabulary, window=128).collect()
    for i, text in enumerate(texts):
        own = sorted((r.start, r.length, bytes(r.ids)) for r in pieces if r.doc_id == i)
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p[2] for p in own) == np.array(ids, "<u4").tobytes()
        assert [p[0] for p in own] == [sum(q[1] for q in own[:k]) for k in range(len(own))]
    windows = {}
    for r in pieces:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in windows.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 128


def test_cuts_cost_least():
    draw = random.Random(3)
    for _ in range(50):
        places = np.array([0, *np.cumsum([draw.randint(1, 9) for _ in range(12)])])
        penalties = np.array([draw.randint(0, 5) for _ in places])
        best = {0: 0}
        for j in range(1, len(places)):
            last = j == len(places) - 1
            best[j] = min(
                best[i] + (0 if last else 16 - int(places[j] - places[i]) + int(penalties[j]))
                for i in range(j) if places[j] - places[i] <= 16
            )
        at, cost = 0, 0
        where = {int(p): int(c) for p, c in zip(places, penalties)}
        for cut in packing.choose_cuts(places, penalties, 16):
            assert cut - at <= 16
            cost += 0 if cut == places[-1] else 16 - (cut - at) + where[cut]
            at = cut
        assert at == places[-1] and cost == best[len(places) - 1]


def test_stages_keep_the_columns(spark, odd, vocabulary):
    """Each stage on rows with nulls and repeats, and on an empty table."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd))
        assert docs.columns == columns and docs.count() > 0
        assert stage(spark, docs.limit(0), odd).count() == 0
    assert corpus_pipeline.pack_windows(spark, docs, odd).count() >= docs.count()
