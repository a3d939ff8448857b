"""Token alignment against a plain version that compares every pair of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradeflow.llm import alignment

# Made-up texts: spaces in rows, control characters, scripts that fall back to
# bytes, names of special tokens, a character that the second model rewrites.
TEXTS = [
    "The quick brown fox, it's 12345 times quicker!",
    "The quick brown fox, it's 12345 times quicker!",
    "  two  spaces   and a tail  ",
    " ",
    "",
    None,
    "line\nbreaks\r\n\tand\ttabs \n  x",
    "<|endoftext|> is text, <s> and </s> too",
    "日本語のテキスト and العربية, naïve café 😀😀",
    "rewritten▁mark",
    "nul\x00 inside",
    "ababababababababababababababab" * 40,
    "x" * 3000 + " end",
    "unassigned ͸ character",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_of_letter():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _expected(rows, files):
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = _byte_of_letter()
    grouped = []
    for name, text in rows:
        spaced = b" " + (text or "").encode()
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            grouped.append((name, []))
            continue
        groups, left, right = [], list(zip(a, a_bytes)), list(zip(b, b_bytes))
        while left:
            one, two, x, y = [], [], 0, 0
            while not one or x != y:
                if x <= y:
                    i, s = left.pop(0)
                    one.append(i)
                    x += len(s)
                else:
                    i, s = right.pop(0)
                    two.append(i)
                    y += len(s)
            groups.append((one, two))
        grouped.append((name, groups))
    holders = Counter()
    for _, groups in grouped:
        holders.update({(a, b) for one, two in groups for a in one for b in two})
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    out = []
    for name, groups in grouped:
        links = [(a, b) for one, two in groups for a in one for b in two]
        text = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        out.append(
            (
                name,
                sum(len(one) for one, _ in groups),
                sum(len(two) for _, two in groups),
                len(groups),
                len(links),
                sum(holders[p] == most[p[0]] for p in links),
                sum(holders[p] for p in links),
                text,
            )
        )
    return out


def _key(row):
    return (row[0] is None, row[0] or 0, row[-1])


@pytest.mark.parametrize("block", [1, 200, 1 << 21])
def test_every_pair_of_tokens_is_compared(spark, files, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    rows = [(i if i != 3 else None, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0])]
    documents = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], "doc_id long, text string, groups string, block int")
    found = alignment.align_tokens(documents.repartition(3), *files)
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_expected(rows, files), key=_key)


def test_an_empty_table_and_blank_texts(spark, files):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(documents, *files).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_tokens(blank, *files).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]


def test_job_digests_the_groups(spark, files, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    expected = sorted(
        (*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in _expected(rows, files)
    )
    assert sorted(map(tuple, alignment.aligned_tokens_job(spark, odd).collect())) == expected
