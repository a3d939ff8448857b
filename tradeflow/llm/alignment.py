"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers encode every text whole. Where a token of each ends at the same
byte and the next ones start with a space, the text is cut: between two such
anchors lies a *window*, a pair of id tuples. Corpora repeat words, so windows
repeat too, and those with the same ids are aligned once.

How many documents link two ids is counted over the whole corpus, but no list
of pairs is kept per document: documents are handled in blocks with one list of
windows, and a block only asks for the totals of the pairs in its windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import scan
from .tables import packed, stored, unpacked
from .tokens import WordEncoder

# Characters of text in a block.
BLOCK_CHARS = 1 << 20

# Blocks that are read from storage at the same time.
_GROUP = 4

# Rows whose texts are made Python strings at the same time.
_ROWS = 256

# Per document of a block: ids of each tokenizer and windows. Per window: its
# number in the block's list of windows.
_NUMBERS = ("firsts", "seconds", "sizes", "windows")
ALIGNED = "n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers up from ``starts[i]``, for every i."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _strings(column: pa.Array) -> Iterator[str]:
    for at in range(0, len(column), _ROWS):
        yield from column.slice(at, _ROWS).to_pylist()


class Spelling:
    """A list of byte strings, written out by number."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(strings), np.uint8)

    def write(self, numbers: np.ndarray) -> np.ndarray:
        return self._bytes[ranges(self._starts[numbers], self.lengths[numbers])]


class PlainWordEncoder(WordEncoder):
    """A byte-level encoder to which the names of special tokens are text. Every
    text gets a space in front."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._added = []
        self.spelling = Spelling([self.token_bytes.get(i, b"") for i in range(self.size)])

    @cached_property
    def _whole(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.encode([" " + t for t in texts])
        return ids.astype(np.int64), np.asarray(ends, np.int64)


class PieceEncoder:
    """A sentencepiece model; it puts a space in front of a text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in numbers]
        self.spelling = Spelling(
            [
                bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in zip(numbers, pieces)
            ]
        )

    def encode_spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode(texts, num_threads=1)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return np.fromiter(chain.from_iterable(found), np.int64, int(ends[-1])), ends


@lru_cache(maxsize=1)
def _encoders(first: str, second: bytes) -> tuple[PlainWordEncoder, PieceEncoder]:
    return PlainWordEncoder(first), PieceEncoder(second)


@lru_cache(maxsize=1)
def _numerals(size: int) -> Spelling:
    """Decimal numbers below ``size``, each with room for a separator."""
    return Spelling([b"%d " % i for i in range(size)])


def _sorted_once(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of every group and how often each occurs."""
    found, count = np.unique((group << 32) | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, count


_SEPARATORS = np.frombuffer(b"|;\n,", np.uint8)
_BLANKED = bytes.maketrans(_SEPARATORS.tobytes(), b"    ")


def _as_text(groups: list[np.ndarray], ids: list[np.ndarray], last: np.ndarray) -> bytes:
    """The ids of all groups as ``a1,a2|b1;``, with a line feed instead of the
    semicolon after a window's ``last`` group."""
    sides = np.repeat([0, 1], [len(i) for i in ids])
    group, number = np.concatenate(groups), np.concatenate(ids)
    order = np.argsort(group * 2 + sides, kind="stable")
    group, side, number = group[order], sides[order], number[order]
    numerals = _numerals(int(number.max()) + 1 if number.max() >= 1 << 16 else 1 << 16)
    text = numerals.write(number)
    closes = np.zeros(int(last[-1]) + 1, np.int64)
    closes[last] = 1
    more = np.append((group[1:] == group[:-1]) & (side[1:] == side[:-1]), False)
    text[np.cumsum(numerals.lengths[number]) - 1] = _SEPARATORS[np.where(more, 3, side * (1 + closes[group]))]
    return text.tobytes()


def read_links(written: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the lines of :func:`_as_text`, one for each window: both ids of every
    link in one number and how often it occurs; links and groups per window."""
    marks = np.frombuffer(written, np.uint8)
    marks = marks[np.isin(marks, _SEPARATORS)]
    number = np.fromstring(written.translate(_BLANKED), np.int64, sep=" ")
    bar, closes = marks == ord("|"), (marks == ord(";")) | (marks == ord("\n"))
    group = np.cumsum(closes) - closes
    second = np.cumsum(bar) - bar > group
    last = group[marks == ord("\n")]
    owner, a, times_a = _distinct(group[~second], number[~second])
    partner, b, times_b = _distinct(group[second], number[second])
    partners = np.bincount(partner, minlength=int(last[-1]) + 1)
    mate = ranges((np.cumsum(partners) - partners)[owner], partners[owner])
    which = np.repeat(np.arange(len(owner)), partners[owner])
    links = np.bincount(np.searchsorted(last, owner[which]), minlength=len(last))
    return (a[which] << 32) | b[mate], times_a[which] * times_b[mate], links, np.diff(last, prepend=-1)


def align_texts(texts: list[str], first: PlainWordEncoder, second: PieceEncoder) -> dict[str, np.ndarray | bytes]:
    """One block: ``_NUMBERS``, the listed windows (``written``, a line each), the
    ``pairs`` of ids that they link and the number of texts that link each pair. A
    text that is empty, or that the tokens of either tokenizer do not spell
    exactly, has no tokens."""
    sides = []
    for encoder in (first, second):
        ids, ends = encoder.encode_spaced(texts)
        written = encoder.spelling.write(ids).tobytes()
        stops = np.concatenate([[0], np.cumsum(encoder.spelling.lengths[ids])])[np.concatenate([[0], ends])]
        sides.append((ids, np.diff(ends, prepend=0), written, stops.tolist(), encoder.spelling.lengths))
    (_, _, one, at_one, _), (_, _, two, at_two, _) = sides
    spaced = [b" " + t.encode() if t else b"" for t in texts]
    exact = np.array(
        [
            bool(t) and t == one[at_one[i] : at_one[i + 1]] == two[at_two[i] : at_two[i + 1]]
            for i, t in enumerate(spaced)
        ]
    )
    data = np.frombuffer(b"".join([t for t, e in zip(spaced, exact) if e]) + b" ", np.uint8)
    counts = [np.where(exact, n, 0) for _, n, _, _, _ in sides]
    tokens = [ids[np.repeat(exact, n)] for ids, n, _, _, _ in sides]
    stops = [np.cumsum(lengths[ids]) for ids, (_, _, _, _, lengths) in zip(tokens, sides)]
    ended = np.zeros((2, len(data)), bool)
    for side in (0, 1):
        ended[side, stops[side]] = True
    shared = ended[0] & ended[1]
    anchors = shared & (data == 32)
    places = np.flatnonzero(anchors)
    sizes = np.diff(np.searchsorted(places, np.cumsum([0] + [len(t) * e for t, e in zip(spaced, exact.tolist())]), side="right"))
    out = {"firsts": counts[0], "seconds": counts[1], "sizes": sizes}
    if not len(places):
        none = np.zeros(0, np.int64)
        return out | {"windows": none, "written": b"", "pairs": none, "holders": none}

    # Windows with the same ids are told apart from others by hash.
    ends = [np.flatnonzero(anchors[s]) + 1 for s in stops]
    starts = [np.concatenate([[0], e[:-1]]) for e in ends]
    marks = [
        scan.PrefixHash(scan.mix(ids.astype(np.uint64) + np.uint64(1))).between(a, b)
        for ids, a, b in zip(tokens, starts, ends)
    ]
    _, sample, windows = np.unique(
        scan.mix(marks[0] + marks[1] * np.uint64(0xA0761D6478BD642F)), return_index=True, return_inverse=True
    )

    ids, group, last = [], [], []
    for side in (0, 1):
        count = (ends[side] - starts[side])[sample]
        at = ranges(starts[side][sample], count)
        closes = shared[stops[side][at]]
        ids.append(tokens[side][at])
        group.append(np.cumsum(closes) - closes)
        last.append(group[-1][np.cumsum(count) - 1])
    written = _as_text(group, ids, last[0])
    linked, _, links, _ = read_links(written)
    pairs, kinds = np.unique(linked, return_inverse=True)

    # Each document counts once for every pair that it links.
    document = np.repeat(np.arange(len(texts)), sizes)
    seen = _sorted_once(document * len(sample) + windows)
    document, listed = seen // len(sample), seen % len(sample)
    held = kinds[ranges((np.cumsum(links) - links)[listed], links[listed])]
    holders = _sorted_once(np.repeat(document, links[listed]) * len(pairs) + held) % len(pairs)
    holders = np.bincount(holders, minlength=len(pairs))
    return out | {"windows": windows, "written": written, "pairs": pairs, "holders": holders}


def _summed(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``counts`` values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts)])])


def align_tokens(
    documents: DataFrame, first: str, second: str, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (the JSON file ``first``,
    applied to each text with a space in front) with those of a sentencepiece
    model (the file ``second``). Tokens lie in one group up to the next byte at
    which a token of each tokenizer ends; every two of them are linked.

    Returns one row per input row: the identifier, the tokens of each tokenizer,
    groups, links, ``n_best`` (links to the partner that most documents link to
    the first tokenizer's id, ties included), ``count_sum`` (over all links, how
    many documents link the two ids) and ``groups``, such as ``17,4|230;9|8``.

    Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty ``groups``. Repeated rows count as often as they
    occur. An empty table gives an empty result. Other columns are not read.
    """
    with open(first, encoding="utf-8") as file, open(second, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    rows = documents.select(F.col(f"`{identifier}`").alias("name"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["name"].dataType

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*shared.value)
        block = TaskContext.get().partitionId() << 33
        held, texts, size = [], [], 0

        def finished() -> pa.RecordBatch:
            found = align_texts(texts, *encoders)
            numbers = {name: np.asarray(found[name], np.int32) for name in _NUMBERS}
            data = packed(**numbers, written=np.frombuffer(found["written"], np.uint8))
            columns = [[block], [pa.concat_arrays(held)], [data], [found["pairs"]], [found["holders"]]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        for batch in batches:
            names = pa.list_(batch.schema.field(0).type)
            numbers = pa.list_(pa.int64())
            fields = pa.schema(
                [("block", pa.int64()), ("names", names), ("data", pa.binary()), ("pairs", numbers), ("holders", numbers)]
            )
            first = 0
            for at, piece in enumerate(_strings(batch.column(1))):
                texts.append(piece)
                size += len(piece)
                if size >= BLOCK_CHARS:
                    held.append(batch.column(0).slice(first, at + 1 - first))
                    yield finished()
                    held, texts, size, first, block = [], [], 0, at + 1, block + 1
            if first < batch.num_rows:
                held.append(batch.column(0).slice(first))
        if texts:
            yield finished()

    blocks = rows.mapInArrow(
        align, f"block long, names array<{kind.simpleString()}>, data binary, pairs array<long>, holders array<long>"
    )
    blocks = stored(blocks, rows_in_group=_GROUP)
    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("of")).select(
        "block", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders")
    )
    # An id has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    totals = asked.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("best", F.col("n") == F.max("n").over(partners))
    told = asked.join(totals.withColumnRenamed("pair", "counted"), F.col("pair").eqNullSafe(F.col("counted")))

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        firsts, seconds, sizes, windows, written = unpacked(block.column("data")[0].as_py())
        written = written.tobytes()
        sums = [np.zeros(len(sizes), np.int64)] * 4
        if written:
            linked, times, links, groups = read_links(written)
            known = answers.column("pair").to_numpy()
            order = np.argsort(known)
            at = order[np.searchsorted(known, linked, sorter=order)]
            best, count = answers.column("best").to_numpy()[at], answers.column("n").to_numpy()[at]
            per_window = [groups, *(_summed(v, links) for v in (times, times * best, times * count))]
            sums = [_summed(v[windows], sizes) for v in per_window]
        lines, listed, stops = written.split(b"\n"), windows.tolist(), np.cumsum(sizes).tolist()
        texts = [b";".join(map(lines.__getitem__, listed[a:b])) for a, b in zip([0, *stops], stops)]
        columns = map(pa.array, (firsts.astype(np.int64), seconds.astype(np.int64), *sums))
        texts = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.Table.from_arrays([block.column("names")[0].values, *columns, texts], names)

    names = [identifier, *(f.split()[0] for f in ALIGNED.split(", "))]
    schema = documents.select(F.col(f"`{identifier}`")).schema
    for field in ALIGNED.split(", "):
        schema = schema.add(*field.split())
    told = told.select(F.col("block").alias("asked_by"), "pair", "n", "best")
    return blocks.select("block", "names", "data").groupBy("block").cogroup(told.groupBy("asked_by")).applyInArrow(finish, schema)


def aligned_tokens_job(spark, source_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document. The files are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    TOKENIZER_DIR unless given."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(documents, first, second).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )
