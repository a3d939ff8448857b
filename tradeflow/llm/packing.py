"""Order-preserving packing of token streams into fixed windows.

Documents stay in order. A dynamic programme chooses where windows end, at
document or sentence boundaries, so that padding plus penalties for cutting a
document is least. The cost of a window is linear in its start and end, so a
monotone queue finds each boundary's best predecessor in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import word_encoder

WINDOW = 2048
END_ID = 1

# What a cut costs, in tokens of padding.
SENTENCE_CUT = 4
OPEN_CUT = 32

# Without a boundary for this long, any place at this distance may be cut.
_OPEN_STEP = 128
_NEAREST = 8
_BLOCK_CHARS = 1 << 19

PIECES = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Window ends among ``places`` (ascending, from 0) for the least padding
    plus penalties; the last window ends at the last place and is not padded.
    Neighbouring places must be at most ``window`` apart."""
    position, penalty = places.tolist(), penalties.tolist()
    before = [0] * len(position)
    score = [0] * len(position)  # cost so far plus position
    queue = deque([0])
    for j in range(1, len(position)):
        at = position[j]
        while position[queue[0]] < at - window:
            queue.popleft()
        best = queue[0]
        before[j] = best
        value = score[j] = score[best] + window + penalty[j]
        while queue and score[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    last = len(position) - 1
    first = int(np.searchsorted(places, position[last] - window))
    # Without its padding, the last window costs nothing wherever it starts.
    at = min(range(first, last), key=lambda i: score[i] - position[i]) if last else 0
    cuts = [last] if last else []
    while at:
        cuts.append(at)
        at = before[at]
    return [position[c] for c in reversed(cuts)]


def boundaries(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end and what each costs. ``ends`` are the
    documents' ends, ``closing`` says which ids close a sentence."""
    sentences = np.flatnonzero(closing[ids]) + 1
    sentences = sentences[np.diff(sentences, append=len(ids) + window) >= _NEAREST]
    places = np.union1d(sentences, np.concatenate([[0], ends]))
    gaps = np.flatnonzero(np.diff(places) > min(2 * _OPEN_STEP, window))
    step = min(_OPEN_STEP, window)
    more = [np.arange(places[g] + step, places[g + 1], step) for g in gaps]
    opened = np.concatenate(more) if more else np.zeros(0, np.int64)
    penalties = np.concatenate([np.where(np.isin(places, ends), 0, SENTENCE_CUT), np.full(len(opened), OPEN_CUT)])
    places = np.concatenate([places, opened])
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def pack_documents(
    documents: DataFrame, tokenizer: str, window: int = WINDOW, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document in a window: the identifier, ``start`` and
    ``length`` in the document's ids, ``doc_tokens``, ``sequence_id``, ``offset``
    in the window and the ``ids`` as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON), read once
    by the caller. Every document ends with the id 1, also a null or empty one.
    Each input partition is packed by itself, in its order; what is left at its
    end goes into windows of falling powers of two, which need no padding.
    Repeated rows are packed as often as they occur; an empty table gives an
    empty result.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two from 2")
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(identifier), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        closing = np.zeros(max(encoder.size, END_ID + 1), bool)
        for i, token in encoder.token_bytes.items():
            closing[i] = token.rstrip(b" \t\r\n\"')").endswith((b".", b"!", b"?")) or b"\n" in token
        sequence = TaskContext.get().partitionId() << 33
        # What the last window holds so far: ids, and per document its end in
        # them, identifier, ids before and ids in all.
        held = (np.zeros(0, np.uint32), np.zeros(0, np.int64), None, np.zeros(0, np.int64), np.zeros(0, np.int64))

        def pieces(held: tuple, cuts: np.ndarray, number: int) -> pa.RecordBatch:
            ids, ends, names, before, totals = held
            stop = cuts[-1]
            inner = np.union1d(ends[ends < stop], cuts)
            starts = np.concatenate([[0], inner[:-1]])
            owner = np.searchsorted(ends, starts, side="right")
            window_of = np.searchsorted(cuts, starts, side="right")
            opens = np.concatenate([[0], cuts])[window_of]
            begins = np.concatenate([[0], ends])[owner]
            data = pa.py_buffer(ids[:stop].astype("<u4").tobytes())
            offsets = pa.py_buffer((np.concatenate([[0], inner]) * 4).astype(np.int32).tobytes())
            return pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(owner)),
                    pa.array(before[owner] + starts - begins),
                    pa.array(inner - starts),
                    pa.array(totals[owner]),
                    pa.array(number + window_of),
                    pa.array(starts - opens),
                    pa.Array.from_buffers(pa.binary(), len(inner), [None, offsets, data]),
                ],
                [identifier, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        def rest(held: tuple, stop: int) -> tuple:
            ids, ends, names, before, totals = held
            owner = int(np.searchsorted(ends, stop, side="right"))
            begin = int(ends[owner - 1]) if owner else 0
            before = before[owner:].copy()
            if len(before):
                before[0] += stop - begin
            return ids[stop:], ends[owner:] - stop, names.slice(owner), before, totals[owner:]

        for batch in batches:
            texts = batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                first, size = at, 0
                while at < len(texts) and (at == first or size + len(texts[at]) <= _BLOCK_CHARS):
                    size += len(texts[at])
                    at += 1
                ids, ends = encoder.encode(texts[first:at])
                ids = np.insert(ids, ends, END_ID)
                ends = ends + np.arange(1, len(ends) + 1)
                totals = np.diff(ends, prepend=0)
                names = batch.column(0).slice(first, at - first)
                if len(held[0]):
                    names = pa.concat_arrays([held[2], names])
                held = (
                    np.concatenate([held[0], ids]),
                    np.concatenate([held[1], ends + len(held[0])]),
                    names,
                    np.concatenate([held[3], np.zeros(len(ends), np.int64)]),
                    np.concatenate([held[4], totals]),
                )
                cuts = np.array(choose_cuts(*boundaries(held[0], held[1], closing, window), window))[:-1]
                if len(cuts):
                    yield pieces(held, cuts, sequence)
                    sequence += len(cuts)
                    held = rest(held, int(cuts[-1]))
        if left := len(held[0]):
            powers = [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
            yield pieces(held, np.cumsum(powers), sequence)

    schema = rows.select(identifier).schema
    for field in PIECES.split(", "):
        schema = schema.add(*field.split())
    return rows.mapInArrow(pack, schema)


def packed_documents_job(spark, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document in its training window. The vocabulary is
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR unless given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(documents, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
