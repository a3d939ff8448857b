"""Near duplicates by SimHash, found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most ``d`` bits are cut into
``ceil((d + 1) / 2)`` segments; at least one segment then differs in at most
one bit. Each fingerprint is indexed under every segment with one bit struck
out, so such a pair shares a signature and meets in an equality join, where the
whole distance is verified.

Copies collapse first: only different fingerprints are indexed. Fingerprints
with a common signature are linked by a spanning forest, never pair by pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import link_components
from . import scan
from .tables import row_key, stored

BITS = 64

# Shingles hashed at the same time.
_SHINGLES = 1 << 14

_PLAIN = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_REPEATED = re.compile(b"  +")


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, repeats included: a bit is set
    if it is set in over half of the shingles' hashes. ASCII letters are
    lower-cased. A text of fewer words is one shingle; without words it is 0."""
    joined = _REPEATED.sub(b" ", text.lower().translate(_PLAIN)).strip(b" ")
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(blanks) + 2 - shingle)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.append(blanks, len(joined))[-n:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _SHINGLES):
        stop = min(at + _SHINGLES, n)
        spans = zip(starts[at:stop].tolist(), ends[at:stop].tolist())
        hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, stop - at)
        part = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def signature_masks(distance: int) -> np.ndarray:
    """For every segment and every bit in it, the segment without that bit."""
    segments = -(-(distance + 1) // 2)
    masks = []
    for bits in np.array_split(np.arange(BITS, dtype=np.uint64), segments):
        whole = np.bitwise_or.reduce(np.uint64(1) << bits)
        masks += [whole & ~(np.uint64(1) << b) for b in bits]
    return np.array(masks, np.uint64)


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all ``values`` connected by steps of at most ``distance``
    bits; every value is reached once."""
    links = []
    rest, queue = values, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
            continue
        value = queue.pop()
        near = np.bitwise_count(rest ^ value) <= distance
        if near.any():
            reached = rest[near]
            links.append((np.full(len(reached), value), reached))
            queue.extend(reached)
            rest = rest[~near]
    return links


def _links(distance: int):
    """Links among the fingerprints of each signature, from sorted rows."""

    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
        links = [(values[pairs][near], values[pairs + 1][near])]
        for at, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            links += spanning_links(values[at : at + n], distance)
        found = np.unique(np.stack([np.concatenate(side).view(np.int64) for side in zip(*links)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            size += batch.num_rows
            if size < 1 << 18:
                continue
            keys, values = (np.concatenate(side) for side in zip(*held))
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield linked(keys[:whole], values[:whole])
            held, size = [(keys[whole:], values[whole:])], len(keys) - whole
        if size:
            yield linked(*(np.concatenate(side) for side in zip(*held)))

    return run


def near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 3, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row`` (see :func:`.tables.row_key`), the identifier, ``fingerprint`` (as
    a long), ``group`` (a fingerprint that names the group of near copies) and
    ``component`` (the smallest identifier in that group) for every input row.
    A group is what steps of at most ``distance`` bits reach.

    Null and blank texts have fingerprint 0 and are linked like any others.
    Rows without an identifier take part but never name a component, unless no
    row of it has one. An empty table gives an empty result.
    """
    if not 0 <= distance < BITS // 2:
        raise ValueError("distance must be from 0 to 31 bits")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = scan.text_buffer(batch.column(2))
            marks = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            marks = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks)], ["row", "id", "fingerprint"])

    rows = documents.select(row_key(identifier, text).alias("row"), F.col(identifier).alias("id"), F.col(text).alias("text"))
    marked = stored(rows.mapInArrow(mark, rows.select("row", "id").schema.add("fingerprint", "long")))
    kinds = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    masks = signature_masks(distance)
    salts = scan.mix(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                keys = scan.mix((part[:, None] & masks) ^ salts).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(part.view(np.int64), len(masks)))], ["key", "value"]
                )

    links = (
        kinds.select("fingerprint")
        .mapInArrow(index, "key long, value long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_links(distance), "a long, b long")
    )
    grouped = link_components(links)
    group = F.coalesce("component", "fingerprint")
    members = kinds.join(grouped, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("mark"), group.alias("group"), "least"
    )
    names = members.groupBy(F.col("group").alias("named")).agg(F.min("least").alias("component"))
    named = members.join(names, F.col("group").eqNullSafe(F.col("named"))).select("mark", "group", "component")
    return marked.join(named, F.col("fingerprint").eqNullSafe(F.col("mark"))).select(
        "row", F.col("id").alias(identifier), "fingerprint", "group", "component"
    )


def near_duplicates_job(spark, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
