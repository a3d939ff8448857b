"""Removing long byte strings that occur more than once (suffix-array dedup).

Only suffixes at content-chosen seeds are looked at: a window of ``window``
bytes that occurs twice has the same seed at the same place both times, so no
repeat is lost, and text whose seed is unique is not shuffled.

The suffixes of a seed that occurs several times meet in one task and are ranked
there, one symbol deeper each round: the rank at the next depth follows from the
rank at this depth and the next symbol. Symbols after the seed and before it are
both ranked; a window is repeated when its suffix shares its rank at full depth
with another one. Stretches that are equal as a whole, and seeds with very many
surroundings, are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import scan
from .stretches import covered, each_text, pack_place, repeated_stretches, stretches, unpack_place, with_places
from .tables import row_key

# Suffixes refined at once; a seed with more different surroundings than this
# has its windows counted by hash, which combines before the shuffle.
MERGE_ROWS = 16_384

_SUFFIXES = "key long, row long, place long, known boolean, around binary"


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = 200,
    identifier: str = "doc_id",
    text: str = "text",
    merge_rows: int = MERGE_ROWS,
    whole_characters: bool = False,
) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string starting at two or
    more places of the corpus (overlaps and repeats within a document count).
    With ``whole_characters``, the rest of a UTF-8 character that loses a byte is
    cut too.

    Returns one row per input row: ``document`` (a struct of the input's other
    columns), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``. Null texts count as empty and keep zero bytes; texts shorter
    than the window are kept whole; an empty table gives an empty result. Column
    names of the input cannot clash, because they stay inside ``document``.
    """
    if not 8 <= window < 4096:
        raise ValueError("window must be from 8 to 4095 bytes")
    seed = max(4, window // 6)
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    rows = documents.select(
        row_key(identifier, text).alias("row"),
        F.struct(*others).alias("document"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    repeats = repeated_stretches(stretches(rows, window, seed, words=False))
    wide = repeats.open.groupBy("key").count().where(F.col("count") > merge_rows)
    wide = wide.select(F.col("key").alias("wide_key"))
    in_wide = F.col("key").eqNullSafe(F.col("wide_key"))
    merged = (
        _suffixes(rows, repeats.open.join(wide, in_wide, "left_anti"), window)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_merge(window, seed, merge_rows), "row long, place long")
    )
    found = repeats.whole.unionAll(merged)
    if not wide.isEmpty():
        hot = _suffixes(rows, repeats.open.join(wide, in_wide, "left_semi"), window)
        found = found.unionAll(_counted_windows(hot, window))
    work = _cut(window, whole_characters)
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    listed = with_places(rows, found.select("row", F.col("place").alias("entry")), "left")
    result = listed.select("document", "text", "places")
    schema = result.select("document").schema.add("kept", "binary")
    for name in names[1:]:
        schema = schema.add(name, "long")
    return result.mapInArrow(each_text(work, names, kinds, "text", ["document"]), schema)


def _suffixes(rows: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The text around each seed of ``places(row, key, place, known)``."""
    entries = places.select("row", F.struct("key", "place", "known").alias("entry"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                data, offsets = scan.text_buffer(piece.column("text"))
                lists = piece.column("places")
                each = lists.flatten()
                counts = np.diff(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]))
                doc = np.repeat(np.arange(piece.num_rows), counts)
                place = each.field("place").to_numpy(zero_copy_only=False)
                low, high, _ = unpack_place(place)
                begin, end = offsets[doc] + low, offsets[doc] + high + window
                around = [data[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
                row = piece.column("row").to_numpy(zero_copy_only=False)[doc]
                columns = [each.field("key"), pa.array(row), pa.array(place), each.field("known"), pa.array(around, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row", "place", "known", "around"])

    # The struct stays in the mapped columns, so that this join and the last
    # one read the same shuffled copy of the texts.
    return with_places(rows, entries, "inner").mapInArrow(cut, _SUFFIXES)


def _refined(rank: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Ranks one symbol deeper."""
    return np.unique(rank * 512 + symbols, return_inverse=True)[1]


def _merge(window: int, seed: int, merge_rows: int):
    """Merge the suffix lists of whole seeds, about ``merge_rows`` at a time."""
    reach = window - seed

    def interleave(batch: pa.Table) -> pa.RecordBatch:
        n = batch.num_rows
        key = batch.column("key").to_numpy()
        row = batch.column("row").to_numpy()
        known = batch.column("known").to_numpy()
        low, high, at = unpack_place(batch.column("place").to_numpy())
        data, offsets = scan.text_buffer(batch.column("around"))
        data = np.concatenate([data.astype(np.int64), [256]])

        def symbol(place: np.ndarray) -> np.ndarray:
            """The symbols at text positions; 256 outside a suffix's text."""
            inside = (place >= low) & (place < high + window)
            return data[np.where(inside, offsets[:-1] + place - low, len(data) - 1)]

        group = np.unique(key, return_inverse=True)[1]
        after = np.empty((reach + 1, n), np.int32)
        after[0] = rank = group
        for depth in range(reach):
            after[depth + 1] = rank = _refined(rank, symbol(at + seed + depth))
        repeated = np.zeros((n, reach + 3), bool)
        rank = group
        for back in range(reach + 1):
            if back:
                rank = _refined(rank, symbol(at - back))
            valid = np.flatnonzero((at - back >= low) & (at - back <= high))
            if len(valid):
                pair = rank[valid] * n + after[reach - back][valid]
                _, inverse, count = np.unique(pair, return_inverse=True, return_counts=True)
                repeated[valid, back + 1] = count[inverse] > 1
        repeated[known] = False
        edges = np.diff(repeated.astype(np.int8), axis=1)
        which, first = np.nonzero(edges == 1)
        _, last = np.nonzero(edges == -1)
        start = at[which] - (last - 1)
        stop = at[which] - first
        return pa.RecordBatch.from_arrays([pa.array(row[which]), pa.array(pack_place(start, stop, start))], ["row", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, merge_rows):
                held.append(batch.slice(at, merge_rows))
                size += held[-1].num_rows
                if size < merge_rows:
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield interleave(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = table.num_rows - whole
        if size:
            yield interleave(pa.Table.from_batches(held).combine_chunks())

    return run


def _counted_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """``(row, place)`` of repeated windows, by counting each window's hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                piece = batch.slice(start, 1024)
                data, offsets = scan.text_buffer(piece.column("around"))
                low, high, _ = unpack_place(piece.column("place").to_numpy())
                count = high - low + 1
                doc = np.repeat(np.arange(piece.num_rows), count)
                step = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                begin = offsets[doc] + step
                value = scan.PrefixHash(scan.byte_symbols(data)).between(begin, begin + window)
                place = low[doc] + step
                columns = [
                    pa.array(value.view(np.int64)),
                    pa.array(piece.column("row").to_numpy()[doc]),
                    pa.array(pack_place(place, place, place)),
                    piece.column("known").take(pa.array(doc)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["value", "row", "place", "known"])

    windows = suffixes.mapInArrow(hashed, "value long, row long, place long, known boolean")
    again = windows.groupBy(F.col("value").alias("v")).count().where("count > 1").select("v")
    return (
        windows.where("not known")
        .join(again, F.col("value").eqNullSafe(F.col("v")), "left_semi")
        .select("row", "place")
    )


def _cut(window: int, whole_characters: bool):
    def work(data: np.ndarray, places: np.ndarray) -> tuple[bytes, int, int, int]:
        if not len(places):
            return data.tobytes(), len(data), 0, 0
        gone = covered(places, window, len(data))
        if whole_characters:
            character = np.cumsum((data & 0xC0) != 0x80)
            gone = (np.bincount(character, gone) > 0)[character]
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return data[~gone].tobytes(), len(data), int(np.count_nonzero(gone)), spans

    return work


def repeated_bytes_job(spark, source_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes removed because a 200-byte string
    around them occurs elsewhere, the removed spans and a digest of the rest."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
