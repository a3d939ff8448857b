"""Removing word sequences that occur more than once, by level-wise doubling.

Short windows are counted first. Only where a short window is repeated is a
window of twice its length tried, and so on until the wanted length or until
no candidate is left. Most text is unique at the first level already and is
never looked at again.

The first level counts one short window per group of neighbouring wanted
windows, chosen by content (see :mod:`.stretches`), which loses no repeat.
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

_LEVEL = "row long, known boolean, value long, windows array<struct<value: long, place: long>>"


def remove_repeated_words(
    documents: DataFrame, window: int = 35, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every word that lies in a sequence of ``window`` words starting at
    two or more places of the corpus (overlaps and repeats within a document
    count). Words are separated by ASCII white space and compared unchanged.

    Returns one row per input row: ``document`` (a struct of the input's other
    columns), ``kept`` (the remaining words, joined by one space), ``n_words``
    and ``n_removed``. Null and blank texts have no words; texts shorter than
    the window are kept whole; an empty table gives an empty result. Column
    names of the input cannot clash, because they stay inside ``document``.
    """
    if not 1 <= window < 4096:
        raise ValueError("window must be from 1 to 4095 words")
    seed = -(-window // 4)
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    rows = documents.select(
        row_key(identifier, text).alias("row"),
        F.struct(*others).alias("document"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    repeats = repeated_stretches(stretches(rows, window, seed, words=True))
    entries = repeats.open.select("row", F.struct("place", "known").alias("entry"))
    doubled = with_places(rows, entries, "inner").mapInArrow(_doubled(window, seed), _LEVEL)
    candidates = _repeated(doubled).select("row", "known", F.explode("windows").alias("w"))
    wanted = _repeated(candidates.select("row", "known", "w.value", "w.place")).where("not known")
    found = repeats.whole.unionAll(wanted.select("row", "place"))
    listed = with_places(rows, found.select("row", F.col("place").alias("entry")), "left")
    result = listed.select("document", "text", "places")
    schema = result.select("document").schema.add("kept", "binary").add("n_words", "long").add("n_removed", "long")
    names, kinds = ["kept", "n_words", "n_removed"], [pa.binary(), pa.int64(), pa.int64()]
    return result.mapInArrow(each_text(_cut(window), names, kinds, "text", ["document"]), schema)


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose ``value`` occurs in several rows, or in one that is known
    to be repeated."""
    again = (
        rows.groupBy(F.col("value").alias("v"))
        .agg(F.sum(F.when(F.col("known"), 2).otherwise(1)).alias("n"))
        .where("n > 1")
        .select("v")
    )
    return rows.join(again, F.col("value").eqNullSafe(F.col("v")), "left_semi")


def _doubled(window: int, seed: int):
    """Per stretch, the two windows of twice the seed's length that begin and
    end with the seed, each with the wanted windows that contain it."""
    double = min(2 * seed, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield level(batch.slice(start, 256))

    def level(piece: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = scan.text_buffer(piece.column("text"))
        starts, ends, first = scan.word_spans(data, offsets)
        words = scan.PrefixHash(scan.PrefixHash(scan.byte_symbols(data)).between(starts, ends))
        lists = piece.column("places")
        doc = np.repeat(np.arange(piece.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        each = lists.flatten()
        low, high, at = unpack_place(each.field("place").to_numpy(zero_copy_only=False))
        known = each.field("known").to_numpy(zero_copy_only=False)
        row = piece.column("row").to_numpy(zero_copy_only=False)[doc]
        base = first[doc]
        # Windows starting at least this near the seed hold the longer window
        # that begins with it; the others hold the one that ends with it.
        near = np.maximum(low, at - (window - double))
        sides = []
        for begin, lowest, highest in ((at, near, high), (at + seed - double, low, np.minimum(high, near - 1))):
            some = np.flatnonzero(lowest <= highest)
            core = base[some] + begin[some]
            count = (highest - lowest + 1)[some]
            which = np.repeat(some, count)
            step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            place = lowest[which] + step
            value = words.between(base[which] + place, base[which] + place + window)
            windows = pa.StructArray.from_arrays(
                [pa.array(value.view(np.int64)), pa.array(pack_place(place, place, place))], ["value", "place"]
            )
            sides.append(
                pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[some]),
                        pa.array(known[some].astype(bool)),
                        pa.array(words.between(core, core + double).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), windows),
                    ],
                    ["row", "known", "value", "windows"],
                )
            )
        return pa.Table.from_batches(sides).combine_chunks().to_batches(max_chunksize=1 << 30)[0] if any(
            s.num_rows for s in sides
        ) else sides[0]

    return run


def _cut(window: int):
    def work(data: np.ndarray, places: np.ndarray) -> tuple[bytes, int, int]:
        starts, ends, _ = scan.word_spans(data, np.array([0, len(data)]))
        gone = covered(places, window, len(starts)) if len(places) else np.zeros(len(starts), bool)
        text = data.tobytes()
        kept = b" ".join([text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
        return kept, len(starts), int(np.count_nonzero(gone))

    return work


def repeated_words_job(spark, source_dir: str) -> DataFrame:
    """Per document: its words, the words removed because a run of 35 words
    around them occurs elsewhere, and a digest of the rest."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(documents).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
