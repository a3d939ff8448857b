"""Finding text that occurs more than once, without comparing documents.

Every window of a fixed length is represented by the seed chosen inside it
(see :func:`.scan.anchored_windows`); neighbouring windows with the same seed
form one *stretch*. Three cases remain after counting seeds and stretches:

* the seed occurs once: none of its windows is repeated;
* the stretch occurs at least twice: all of its windows are repeated;
* the stretch is unique but its seed is not: some windows may be repeated.
  Only these, with one copy of each other stretch of the same seed, need a
  closer look at the text, which the calling operator takes.

A seed may belong to a large share of all documents. Counts are combined
before their shuffle, and the joins back to the rows are null-safe, which gives
both sides an exchange that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import scan
from .tables import stored

PLACE_BITS = 12
_LOW = (1 << PLACE_BITS) - 1


def pack_place(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """First window start, last window start and seed start in one integer."""
    return (low << (2 * PLACE_BITS)) | ((high - low) << PLACE_BITS) | (at - low)


def unpack_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = place >> (2 * PLACE_BITS)
    return low, low + ((place >> PLACE_BITS) & _LOW), low + (place & _LOW)


def stretches(documents: DataFrame, window: int, seed: int, words: bool) -> DataFrame:
    """``(row, key, stretch, place)`` for every stretch of ``documents(row, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = scan.text_buffer(batch.column(1))
            parts = []
            for first, last in scan.chunks(offsets):
                part = data[offsets[first] : offsets[last]]
                bounds = offsets[first : last + 1] - offsets[first]
                hashes = scan.PrefixHash(scan.byte_symbols(part))
                if words:
                    starts, ends, bounds = scan.word_spans(part, bounds)
                    hashes = scan.PrefixHash(hashes.between(starts, ends))
                g = scan.anchored_windows(hashes, bounds, window, seed)
                place = pack_place(g["low"], g["high"], g["at"])
                parts.append((rows[first + g["doc"]], g["key"].view(np.int64), g["stretch"].view(np.int64), place))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "key", "stretch", "place"])

    return documents.select("row", "text").mapInArrow(find, "row long, key long, stretch long, place long")


@dataclass
class Repeats:
    """``whole``: ``(row, place)`` of stretches whose windows are all repeated.
    ``open``: ``(row, key, place, known)``, one row per different stretch of the
    seeds with several; ``known`` marks those already counted in ``whole``."""

    whole: DataFrame
    open: DataFrame


def repeated_stretches(found: DataFrame) -> Repeats:
    seeds = (
        found.groupBy(F.col("key").alias("seed"))
        .agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
        .where("n > 1")
        .select("seed", "mixed")
    )
    shared = stored(
        found.join(seeds, F.col("key").eqNullSafe(F.col("seed"))).select("row", "key", "stretch", "place", "mixed")
    )
    mixed = shared.where("mixed")
    kinds = stored(
        mixed.groupBy("key", "stretch").agg(
            F.count(F.lit(1)).alias("n"), F.min_by("place", "row").alias("place"), F.min("row").alias("row")
        )
    )
    again = kinds.where("n > 1").select(F.col("stretch").alias("s"), F.col("key").alias("k"))
    members = mixed.join(
        again, F.col("stretch").eqNullSafe(F.col("s")) & F.col("key").eqNullSafe(F.col("k")), "left_semi"
    )
    whole = shared.where("not mixed").select("row", "place").unionAll(members.select("row", "place"))
    return Repeats(whole, kinds.select("row", "key", "place", (F.col("n") > 1).alias("known")))


def with_places(documents: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``documents`` with the array ``places`` of their entries in
    ``places(row, entry)``. An array is bounded by its text's length."""
    lists = places.groupBy("row").agg(F.collect_set("entry").alias("places")).withColumnRenamed("row", "place_row")
    return documents.join(lists, F.col("row") == F.col("place_row"), how).drop("place_row")


def covered(places: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window of any of ``places``."""
    depth = np.zeros(length + 1, np.int64)
    low, high, _ = unpack_place(places)
    np.add.at(depth, low, 1)
    np.add.at(depth, high + window, -1)
    return np.cumsum(depth[:-1]) > 0


def each_text(
    work: Callable[[bytes, np.ndarray], tuple], names: list[str], kinds: list[pa.DataType], text: str, keep: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``work(text, places)`` per row and
    appends its results to the columns ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few hundred rows at a time bound what is held twice.
            for at in range(0, batch.num_rows, 512):
                piece = batch.slice(at, 512)
                data, offsets = scan.text_buffer(piece.column(text))
                lists = piece.column("places")
                results = []
                for i in range(piece.num_rows):
                    places = lists[i].values
                    places = np.zeros(0, np.int64) if places is None else places.to_numpy(zero_copy_only=False)
                    results.append(work(data[offsets[i] : offsets[i + 1]], places))
                made = [pa.array(c, t) for c, t in zip(zip(*results), kinds)]
                yield pa.RecordBatch.from_arrays([piece.column(k) for k in keep] + made, keep + names)

    return run
