"""Vectorized scans over the texts of an Arrow batch.

Texts are handled as one byte buffer with document boundaries. A polynomial
prefix hash (modulo 2**64, odd base) gives the hash of any stretch of the
buffer from two prefix values, so windows of every length cost the same.

``anchored_windows`` groups all windows of a fixed length by the least-hashed
short seed inside them. The choice depends on a window's content alone, so
equal windows anywhere in the corpus meet under the same seed, while only one
row per group of neighbouring windows has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# Bytes scanned at a time: the working arrays then stay in the CPU caches.
CHUNK_BYTES = 1 << 18


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_POWERS["up"]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PrefixHash:
    """Hashes of arbitrary stretches of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def fixed(self, length: int) -> np.ndarray:
        """An unmixed hash of every window of ``length`` symbols; its high bits
        are the good ones."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        h = self._sums[length:] - self._sums[:n]
        h *= self._down[:n]
        return h

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _TABLE[data]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, raw_offsets, raw = column.buffers()
    if len(column) == 0 or raw_offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(raw_offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs ``[first, last)`` of whole documents of about ``size`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of the words of every document and,
    per document, the index of its first word (one more entry closes the last).
    A word is a longest stretch without space, tab, line feed, vertical tab,
    form feed or carriage return.
    """
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    # A word that runs over a document's end is cut there.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]] if len(cuts) else cuts
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of every ``width`` neighbours."""
    span, least = 1, keys
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return least


def anchored_windows(hashes: PrefixHash, bounds: np.ndarray, window: int, seed: int) -> dict[str, np.ndarray]:
    """All windows of ``window`` symbols that lie within one document, grouped
    by the seed of ``seed`` symbols with the least hash inside them (the first
    of equals). ``bounds`` are the documents' boundaries.

    Per group of neighbouring windows: ``doc``, ``low`` and ``high`` (first and
    last window start), ``at`` (the seed's start), ``key`` (the seed's hash) and
    ``stretch`` (a hash of everything the group covers, and where the seed lies
    in it). Positions count from the start of the document.
    """
    keys = hashes.fixed(seed)
    width = window - seed + 1
    if len(keys) < width:
        none = np.zeros(0, np.int64)
        return {k: none for k in ("doc", "low", "high", "at")} | {k: none.view(np.uint64) for k in ("key", "stretch")}
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    order = keys * np.uint64(0xD6E8FEB86659FD93)
    order &= ~((np.uint64(1) << bits) - np.uint64(1))
    order |= np.arange(len(keys), dtype=np.uint64)
    at = (_sliding_least(order, width) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Windows that cross a boundary do not count.
    crossing = np.zeros(len(at) + 1, np.int32)
    inner = bounds[1:-1]
    np.add.at(crossing, np.clip(inner - window + 1, 0, len(at)), 1)
    np.add.at(crossing, np.clip(inner, 0, len(at)), -1)
    valid = np.cumsum(crossing[:-1]) == 0
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~valid[:-1]
    low = np.flatnonzero(new & valid)
    stop = np.ones(len(at), bool)
    stop[:-1] = (at[1:] != at[:-1]) | ~valid[1:]
    high = np.flatnonzero(stop & valid)
    seeds = at[low]
    doc = np.searchsorted(bounds, low, side="right") - 1
    place = ((seeds - low) * np.int64(1 << 20) + (high - low)).astype(np.uint64)
    stretch = mix(hashes.between(low, high + window) ^ (place * np.uint64(0xA0761D6478BD642F)))
    start = bounds[doc]
    return {"doc": doc, "low": low - start, "high": high - start, "at": seeds - start, "key": mix(keys[seeds]), "stretch": stretch}
