"""Mining phrases whose words stand together more often than by chance.

A phrase is only as frequent as its rarest part. So words are summed over the
corpus first, then pairs of frequent words, then phrases of three words in which
both pairs are frequent, and so on, one word more each time.
What is left of a shard of texts for phrases of three words and more goes into an
FM-index: the words that stand before all suffixes, with the suffixes in order
(the Burrows-Wheeler transform), and the same for the texts read backwards. A
phrase is a range in both orders; the words beside it give every phrase that is
one word longer at either end, with its count. Counts are summed over all shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .alignment import ranges
from .tables import packed, stored, unpacked

# Bytes of text that a task gathers before it makes a shard of them.
SHARD_BYTES = 12 << 20

# Texts whose words are held as objects at the same time.
_TEXTS = 256

UNKNOWN = "und"

# Letters are lower-cased, a tab is a space, and what ends a piece is a full stop.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(
    bytes(range(65, 91)) + b"\t" + _STOPS, bytes(range(97, 123)) + b" " + b"." * len(_STOPS)
)


def number_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The different words of ``texts``, and the texts as numbers in that list.
    Number 0 ends every piece of text that a phrase may not cross."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[b"."]
    parts = [np.zeros(0, np.int32)]
    for at in range(0, len(texts), _TEXTS):
        words = b".".join([*texts[at : at + _TEXTS], b""]).translate(_PLAIN).replace(b".", b" . ").split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    return list(numbers), np.concatenate(parts)


class PhraseIndex:
    """An FM-index over numbered words, to be extended at both ends. The text
    begins and ends with 0, which also ends its pieces. Suffixes are in order by
    their first ``depth`` words, enough for phrases of one word more."""

    def __init__(self, text: np.ndarray, depth: int):
        self.size = int(text.max(initial=0)) + 1
        self._counts = np.bincount(text, minlength=self.size)
        self._sides = [self._transform(t, depth) for t in (text, text[::-1])]

    @staticmethod
    def _transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The words before all suffixes, and where the suffix stands that begins
        one word earlier."""
        rank, reach = text.astype(np.int64), 1
        while reach < depth:
            step = min(reach, depth - reach)
            after = np.zeros_like(rank)
            after[: max(len(rank) - step, 0)] = rank[step:]
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + after, return_inverse=True)[1]
            reach += step
        before = text[np.argsort(rank) - 1]
        earlier = np.empty(len(text), np.int64)
        earlier[np.argsort(before, kind="stable")] = np.arange(len(text))
        return before, earlier

    def words(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Where the range of every word from 1 begins, in both orders, and its count."""
        low = (np.cumsum(self._counts) - self._counts)[1:]
        return [low, low], self._counts[1:]

    def extend(
        self, end: int, low: list[np.ndarray], times: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """All phrases one word longer, on the left (``end`` 0) or right (1): the
        new word, the number of the phrase it extends, ranges and count."""
        before, earlier = self._sides[end]
        at = ranges(low[end], times)
        word = before[at]
        inside = np.flatnonzero(word)
        phrase = np.repeat(np.arange(len(times)), times)[inside]
        found, first, longer = np.unique(phrase * self.size + word[inside], return_index=True, return_counts=True)
        of = found // self.size
        # In the other order these phrases stand by their new word, after the
        # places where a piece ends.
        within = np.bincount(phrase, minlength=len(times))
        passed = np.cumsum(longer) - longer - (np.cumsum(within) - within)[of]
        ranges_of = [earlier[at[inside[first]]], low[1 - end][of] + (times - within)[of] + passed]
        return found % self.size, of, ranges_of[:: -1 if end else 1], longer

    def phrases(self, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases of 2, 3 and more words (a row of word numbers each), and counts."""
        low, times = self.words()
        phrase = np.arange(1, self.size)[:, None]
        for size in range(2, most_words + 1):
            end = size % 2
            word, of, low, times = self.extend(end, low, times)
            phrase = np.hstack([phrase[of], word[:, None]] if end else [word[:, None], phrase[of]])
            yield phrase, times


def occurrences(text: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """At which words of ``text`` one of ``phrases`` begins. A phrase is a row of
    word numbers; all have the same length."""
    length = phrases.shape[1]
    if not len(phrases) or len(text) < length:
        return np.zeros(max(len(text) - length + 1, 0), bool)
    size = int(max(text.max(), phrases.max())) + 1
    at, wanted = text.astype(np.int64), phrases[:, 0]
    for i in range(1, length):
        known, wanted = np.unique(wanted * size + phrases[:, i], return_inverse=True)
        at = at[:-1] * size + text[i:]
        place = np.minimum(np.searchsorted(known, at), len(known) - 1)
        at = np.where(known[place] == at, place, len(known))
    return at < len(known)


def frequent_stretches(text: np.ndarray, frequent: np.ndarray, words: int) -> np.ndarray:
    """What is left of ``text`` for phrases of more than ``words`` words, each
    stretch between zeros. ``frequent`` tells where a frequent phrase of ``words``
    words begins. Neighbouring stretches may both hold the words where they meet,
    but no phrase of more than ``words`` words twice."""
    longer = np.concatenate([[False], frequent[:-1] & frequent[1:], [False]])
    first, last = np.flatnonzero(longer[1:] & ~longer[:-1]), np.flatnonzero(longer[:-1] & ~longer[1:])
    lengths = last - first + words
    at = ranges(first, lengths)
    out = np.zeros(len(at) + len(first) + 1, np.int32)
    out[np.arange(len(at)) + np.repeat(np.arange(1, len(first) + 1), lengths)] = text[at]
    return out


def _shards(texts: DataFrame) -> DataFrame:
    """Numbered words of ``texts(lang, text)``, in shards of one language. Word i
    of a shard (from 1) has the number ``shard + i``, different in all shards."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def numbered(language: str) -> tuple[pa.RecordBatch, int]:
            sizes.pop(language)
            words, text = number_words(held.pop(language))
            times = np.bincount(text, minlength=len(words))[1:]
            listed = packed(words=np.frombuffer(b"\n".join(words[1:]), np.uint8), times=times)
            columns = [[shard], [language], [int(times.sum())], [listed], [packed(text=text)]]
            return pa.RecordBatch.from_pydict(dict(zip(("shard", "lang", "total", "words", "text"), columns))), len(words)

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held.setdefault(language, []).append(text)
                sizes[language] = sizes.get(language, 0) + len(text)
                if sum(sizes.values()) >= SHARD_BYTES:
                    made, size = numbered(max(sizes, key=sizes.get))
                    yield made
                    shard += size
        for language in list(held):
            made, size = numbered(language)
            yield made
            shard += size

    kinds = "shard long, lang string, total long, words binary, text binary"
    return stored(texts.mapInArrow(gather, kinds), rows_in_group=1)


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, language, listed in zip(*(c.to_pylist() for c in batch.columns)):
            words, times = unpacked(listed)
            if len(times):
                words = pa.array(words.tobytes().split(b"\n"), pa.binary()).cast(pa.string())
                columns = [pa.repeat(shard, len(times)), pa.repeat(language, len(times)), words]
                columns += [pa.array(np.arange(1, len(times) + 1)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "lang", "phrase", "at", "n"])


def _frequent(counted: DataFrame, key: list[str], number: Column, least: int) -> DataFrame:
    """Rows whose ``key`` occurs ``least`` times in all shards. ``n`` becomes that
    sum, ``id`` the least ``number`` of the key, and one row of it is ``first``.
    Each shard has a key once, so no key has more rows than there are shards."""
    same = Window.partitionBy(*key)
    summed = counted.withColumns({"n": F.sum("n").over(same), "id": F.min(number).over(same)})
    return stored(summed.where(F.col("n") >= least).withColumn("first", F.col("id") == number))


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _words_left(shard: pa.Table, frequent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shard's text in numbers of its frequent words (others are 0, as ends
    are), and the corpus-wide numbers of these words."""
    (text,) = unpacked(shard.column("text")[0].as_py())
    at, ids = _numbers(frequent, "at"), _numbers(frequent, "id")
    own = np.zeros(max(int(text.max(initial=0)), int(at.max(initial=0))) + 1, np.int32)
    own[at] = np.arange(1, len(at) + 1)
    return own[text], np.append(0, ids)


def _pair_keys(text: np.ndarray, size: int) -> np.ndarray:
    """Every two neighbours as one number; 0 where one of them is an end."""
    left, right = text[:-1].astype(np.int64), text[1:]
    return np.where((left > 0) & (right > 0), left * size + right, 0)


def _count_pairs(shard: pa.Table, frequent: pa.Table) -> pa.Table:
    text, ids = _words_left(shard, frequent)
    keys = _pair_keys(text, len(ids))
    found, times = np.unique(keys[keys > 0], return_counts=True)
    columns = [pa.repeat(shard.column("shard")[0], len(found)), ids[found // len(ids)], ids[found % len(ids)], times]
    return pa.Table.from_arrays([pa.array(c) for c in columns], ["shard", "w0", "w1", "n"])


def _own_numbers(ids: np.ndarray, frequent: pa.Table, words: int) -> np.ndarray:
    """Phrases of ``words`` words, given in corpus-wide numbers, in those of a shard."""
    order = np.argsort(ids)
    return np.stack([order[np.searchsorted(ids, _numbers(frequent, f"w{i}"), sorter=order)] for i in range(words)], axis=1)


def _left(shard: pa.Table, text: np.ndarray, ids: np.ndarray, frequent: pa.Table, words: int) -> pa.Table:
    """What a shard keeps for phrases of more than ``words`` words, of which it has
    the ``frequent`` ones."""
    begins = occurrences(text, _own_numbers(ids, frequent, words))
    used, text = np.unique(frequent_stretches(text, begins, words), return_inverse=True)
    left = pa.array([packed(text=text.astype(np.int32), ids=ids[used])], pa.binary())
    return pa.Table.from_arrays([shard.column("shard"), left], ["shard", "text"])


def _pairs_left(shard: pa.Table, frequent: pa.Table) -> pa.Table:
    """The shard's stretches of frequent pairs. ``frequent`` has its words (``at``)
    and pairs (``w0``, ``w1``)."""
    alone = frequent.column("at").is_valid()
    text, ids = _words_left(shard, frequent.filter(alone))
    return _left(shard, text, ids, frequent.filter(pa.compute.invert(alone)), 2)


def _narrower(words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Leaves of a shard what its frequent phrases of ``words`` words allow."""

    def narrowed(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        return _left(shard, *unpacked(shard.column("text")[0].as_py()), frequent, words)

    return narrowed


def _list_phrases(left: DataFrame, words: int) -> DataFrame:
    """All phrases of ``words`` words in what is left of the shards, with counts."""
    names = ["shard", *(f"w{i}" for i in range(words)), "n"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, kept in zip(*(c.to_pylist() for c in batch.columns)):
                text, ids = unpacked(kept)
                *_, (phrase, times) = PhraseIndex(text, words - 1).phrases(words)
                yield pa.RecordBatch.from_arrays([pa.repeat(shard, len(times)), *map(pa.array, ids[phrase].T), pa.array(times)], names)

    return left.mapInArrow(listed, ", ".join(f"{name} long" for name in names))


def count_phrases(
    documents: DataFrame, most_words: int = 5, least: int = 100, language: str = "lang", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` for every phrase of up to ``most_words`` words that
    occurs at least ``least`` times in a language, and ``(lang, total)``: the
    words of each language. See :func:`find_phrases`."""
    texts = documents.select(
        F.coalesce(F.col(f"`{language}`"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    )
    shards = _shards(texts)
    totals = shards.groupBy("lang").agg(F.sum("total").alias("total"))
    listed = shards.select("shard", "lang", "words").mapInArrow(
        _list_words, "shard long, lang string, phrase string, at long, n long"
    )
    entries = _frequent(listed, ["lang", "phrase"], F.col("shard") + F.col("at"), least)
    words = entries.where("first").select("lang", "phrase", "n", "id")
    if most_words < 2:
        return words.drop("id"), totals

    plain = shards.select("shard", "text").groupBy("shard")
    wanted = entries.select(F.col("shard").alias("of"), "at", "id")
    pairs = plain.cogroup(wanted.groupBy("of")).applyInArrow(_count_pairs, "shard long, w0 long, w1 long, n long")
    pairs = _frequent(pairs, ["w0", "w1"], F.col("shard"), least)
    found = pairs.where("first").select(F.array("w0", "w1").alias("ids"), "n")
    for size in range(3, most_words + 1):
        if size == 3:
            wanted = wanted.unionByName(pairs.select(F.col("shard").alias("of"), "w0", "w1"), allowMissingColumns=True)
            left = plain.cogroup(wanted.groupBy("of")).applyInArrow(_pairs_left, "shard long, text binary")
        else:
            wanted = longer.select(F.col("shard").alias("of"), *names)
            left = left.groupBy("shard").cogroup(wanted.groupBy("of")).applyInArrow(_narrower(size - 1), "shard long, text binary")
        left = stored(left, rows_in_group=1)
        names = [f"w{i}" for i in range(size)]
        longer = _frequent(_list_phrases(left, size), names, F.col("shard"), least)
        found = found.unionByName(longer.where("first").select(F.array(*names).alias("ids"), "n"))
    spelled = found.select("ids", "n", F.posexplode("ids").alias("place", "id")).join(words.drop("n"), "id")
    spelled = spelled.groupBy("ids", "n").agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "phrase"))).alias("words")
    )
    spelled = spelled.select("lang", F.array_join("words.phrase", " ").alias("phrase"), "n")
    return words.drop("id").unionByName(stored(spelled)), totals


def _part(first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def find_phrases(
    documents: DataFrame, most_words: int = 5, least: int = 100, language: str = "lang", text: str = "text"
) -> DataFrame:
    """Phrases of two to ``most_words`` words that occur at least ``least`` times
    in one language, with a score for how firmly their words belong together.

    ASCII letters are lower-cased. Words are what spaces and tabs separate;
    phrases do not cross ``. , ; : ! ?`` or the end of a line. Returns ``lang``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts at the
    weakest cut (the first of equals), ``n`` (the words of the language) and
    ``score``, ``floor(1000 * a * n / (l * r))`` there. A phrase that only occurs
    inside one longer phrase of the result's kind is left out.

    Documents without a language count as 'und'. Null and blank texts have no
    words; repeated rows count as often as they occur; an empty table gives an
    empty result. Other columns are not read.
    """
    counted, totals = count_phrases(documents, most_words, least, language, text)
    split = counted.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    candidates = split.where("size > 1")
    inner = candidates.where("size > 2")
    within = inner.select("lang", _part(1, F.col("size") - 1).alias("phrase"), "n").unionAll(
        inner.select("lang", _part(2, F.col("size") - 1).alias("phrase"), "n")
    )
    kept = candidates.join(within, ["lang", "phrase", "n"], "left_anti")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("head"), _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        parts = counted.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("n").alias(name))
        cuts = cuts.join(parts, F.col("lang").eqNullSafe(F.col("of")) & F.col(part).eqNullSafe(F.col("part"))).drop("of", "part")
    wide = [F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")]
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])
    weakest = cuts.join(totals, "lang").groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "total")).alias("at")
    )
    return weakest.select("lang", "phrase", "at.a", "at.l", "at.r", F.col("at.total").alias("n"), "at.score")


def document_phrases_job(spark, source_dir: str, limit: int = 2000) -> DataFrame:
    """The ``limit`` firmest phrases of every language."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("lang", "text")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_phrases(documents).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
