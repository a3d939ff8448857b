"""Language identification by multinomial naive Bayes over character n-grams.

N-grams of one to three characters are hashed into a fixed number of buckets,
so the model is one matrix of log-probabilities, languages by buckets. Its size
does not depend on the corpus; it is broadcast, and every Arrow batch is scored
with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKET_BITS = 16

# Expected number of labelled documents of one language that a model is fitted on.
TRAINING_ROWS = 20_000

# Languages beyond this would make the broadcast matrix larger than 128 MB.
MOST_LANGUAGES = 500

UNDETERMINED = "und"
_CHUNK_CHARS = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets + 1 by languages; the last row is zero
    prior: np.ndarray


def _ngrams(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, starts, buckets)`` for runs of texts. ``buckets`` holds the
    hashed n-grams of the joined characters, one row per order; those that run
    over the end of a text have the bucket after the last."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _CHUNK_CHARS):
            size += len(texts[last])
            last += 1
        pieces = [t.lower() for t in texts[first:last]]
        lengths = np.array([len(p) for p in pieces])
        characters = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        ends = np.cumsum(lengths)
        buckets = np.full((len(ORDERS), len(characters)), 1 << BUCKET_BITS, np.int32)
        value = np.zeros(len(characters), np.uint64)
        for row, order in enumerate(ORDERS):
            n = len(characters) - order + 1
            if n <= 0:
                break
            value = value[:n] * np.uint64(0x100000001B3) + characters[order - 1 :] + np.uint64(order)
            spread = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            buckets[row, :n] = spread
            for back in range(1, order):
                over = ends - back
                buckets[row, over[(over >= 0) & (lengths > 0)]] = 1 << BUCKET_BITS
        yield first, last, ends - lengths, buckets
        first = last


def train_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS, seed: int = 3) -> LanguageModel:
    """Fit a model on ``labelled(text, lang)``; rows without a label or text are
    left out. Of a language with more than ``rows`` documents, about ``rows``
    are chosen by a seeded hash of the text, at least one; other languages keep
    all. How common a language is counts from all its documents. Without any
    labelled row, the model knows no language."""
    usable = labelled.where("lang is not null and text is not null").select("text", "lang")
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_003))
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(draw).alias("least"))
    sizes = sorted(sizes.limit(MOST_LANGUAGES + 1).collect(), key=lambda r: r.lang)
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"a model holds at most {MOST_LANGUAGES} languages")
    bounds = [F.lit(v) for r in sizes if r.n > rows for v in (r.lang, max(int(1_000_003 * rows / r.n), r.least + 1))]
    if bounds:
        usable = usable.where(F.coalesce(draw < F.try_element_at(F.create_map(*bounds), "lang"), F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last, starts, buckets in _ngrams(texts):
                stops = np.append(starts[1:], buckets.shape[1])
                for i, name in enumerate(names[first:last]):
                    found = buckets[:, starts[i] : stops[i]].ravel()
                    if name not in sums:
                        sums[name] = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
                    if len(found) > 1 << BUCKET_BITS:
                        sums[name] += np.bincount(found, minlength=(1 << BUCKET_BITS) + 1)
                    else:
                        np.add.at(sums[name], found, 1)
        for name, counts in sums.items():
            some = np.flatnonzero(counts[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], ["lang", "bucket", "n"]
            )

    counted = usable.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most languages x buckets rows.
    counts = counted.toPandas()
    languages = [r.lang for r in sizes]
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    index = {name: i for i, name in enumerate(languages)}
    table[counts["bucket"], counts["lang"].map(index).astype(int)] = counts["n"]
    documents = np.array([r.n for r in sizes], float)
    smoothed = table[:-1] + 0.5
    table[:-1] = np.log(smoothed / smoothed.sum(axis=0))
    table[-1] = 0
    return LanguageModel(languages, table.astype(np.float32), np.log(documents / max(1, documents.sum())) if len(documents) else documents)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def with_letters(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter."""
    return documents.where(F.udf(has_letter, "boolean")(F.col(f"`{text}`")))


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``document`` (a struct of the input's columns), ``lang_pred`` and
    ``score`` (the prediction's posterior probability) for every input row.

    Texts that are null or have no letter are 'und' with score 0, as is every
    text if the model knows no language. Ties go to the first language in
    alphabetical order. An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    place = [c.lower() for c in documents.columns].index(text.lower())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            # The text is read inside the struct, so that it is sent only once.
            texts = batch.column(0).field(place).to_pylist()
            names: list[str] = [UNDETERMINED] * len(texts)
            scores = np.zeros(len(texts))
            judged = [i for i, t in enumerate(texts) if has_letter(t)] if known.languages else []
            for first, last, starts, buckets in _ngrams([texts[i] for i in judged]):
                sums = np.zeros((last - first, len(known.languages)))
                for order in buckets:
                    sums += np.add.reduceat(known.weights[order], starts, axis=0, dtype=np.float64)
                sums += known.prior
                best = sums.argmax(axis=1)
                sums -= sums.max(axis=1, keepdims=True)
                certainty = 1 / np.exp(sums).sum(axis=1)
                for i, b, c in zip(judged[first:last], best.tolist(), certainty.tolist()):
                    names[i], scores[i] = known.languages[b], c
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["document", "lang_pred", "score"]
            )

    schema = rows.select("document").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(score, schema)


def document_languages_job(spark, source_dir: str) -> DataFrame:
    """Every document's language, from a model that never sees a quarter of the
    documents (``held_out``), so that its accuracy can be measured on them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out).select("text", "lang"))
    return predict_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "document.doc_id", "document.held_out", "lang_pred", "score"
    )
