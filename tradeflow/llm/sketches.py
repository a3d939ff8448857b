"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every word-shingle hash below a fixed share of the hash range.
The same hashes are kept in every text, however long, so sketches can be merged
by union, and containment can be estimated between very unequal documents.

A text with few such low hashes keeps all its hashes, because a few say little
about it. Two short texts are thus compared exactly; a short and a long one are
compared by their low hashes. Whether a sketch is complete follows from its
number of low hashes. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordinal import with_ordinal

SHINGLE_WORDS = 5
FRACTION = 1 / 2

# A sketch with fewer low hashes than this holds all hashes of its text.
LEAST_LOW = 64

# Sketches hold the upper 48 bits of each hash.
_DROPPED_BITS = 15
_DIGITS = 12
_LIMIT = int(FRACTION * 2 ** (4 * _DIGITS))
_SPACES = " \t\n\x0b\f\r"


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words, which ASCII white space separates."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def shingle_hashes(words: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """One non-negative hash per shingle of the array ``words``; fewer words are
    one shingle, none have none."""
    last = F.greatest(F.size(words) - shingle, F.lit(0))
    hashes = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]), _DROPPED_BITS + 1),
    )
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def low_hashes(hashes: Column) -> Column:
    """The hashes below ``FRACTION`` of the range."""
    return F.filter(hashes, lambda h: h < _LIMIT)


def is_complete(sketch: Column) -> Column:
    """Whether a sketch, or any ordered array of different hashes, has too few
    low hashes to do without the others."""
    return F.coalesce(F.get(sketch, F.lit(LEAST_LOW - 1)) >= _LIMIT, F.lit(True))


def sketched(hashes: Column) -> Column:
    """The sketch of a text with these different hashes, which are in order."""
    return F.when(is_complete(hashes), hashes).otherwise(low_hashes(hashes))


def merged(left: Column, right: Column) -> Column:
    """The sketch of two texts together."""
    return sketched(F.sort_array(F.array_union(left, right)))


def _comparable(sketch: Column, other: Column) -> Column:
    """``sketch`` without the hashes that ``other`` would not have kept."""
    return F.when(is_complete(sketch) & ~is_complete(other), low_hashes(sketch)).otherwise(sketch)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has.
    Null if it cannot be told: the first text is very short, none of its hashes
    is low, and the second text is long."""
    kept = _comparable(part, whole)
    share = F.size(F.array_intersect(kept, _comparable(whole, part))) / F.nullif(F.size(kept), F.lit(0))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles among all of two texts, from 0 to 1.
    Two texts without words are alike."""
    left, right = _comparable(left, right), _comparable(right, left)
    common = F.size(F.array_intersect(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        common / (F.size(left) + F.size(right) - common)
    )


def sketch_text(sketch: Column) -> Column:
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), _DIGITS, "0")), ""))


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the sketch of column ``text``. Each step is a column of its
    own, so that it is evaluated once per row."""
    return (
        rows.withColumn("__words", word_hashes(F.col(text)))
        .withColumn("__shingles", shingle_hashes(F.col("__words")))
        .withColumn("__hashes", F.sort_array(F.array_distinct("__shingles")))
        .withColumn(name, sketched(F.col("__hashes")))
        .drop("__words", "__shingles", "__hashes")
    )


def edit_likeness(documents: DataFrame, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose last quarter is
    replaced by the opening of the next document (by identifier; the first
    follows the last), and compare the fingerprints.

    Returns the identifier, ``n_chars``, ``edited``, ``sketch``,
    ``edited_sketch``, ``near_edited`` and ``near_next``. Null texts count as
    empty. Rows without an identifier come first and count as one document.
    Where an identifier repeats, the row whose text sorts first stands for it
    as the next document. An empty table gives an empty result.
    """
    rows = documents.select(F.col(identifier).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = with_ordinal(rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")), [F.col("id").asc_nulls_first()], "place")
    distinct, total = order.agg(F.count(F.lit(1)), F.sum("n")).first()
    following = order.select(F.col("id").alias("taker"), ((F.col("place") + 1) % max(1, distinct)).alias("place_after"))
    givers = order.select(F.col("id").alias("giver"), "place").join(following, F.col("place") == F.col("place_after"))
    # Only texts are shuffled: they compress, which hashes do not.
    given = rows.join(givers, F.col("id").eqNullSafe(F.col("giver"))).select("taker", F.col("text").alias("next"))
    if total != distinct:
        given = given.groupBy("taker").agg(F.min("next").alias("next"))
    cut = F.expr("length(text) div 4").cast("int")
    paired = rows.join(given, F.col("id").eqNullSafe(F.col("taker"))).select(
        "id",
        "text",
        "next",
        F.length("text").cast("long").alias("n_chars"),
        F.concat(F.left(F.col("text"), F.length("text") - cut), F.left(F.col("next"), cut)).alias("edited"),
    )
    edited = with_sketch(with_sketch(paired, "text", "sketch"), "next", "next_sketch")
    return with_sketch(edited, "edited", "edited_sketch").select(
        F.col("id").alias(identifier),
        "n_chars",
        "edited",
        "sketch",
        "edited_sketch",
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_fingerprints_job(spark, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness
    and that to the next document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return edit_likeness(documents).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
