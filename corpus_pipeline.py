"""From raw documents to packed training windows.

Every stage takes all documents that the one before it kept. Between stages the
documents are written to the shared checkpoint folder and read back, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.languages import UNDETERMINED, predict_languages, train_language_model, with_letters
from tradeflow.llm.mixing import mix_sources, word_count
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.simhash import near_duplicates
from tradeflow.llm.suffix_dedup import remove_repeated_bytes
from tradeflow.llm.tables import row_key, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Documents that a Python worker gets at once. Spark's default suits short rows:
# of whole texts it fills hundreds of megabytes outside the heap.
ROWS_IN_BATCH = 1000


def _in_short_batches(stage: Stage) -> Stage:
    """The stage, with the session set to ROWS_IN_BATCH from then on."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_IN_BATCH))
        return stage(spark, docs, sf_dir)

    return run_stage


@_in_short_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts
    without any letter. The model learns from the documents' own labels; without
    labels, every text with a letter stays."""
    model = train_language_model(docs.select("text", "lang"))
    if not model.languages:
        return with_letters(docs)
    return predict_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select("document.*")


@_in_short_batches
def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id.
    Rows that repeat exactly are copies too."""
    groups = near_duplicates(docs.select("doc_id", "text"), shingle=3, distance=3)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    chosen = groups.groupBy("group").agg(F.min_by("row", order).alias("chosen")).select("chosen")
    rows = docs.select(F.struct(*docs.columns).alias("document"), row_key("doc_id", "text").alias("row"))
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return rows.join(chosen, F.col("row") == F.col("chosen")).withColumn("copy", copy).where("copy = 1").select("document.*")


@_in_short_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur in several places. A
    character that a cut leaves incomplete goes with it; a document that loses
    all its text stays, with an empty one."""
    cut = remove_repeated_bytes(docs, whole_characters=True).withColumn("remaining", F.col("kept").cast("string"))
    changed = {"text": F.col("remaining"), "n_chars": F.length("remaining").cast("long")}
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


@_in_short_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's share asks for: not at all,
    once, or up to three times as separate rows."""
    sized = docs.select(F.struct(*docs.columns).alias("whole"), "doc_id", "source", word_count("text").alias("size"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix_sources(sized).where("copies > 0").select("document.whole", copies).select("whole.*")


@_in_short_batches
def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 2048 tokens, with
    the vocabulary ``byte_bpe_50k.json`` of the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
