"""Streaming jobs over appended source files.

* :func:`import_keywords_change_feed` and :func:`message_flags_stream` are
  stateless: each file is transformed as it arrives and appended to a file
  sink, whose commit log makes the output exactly-once across restarts.
* :func:`imports_ingest_stream` splits each micro-batch into typed rows and
  quarantined rows, written to per-batch attempt folders; readers take one
  completed attempt per batch, so a replay never duplicates rows.
* :func:`event_span_stream` keeps each event's first publication and last
  update in Spark's state store, with no watermark, so a bulletin arriving
  months late still counts; each micro-batch writes only the events it
  changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.conversations import flag_write_statements
from ..plans.exposure import event_spans
from ..plans.ingest import (
    QUARANTINE_TABLE,
    quarantined_rows,
    typed_rows,
    with_parse_failures,
)
from ..plans.keywords import import_keywords
from ..sources import catalog, store
from .common import (
    job_folder,
    publish_batches,
    read_stream,
    run_until_drained,
    sink_folder,
    write_batch,
)
from .keyed import KeyedState

IMPORT_KEYWORD_FEED = "imports_product_catalog_feed"
MESSAGE_FLAGS = "message_flags"
TYPED_IMPORTS = "typed_imports"
EVENT_SPANS = "event_spans"


def _append_stream(spark, rows: DataFrame, layer: str, job: str, source_dir: str) -> DataFrame:
    state = job_folder(spark, job, source_dir)
    sink = sink_folder(spark, job, source_dir)
    run_until_drained(
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    # The file sink's commit log decides which files belong to the output.
    store.point_table_at(spark, layer, job, sink)
    return spark.read.schema(rows.schema).parquet(sink)


def import_keywords_change_feed(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Tokenize imports files as they arrive and append the keyword rows; the
    returned frame reads the whole append-only sink."""
    rows = import_keywords(read_stream(spark, source_dir, "imports", max_files))
    return _append_stream(spark, rows, catalog.HARMONIZED, IMPORT_KEYWORD_FEED, source_dir)


def message_flags_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Flag write statements in messages as they arrive."""
    rows = flag_write_statements(read_stream(spark, source_dir, "messages", max_files))
    return _append_stream(spark, rows, catalog.HARMONIZED, MESSAGE_FLAGS, source_dir)


def imports_ingest_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Typed imports appended per micro-batch to ``harmonized.typed_imports``,
    unparseable rows to ``harmonized.imports_quarantine_stream``; returns the
    typed rows. Each table gains one partition per micro-batch."""
    state = job_folder(spark, "imports_ingest", source_dir)
    typed_dir = sink_folder(spark, "imports_ingest", source_dir, "typed")
    quarantine_dir = sink_folder(spark, "imports_ingest", source_dir, "quarantine")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_parse_failures(batch)
        write_batch(typed_rows(checked), typed_dir, batch_id)
        write_batch(quarantined_rows(checked), quarantine_dir, batch_id)

    stream = read_stream(spark, source_dir, "imports", max_files)
    run_until_drained(
        stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{state}/checkpoint")
    )
    typed_schema = typed_rows(with_parse_failures(spark.createDataFrame([], stream.schema))).schema
    quarantine_schema = quarantined_rows(with_parse_failures(spark.createDataFrame([], stream.schema))).schema
    publish_batches(spark, quarantine_dir, quarantine_schema, catalog.HARMONIZED, f"{QUARANTINE_TABLE}_stream")
    return publish_batches(spark, typed_dir, typed_schema, catalog.HARMONIZED, TYPED_IMPORTS)


def event_span_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Each event's first publication and last update, kept current as
    bulletins arrive; returns the published table.

    Spark's state store keeps the running minimum and maximum per event; in
    update mode each micro-batch emits only the events it changed, and only
    their buckets of the keyed output are rewritten.
    """
    state = job_folder(spark, "event_spans", source_dir)
    spans = event_spans(read_stream(spark, source_dir, "disruptions", max_files))
    output = KeyedState(spark, f"{state}/output", ["event_id"], spans.schema)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            events = changed.select("event_id").distinct()
            _, touched = output.update(batch_id, events, lambda previous: changed)
            output.publish(catalog.HARMONIZED, EVENT_SPANS, touched)
        finally:
            changed.unpersist()

    run_until_drained(
        spans.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    return output.publish(catalog.HARMONIZED, EVENT_SPANS)
