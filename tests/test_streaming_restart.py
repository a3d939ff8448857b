"""Streaming jobs resume from their checkpoints: input arrives in two steps,
one file per micro-batch, and the drained output equals the batch result,
with no row lost or repeated; a run with no new files changes nothing."""

import glob
import os
import shutil
import tempfile

import pytest
from tradeflow.plans.exposure import event_spans
from tradeflow.plans.keywords import import_keywords
from tradeflow.plans.parties import shipment_parties_frame
from tradeflow.sources.tables import read_source
from tradeflow.streaming import feeds

from oracle import normalised


def _split(spark, src, name, parts, into):
    staged = os.path.join(into, f"_{name}_parts")
    read_source(spark, src, name).repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def _feed(files, into, name):
    target = os.path.join(into, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(target, os.path.basename(f)))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tradeflow-stream-")


def _same(a, b):
    assert normalised(a.collect()) == normalised(b.collect())


def test_keyword_feed_resumes(spark, sf001, work):
    src = os.path.join(work, "src")
    files = _split(spark, sf001, "imports", 4, work)
    _feed(files[:2], src, "imports")
    feeds.import_keywords_change_feed(spark, src, max_files=1)
    _feed(files[2:], src, "imports")
    feeds.import_keywords_change_feed(spark, src, max_files=1)
    out = feeds.import_keywords_change_feed(spark, src, max_files=1)
    _same(out, import_keywords(read_source(spark, sf001, "imports")))


def test_event_spans_resume(spark, sf001, work):
    src = os.path.join(work, "src")
    files = _split(spark, sf001, "disruptions", 3, work)
    _feed(files[:1], src, "disruptions")
    feeds.event_span_stream(spark, src, max_files=1)
    _feed(files[1:], src, "disruptions")
    out = feeds.event_span_stream(spark, src, max_files=1)
    _same(out, event_spans(read_source(spark, sf001, "disruptions")))
