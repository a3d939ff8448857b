"""Intermediate tables in the shared folder."""

import glob
import os

import pyarrow.parquet as pq

from tradeflow.operators.lineage import stored


def test_few_rows_in_a_group(spark, scratch):
    before = set(glob.glob(os.path.join(scratch, "checkpoints", "**", "*.parquet"), recursive=True))
    table = stored(spark.range(20).coalesce(1), rows_in_group=4)
    assert sorted(r.id for r in table.collect()) == list(range(20))
    after = set(glob.glob(os.path.join(scratch, "checkpoints", "**", "*.parquet"), recursive=True))
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in after - before if os.path.isfile(f)]
    assert groups == [5]
