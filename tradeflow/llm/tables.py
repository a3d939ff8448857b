"""Intermediate tables and row identities shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..operators.lineage import stored

__all__ = ["packed", "row_key", "stored", "unpacked"]


def row_key(identifier: str, text: str) -> Column:
    """A 64-bit identity of a document row. Rows with the same id and the same
    text share it, and so share every result."""
    return F.xxhash64(F.col(identifier), F.col(text))


def packed(**arrays: np.ndarray) -> bytes:
    """Arrays of numbers as one compressed value."""
    columns = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays of :func:`packed` in their order."""
    return [column.values.to_numpy() for column in pa.ipc.open_stream(data).read_next_batch().columns]
