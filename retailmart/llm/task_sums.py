"""Vectors as fixed-point numbers, and sums over all rows that reach the driver as one short array."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: str | Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: str, scale: int) -> Column:
    """Each component as the integer ``floor(scale * component)``, multiplied in double precision."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def matrix(lists: pa.Array) -> np.ndarray:
    """One row for each of an Arrow array's equally long lists."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pack(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as raw bytes, which later passes read without decoding."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(0, len(rows) * width + 1, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def unpack(packed: pa.Array, columns: int, kind: type) -> np.ndarray:
    """The matrix of a batch of packed rows."""
    packed = packed.cast(pa.binary())
    start = columns * np.dtype(kind).itemsize * packed.offset
    return np.frombuffer(packed.buffers()[2], kind, len(packed) * columns, start).reshape(len(packed), columns)


def task_sums(df: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], length: int, kind: str = "double") -> np.ndarray:
    """The sum of ``add(batch)``, an array of ``length`` numbers, over all batches of ``df``.

    Every task sends its own sum, so what is shuffled and collected does not grow with
    the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), pa.array(total)], ["place", "value"])

    rows = df.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(length, np.int64 if kind == "long" else np.float64)
    out[rows["place"].to_numpy(np.int64)] = rows["value"]
    return out
