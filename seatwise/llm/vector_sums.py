"""Sum up one fixed-size vector per task on the cluster, so that only the total reaches the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PIECE = 1 << 14
_SCHEMA = "piece int, part binary"


def _row(piece: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()),
                                       "part": pa.array([values.astype(np.float32).tobytes()])})


def vector_sum(table: DataFrame, vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
               size: int) -> np.ndarray:
    """The sum of ``vector(batches)``, of length ``size``, over all tasks that read ``table``.

    Vectors travel in pieces, each of which is summed up on its own. An empty table sums to zeros.
    """
    def cut(batches):
        values = vector(batches)
        for start in range(0, size, _PIECE):
            yield _row(start // _PIECE, values[start:start + _PIECE])

    def add(key: tuple[pa.Scalar, ...],
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part in batch.column("part"):
                total = total + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        yield _row(key[0].as_py(), total)

    out = np.zeros(size)
    for row in table.mapInArrow(cut, _SCHEMA).groupBy("piece").applyInArrow(add, _SCHEMA).collect():
        part = np.frombuffer(row.part, np.float32)
        out[row.piece * _PIECE:row.piece * _PIECE + len(part)] = part
    return out
