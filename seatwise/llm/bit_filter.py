"""A filter of fixed size that lets Python tasks skip values that cannot match.

Tasks that read whole texts often need only the few values that a later join will keep. The filter
answers "certainly absent" or "maybe present" for 64-bit values. Its size does not depend on the
data: with too many values it lets more through, and the join that follows still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter by default (2 MB); at most 2 ** 28 are sensible.
FILTER_BITS = 1 << 24


#: Bits of the bitmap that one group on the cluster puts together.
_PIECE_BITS = 1 << 21


def broadcast_filter(values: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """Build the filter of a column on the cluster and send it to every task.

    Only the finished bitmap reaches the driver, in pieces of a quarter of a megabyte.
    """
    def pack(key: tuple[pa.Scalar, ...],
             batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(min(bits, _PIECE_BITS) // 64, np.int64)
        for batch in batches:
            words[batch.column("word").to_numpy() % len(words)] = batch.column("set").to_numpy()
        yield pa.RecordBatch.from_pydict({"piece": pa.array([key[0].as_py()], pa.int32()),
                                          "words": pa.array([words.tobytes()])})

    pieces = (values.where(F.col(column).isNotNull())
              .select(F.pmod(F.col(column), F.lit(bits)).alias("place"))
              .groupBy(F.shiftright("place", 6).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("set"))
              .groupBy(F.expr(f"cast(word div {_PIECE_BITS // 64} as int)").alias("piece"))
              .applyInArrow(pack, "piece int, words binary"))
    bitmap = np.zeros(bits // 64, np.uint64)
    for row in pieces.toLocalIterator():
        words = np.frombuffer(row.words, np.uint64)
        bitmap[row.piece * len(words):(row.piece + 1) * len(words)] = words
    return values.sparkSession.sparkContext.broadcast(bitmap)


def maybe_in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in the filter; false is certain."""
    place = values.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
