"""Order documents so that every stretch of the corpus holds its sources in target proportions.

Each source is a stream of equal blocks of text. A proportionately fair schedule deals out slots: the
k-th block of a source with weight w may not run before slot k / w and must have run by slot
(k + 1) / w, and among the blocks that may run, the one with the earliest deadline does. No source is
then ever a whole block ahead of or behind its weight. Weights are shares of a fixed number of slots,
after which the schedule repeats, so one short table places any number of blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import materialize

#: Characters per block. A longer document starts in its slot and takes up the source's next ones.
BLOCK_CHARS = 1 << 16
#: Slots after which the schedule repeats, at least; weights are rounded to this resolution.
SLOTS = 2000
#: Sources weigh as their share of the text to this power, if no weights are given.
SHARE_POWER = 0.7
#: Parts into which each source is cut for running sums.
PARTS = 1024

NO_SOURCE = "(none)"


def slot_shares(weights: Mapping[str, float], slots: int = SLOTS) -> dict[str, int]:
    """Whole numbers of slots in proportion to the weights, at least one each."""
    slots = max(slots, 20 * len(weights))
    total = sum(weights.values())
    exact = {name: max(1.0, slots * weight / total) for name, weight in weights.items()}
    shares = {name: int(value) for name, value in exact.items()}
    for name in sorted(exact, key=lambda name: (shares[name] - exact[name], name)):
        if sum(shares.values()) < slots:
            shares[name] += 1
    return shares


def fair_schedule(shares: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of one period: earliest deadline first among released blocks."""
    slots = sum(shares.values())
    released: list[list[tuple[str, int]]] = [[] for _ in range(slots)]
    for name, share in shares.items():
        for block in range(share):
            released[block * slots // share].append((name, block))
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(slots):
        for name, block in released[slot]:
            heapq.heappush(ready, (-(-(block + 1) * slots // shares[name]), name, block))
        _, name, block = heapq.heappop(ready)
        out.append((name, block, slot))
    return out


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None,
                block_chars: int = BLOCK_CHARS, chars: Column | None = None) -> DataFrame:
    """Add ``slot`` and ``slot_place`` to documents; sorted by both, sources are mixed to ``weights``.

    Needs ``doc_id``, ``source`` and ``text``, or the length of the text as ``chars``. Every row stays, once. Within a source, documents
    follow a hash of their id. When a source has run out, the others go on in proportion to each
    other. A null source is a source of its own, ``(none)``; a null or empty text takes no room. A
    source that ``weights`` doesn't name gets the smallest weight given. Columns named ``slot`` or
    ``slot_place`` are replaced. An empty table stays empty.
    """
    spark = documents.sparkSession
    documents = documents.drop("slot", "slot_place")
    rows = documents.select(
        F.struct("*").alias("row"), F.coalesce("source", F.lit(NO_SOURCE)).alias("stream"),
        F.coalesce(F.length("text") if chars is None else chars, F.lit(0)).cast("long").alias("chars"),
        F.xxhash64("doc_id").alias("turn"))
    rows = rows.withColumn("part", F.floor((F.shiftright("turn", 32) + (1 << 31)) / ((1 << 32) // PARTS)))
    sums = materialize(rows.groupBy("stream", "part").agg(F.sum("chars").alias("chars")))
    totals = {row.stream: row.chars for row in sums.groupBy("stream").agg(F.sum("chars").alias("chars")).collect()}
    if not totals:
        return documents.withColumns({"slot": F.lit(0).cast("long"), "slot_place": F.lit(0).cast("long")})
    if weights is None:
        weights = {name: max(1, chars) ** SHARE_POWER for name, chars in totals.items()}
    shares = slot_shares({name: weights.get(name, min(weights.values())) for name in totals})
    slots = sum(shares.values())
    schedule = spark.createDataFrame(pd.DataFrame(fair_schedule(shares), columns=["stream", "turn_block", "turn_slot"]))
    share = spark.createDataFrame(pd.DataFrame(shares.items(), columns=["stream", "share"]))

    before = (Window.partitionBy("stream").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sums.withColumn("offset", F.coalesce(F.sum("chars").over(before), F.lit(0)))
               .join(F.broadcast(share), "stream").drop("chars"))
    inside = (Window.partitionBy("stream", "part").orderBy("turn", "row.doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("until", F.sum("chars").over(inside)).join(offsets, ["stream", "part"])
              .withColumn("slot_place", F.col("offset") + F.col("until") - F.col("chars"))
              .withColumn("block", F.floor(F.col("slot_place") / block_chars))
              .withColumn("turn_block", F.col("block") % F.col("share")))
    return (placed.join(F.broadcast(schedule), ["stream", "turn_block"])
            .select("row.*", (F.floor(F.col("block") / F.col("share")) * slots + F.col("turn_slot")).alias("slot"),
                    "slot_place"))
