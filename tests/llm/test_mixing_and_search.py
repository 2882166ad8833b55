"""Source mixing and vector search against their definitions, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm.components import components
from seatwise.llm.mixing import fair_schedule, mix_sources
from seatwise.llm.vector_search import nearest_vectors


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 700, "b": 299, "c": 1}, {"a": 3, "b": 3, "c": 3, "d": 1}])
def test_no_source_is_a_block_ahead_or_behind(shares):
    slots, done = sum(shares.values()), dict.fromkeys(shares, 0)
    for name, block, slot in fair_schedule(shares):
        assert block == done[name]
        done[name] += 1
        assert all(abs(done[k] - (slot + 1) * share / slots) < 1 for k, share in shares.items())
    assert done == shares


def test_mixing_keeps_every_row(spark):
    documents = spark.range(400).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, F.repeat(F.lit("x"), F.lit(100))).alias("text"),
        F.when(F.col("id") % 4 > 0, "big").when(F.col("id") % 8 > 0, "small").alias("source"), F.lit(1).alias("slot"))
    mixed = mix_sources(documents, {"big": 1, "small": 1}, block_chars=500).orderBy("slot", "slot_place").collect()
    assert sorted(row.doc_id for row in mixed) == list(range(400))
    start = [row.source for row in mixed[:90]]
    assert abs(start.count("big") - start.count("small")) <= 12
    assert mix_sources(documents.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(300, 24)).astype(np.float32)
    points[100:180] = points[5]
    rows = [(i, point.tolist(), "x") for i, point in enumerate(points)]
    rows += [(900, None, "x"), (901, [0.0] * 24, "x"), (902, [float("nan")] * 24, "x"), (903, [None] * 24, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    hits = 0
    for query in range(0, 300, 10):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(300), far)) if i != query][:10]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert np.allclose([score for _, _, score in own], [far[i] for _, i, _ in own])
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 300 and {row.query_id for row in found} == set(range(0, 300, 10))
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row.component for row in components(links).collect()} == {1}
    assert components(links.limit(0)).count() == 0
