"""Streaming ingestion: restart, replay and late arrivals give the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from seatwise.operators import profiles as PR
from seatwise.sources.tables import PROFILE_DOCS
from seatwise.streaming import profiles as SP
from tests.conftest import rows
from tests.test_profiles import _doc, _pos

T0 = dt.datetime(2024, 3, 4, 1, 0, 0)


def _chunks():
    later = T0 + dt.timedelta(days=20)
    pos = [_pos("Councillor", 1, start="2001-01-03", end="2001-06-01")]
    first = [("a1", T0, _doc("A", "2021-01-01T00:00:00", positions=pos, familyName="Old")),
             ("b1", T0, _doc("B", "2020-01-01T00:00:00")),
             ("x1", T0, None)]
    second = [("a2", T0 + dt.timedelta(hours=2), _doc("A", "2023-01-01T00:00:00", familyName="New")),
              ("b1", T0, _doc("B", "2020-01-01T00:00:00")),  # an exact repeat
              ("x2", T0 + dt.timedelta(hours=3), "{\"memberId\": ")]  # made-up broken body
    third = [("a0", later, _doc("A", "2019-01-01T00:00:00", familyName="Late")),
             ("x1", T0, None)]
    return [first, second, third]


def _land(spark, landing, i, data):
    (spark.createDataFrame(data, "file_path string, loaded_at timestamp, body string")
     .withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
     .select(*PROFILE_DOCS.names).coalesce(1)
     .write.parquet(os.path.join(landing, f"arrival_{i:03d}")))


def test_stream_with_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    tables = SP.ProfileStreamTables(os.path.join(root, "tables"))
    chunks = _chunks()
    _land(spark, landing, 0, chunks[0])
    _land(spark, landing, 1, chunks[1])
    SP.start_profile_stream(SP.deliveries_stream(spark, landing), tables).awaitTermination()
    _land(spark, landing, 2, chunks[2])
    SP.start_profile_stream(SP.deliveries_stream(spark, landing), tables).awaitTermination()

    everything = spark.createDataFrame([r for c in chunks for r in c],
                                       "file_path string, loaded_at timestamp, body string")
    parsed = PR.parse_deliveries(everything)
    want_current = PR.current_versions(PR.typed_profiles(parsed)).select(*PR.CURRENT_COLUMNS)
    assert rows(SP.current_profiles(tables, spark)) == rows(want_current)
    assert rows(SP.current_profiles(tables, spark), "member_id", "family_name") == [("A", "New"), ("B", "Roe")]
    assert rows(SP.quarantined(tables, spark)) == rows(PR.quarantine(parsed))
    counts = rows(SP.delivery_counts(tables, spark))
    assert counts == sorted([(dt.date(2019, 1, 1), 1, 1), (dt.date(2020, 1, 1), 1, 1),
                             (dt.date(2021, 1, 1), 1, 1), (dt.date(2023, 1, 1), 1, 1)], key=repr)


def test_replayed_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    tables = SP.ProfileStreamTables(os.path.join(root, "tables"))
    for batch_id, data in enumerate(_chunks()):
        batch = spark.createDataFrame(data, "file_path string, loaded_at timestamp, body string")
        SP.upsert_deliveries(tables, batch, batch_id)
        SP.upsert_deliveries(tables, batch, batch_id)  # the same batch again, as after a failure
    assert rows(SP.quarantined(tables, spark), "file_path") == [("x1",), ("x2",)]
    revisions = tables.read_revisions(spark)
    assert revisions.count() == revisions.select("file_path", "loaded_at").distinct().count() == 4


def test_bodies_are_neither_shuffled_nor_kept(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(PR, "quarantine", lambda parsed, known=PR.quarantine: seen.append(parsed) or known(parsed))
    batch = spark.createDataFrame(_chunks()[1], "file_path string, loaded_at timestamp, body string")
    SP.upsert_deliveries(SP.ProfileStreamTables(tempfile.mkdtemp(prefix="narrow-")), batch, 0)
    assert "body" not in seen[0].columns
    assert "Exchange" not in seen[0]._jdf.queryExecution().executedPlan().toString()
