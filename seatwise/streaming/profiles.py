"""Streaming ingestion of profile deliveries.

One Structured Streaming query reads delivered profile files as they land and, per micro-batch
(``foreachBatch``), updates:

* ``quarantine`` -- unusable deliveries with their reason (append, duplicates skipped);
* ``current`` -- one current version per member, newest revision wins (in hash buckets of members);
* ``revisions`` -- one row per distinct usable delivery with its revision day (append);
* ``points`` -- over-capacity points, when term fixes are given (in hash buckets of regions).

A batch rewrites only what it touches. Periods, with the dates of their terms, are kept in the buckets of their
members. Only a version that has become current in the batch is made into periods; those of all other members are
taken over. From them come the bounds of every term (its dates, and the earliest known start and end of its cohort),
which may rise again when a revision takes a date back. Regions are recomputed if one of their periods
changed, or if a missing date of theirs is filled from a term whose bounds moved.

Progress lives in the query's checkpoint; every table write is keyed by the batch id, so a batch
replayed after a restart rewrites the same folder and adds nothing twice. Lateness never drops a
row: the revision day is an attribute, not a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.operators import intervals, periods as P, profiles as PR
from seatwise.sources.tables import PROFILE_DOCS
from seatwise.streaming import snapshots as S

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
REVISION_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("day", T.DateType()),
])
POINT_SCHEMA = T.StructType([
    T.StructField("group_key", T.StringType()),
    T.StructField("event_no", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("concurrent", T.LongType()),
])


PERIOD_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()), T.StructField("period_no", T.LongType()),
    T.StructField("group_key", T.StringType()), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()), T.StructField("first_term", T.IntegerType()),
    T.StructField("last_term", T.IntegerType()),
])
TERM_SCHEMA = T.StructType([
    T.StructField("term_no", T.IntegerType()), T.StructField("term_start", T.DateType()),
    T.StructField("term_end", T.DateType()),
])
#: The periods as stored: with the delivered dates of all their terms, and the batch that brought them.
STORED_PERIOD_SCHEMA = T.StructType([
    *PERIOD_SCHEMA.fields, T.StructField("terms", T.ArrayType(TERM_SCHEMA)), T.StructField("batch_id", T.LongType()),
])
BOUND_SCHEMA = T.StructType([
    *TERM_SCHEMA.fields, T.StructField("first_start", T.DateType()), T.StructField("last_end", T.DateType()),
])


def current_schema() -> T.StructType:
    """The current versions as stored, each with the batch that brought it."""
    fields = [
        T.StructField("member_id", T.StringType()), T.StructField("file_path", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()), T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()), T.StructField("updated_at", T.TimestampType()),
        T.StructField("n_positions", T.IntegerType()), T.StructField("n_seat_positions", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
    return T.StructType(fields)


def deliveries_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered profile files (Parquet, ``file_path, loaded_at, body``) as a stream."""
    stream = (spark.readStream.schema(PROFILE_DOCS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    return stream.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


class ProfileStreamTables:
    """Locations of the tables one profile stream maintains below ``root``.

    ``buckets`` is the number of hash buckets of members and of regions; it must stay the same for as long
    as the tables are used.
    """

    def __init__(self, root: str, buckets: int = 64):
        self.root = root
        self.buckets = buckets
        self.periods = os.path.join(root, "periods")
        self.bounds = os.path.join(root, "bounds")
        self.current = os.path.join(root, "current")
        self.quarantine = os.path.join(root, "quarantine")
        self.revisions = os.path.join(root, "revisions")
        self.points = os.path.join(root, "points")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def read_current(self, spark: SparkSession) -> DataFrame:
        return S.read_buckets(spark, self.current, current_schema(), self.buckets)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return S.read_batches(spark, self.quarantine, QUARANTINE_SCHEMA)

    def read_revisions(self, spark: SparkSession) -> DataFrame:
        return S.read_batches(spark, self.revisions, REVISION_SCHEMA)

    def read_points(self, spark: SparkSession) -> DataFrame:
        return S.read_buckets(spark, self.points, POINT_SCHEMA, self.buckets)


def _distinct_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    return [row[0] for row in keys.select(S.bucket_of(key, buckets)).distinct().collect()]


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that one of the two tables has more often than the other."""
    surplus = one.withColumn("_n", F.lit(1)).unionByName(other.withColumn("_n", F.lit(-1)))
    return surplus.groupBy(*one.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).drop("_n")


def _arrived_periods(valid: DataFrame, newer: DataFrame) -> DataFrame:
    """Periods of the deliveries that are the current versions ``newer``, with the dates of their terms."""
    version = ["member_id", "loaded_at", "file_path"]
    # Versions are looked up before their positions become rows; a file delivered many times leaves one copy.
    current = valid.select(*version, "positions").dropDuplicates(version).join(newer, version, "left_semi")
    return P.collapsed_positions(PR.seat_positions(current), F.collect_set(F.struct(*TERM_SCHEMA.names)).alias("terms"))


def _refresh_points(spark: SparkSession, tables: ProfileStreamTables, fixes: DataFrame, valid: DataFrame,
                    touched: list[int], batch_id: int) -> None:
    """Bring periods, term bounds and over-capacity points up to date with the batch's usable deliveries."""
    n = tables.buckets

    def stored_periods(before: int = batch_id + 1, only=None) -> DataFrame:
        return S.read_buckets(spark, tables.periods, STORED_PERIOD_SCHEMA, n, before, only)

    newer = (S.read_buckets(spark, tables.current, current_schema(), n, batch_id + 1, touched)
             .where(F.col("batch_id") == batch_id)
             .select("member_id", "loaded_at", "file_path"))
    of_newer = F.col("entity_id") == F.col("member_id")
    earlier = stored_periods(batch_id, touched)
    arrived = _arrived_periods(valid, newer).withColumn("batch_id", F.lit(batch_id).cast("long"))
    S.write_buckets(earlier.join(newer, of_newer, "left_anti").unionByName(arrived)
                    .withColumn("bucket", S.bucket_of("entity_id", n)), touched, tables.periods, batch_id)

    periods = stored_periods()
    delivered = periods.select(F.inline("terms")).distinct()
    terms = P.term_bounds(P.term_calendar(delivered, fixes))
    S.write_snapshot(terms.join(P.cohort_bounds(periods), "term_no", "full").select(*BOUND_SCHEMA.names),
                     tables.bounds, batch_id)
    bounds = S.read_latest(spark, tables.bounds, BOUND_SCHEMA, before=batch_id + 1)
    moved = _differing(bounds, S.read_latest(spark, tables.bounds, BOUND_SCHEMA, before=batch_id)).select(
        "term_no").distinct()

    replaced = earlier.join(newer, of_newer, "left_semi").select(*PERIOD_SCHEMA.names)
    changed = _differing(replaced, stored_periods(only=touched).where(F.col("batch_id") == batch_id)
                         .select(*PERIOD_SCHEMA.names)).select("group_key")
    for date, term in (("start_date", "first_term"), ("end_date", "last_term")):
        filled = periods.where(F.col(date).isNull()).select("group_key", F.col(term).alias("term_no"))
        changed = changed.unionByName(filled.join(moved, "term_no", "left_semi").select("group_key"))
    regions = _distinct_buckets(changed.where(F.col("group_key").isNotNull()), "group_key", n)
    of_regions = P.with_term_dates(periods.where(S.bucket_of("group_key", n).isin(regions)), bounds)
    points = intervals.over_capacity_points(intervals.concurrency_sweep(P.impute_dates(of_regions, bounds)))
    S.write_buckets(points.withColumn("bucket", S.bucket_of("group_key", n)), regions, tables.points, batch_id)


def _without_bodies(parsed: DataFrame) -> DataFrame:
    """What a batch uses of its parsed deliveries. Repeats are still in it: each table drops them from the few
    columns that it keeps, so that no body is shuffled, sorted or held in memory."""
    doc = F.struct(*[f"doc.{name}" for name in ("givenName", "familyName", "updatedAt", "positions")])
    return parsed.select("file_path", "loaded_at", "member_id", "reason", doc.alias("doc"))


def _process_batch(tables: ProfileStreamTables, fixes: DataFrame | None):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = _without_bodies(PR.parse_bodies(batch)).persist()
        try:
            # Quarantine: invalid rows not already recorded by an earlier batch.
            earlier_q = S.read_batches(spark, tables.quarantine, QUARANTINE_SCHEMA, before=batch_id)
            bad = PR.quarantine(parsed).join(earlier_q.select("file_path", "loaded_at"),
                                             ["file_path", "loaded_at"], "left_anti")
            S.write_batch(bad, tables.quarantine, batch_id)

            valid = PR.typed_profiles(parsed, keep_positions=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
            # Revisions: distinct usable deliveries not seen before, with their revision day.
            earlier_r = S.read_batches(spark, tables.revisions, REVISION_SCHEMA, before=batch_id)
            revisions = (PR.distinct_deliveries(valid.select("file_path", "loaded_at", "member_id",
                                                             F.to_date("updated_at").alias("day")))
                         .join(earlier_r.select("file_path", "loaded_at"),
                               ["file_path", "loaded_at"], "left_anti"))
            S.write_batch(revisions, tables.revisions, batch_id)

            # Current profiles: the touched buckets merged with this batch (max by revision order).
            touched = _distinct_buckets(valid, "member_id", tables.buckets)
            previous = S.read_buckets(spark, tables.current, current_schema(), tables.buckets, batch_id, touched)
            merged = PR.current_versions(previous.unionByName(valid.select(*current_schema().names)))
            S.write_buckets(merged.select(*current_schema().names)
                            .withColumn("bucket", S.bucket_of("member_id", tables.buckets)),
                            touched, tables.current, batch_id)
            if fixes is not None:
                _refresh_points(spark, tables, fixes, valid, touched, batch_id)
        finally:
            parsed.unpersist()

    return process


def upsert_deliveries(tables: ProfileStreamTables, deliveries: DataFrame, batch_id: int,
                      fixes: DataFrame | None = None) -> None:
    """Merge one batch of deliveries into the tables, outside of a stream.

    Batch ids must increase from one call to the next; calling again with the same id and the same
    deliveries (a re-run after a failure) leaves the tables as one call would.
    """
    _process_batch(tables, fixes)(deliveries, batch_id)


def start_profile_stream(stream: DataFrame, tables: ProfileStreamTables,
                         fixes: DataFrame | None = None, available_now: bool = True):
    """Start the ingestion query; with ``available_now`` it processes what has landed and stops."""
    writer = (stream.writeStream.foreachBatch(_process_batch(tables, fixes))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_profiles(tables: ProfileStreamTables, spark: SparkSession) -> DataFrame:
    """The maintained current-profiles table with the columns of a batch upsert."""
    return tables.read_current(spark).select(*PR.CURRENT_COLUMNS)


def quarantined(tables: ProfileStreamTables, spark: SparkSession) -> DataFrame:
    return tables.read_quarantine(spark).select(*PR.QUARANTINE_COLUMNS)


def delivery_counts(tables: ProfileStreamTables, spark: SparkSession) -> DataFrame:
    """Per revision day: distinct deliveries and distinct members, late arrivals included."""
    revisions = tables.read_revisions(spark).where(F.col("day").isNotNull())
    return revisions.groupBy("day").agg(
        F.countDistinct("file_path", "loaded_at").alias("revisions"),
        F.countDistinct("member_id").alias("members"))


def overlap_points(tables: ProfileStreamTables, spark: SparkSession) -> DataFrame:
    return tables.read_points(spark)
