"""Jobs over stored roster pages, and the lane jobs that combine the roster with periods."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import lanes as LN
from seatwise.operators.intervals import active_on
from seatwise.operators.near_names import nearest_names
from seatwise.operators.roster import parse_roster_rows
from seatwise.plans.tenure import LANES_SINCE, ROSTER_DATE, ProfileJobs
from seatwise.sources.html_tables import html_table_rows
from seatwise.sources.tables import read_table


def roster_html_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data row of every HTML table on the stored roster pages."""
    return html_table_rows(read_table(spark, base_dir, "roster_pages"))


def roster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sitting member: lane, name parts, party and region."""
    return parse_roster_rows(roster_html_rows(spark, base_dir))


class LaneJobs(ProfileJobs):
    """Profile chain plus the roster and the lane steps built on it."""

    @cached_property
    def roster(self) -> DataFrame:
        return self._table("roster", roster_table(self.spark, self.base_dir))

    @cached_property
    def seeded(self) -> DataFrame:
        return LN.seed_lanes(self.imputed, self.roster, ROSTER_DATE)

    @cached_property
    def lanes(self) -> DataFrame:
        return self._table("lanes", LN.infer_lanes(self.seeded, LANES_SINCE))

    @cached_property
    def successions(self) -> DataFrame:
        return self._table("successions", LN.seat_successions(self.lanes))


def seeded_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods active on the roster date labelled with their roster lane; others unlabelled."""
    return LaneJobs(spark, base_dir).seeded


def lane_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lanes passed backwards from successors, with each region's walk status."""
    return LaneJobs(spark, base_dir).lanes


def lane_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods that did and did not receive a lane."""
    return LN.lane_coverage(LaneJobs(spark, base_dir).lanes)


def lane_snapshot(spark: SparkSession, base_dir: str, on: str = ROSTER_DATE) -> DataFrame:
    """Holder of each lane of each region on ``on``."""
    return LN.lane_snapshot(LaneJobs(spark, base_dir).lanes, on)


def seat_successions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who followed whom in each lane, with the gap or overlap between them."""
    return LaneJobs(spark, base_dir).successions


def succession_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successors recorded as starting before their predecessor's end."""
    jobs = LaneJobs(spark, base_dir)
    return LN.succession_conflicts(jobs.successions, jobs.imputed)


def seat_lineages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members grouped into lineages connected by seat successions."""
    return LN.seat_lineages(spark, LaneJobs(spark, base_dir).successions)


def roster_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows matching no period active on the roster date (same region and surname)."""
    jobs = LaneJobs(spark, base_dir)
    active = active_on(jobs.imputed, ROSTER_DATE).select(
        F.col("group_key").alias("state"), F.col("family_name").alias("name_last"))
    return (jobs.roster.join(active, ["state", "name_last"], "left_anti")
            .select("lane", "name", "name_last", "state"))


def roster_near_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each roster row of :func:`roster_unmatched`, the region's active members with the most similar
    surname; ``distance`` 0 means that only case, accents or white space differ."""
    members = roster_unmatched(spark, base_dir).distinct()
    active = active_on(LaneJobs(spark, base_dir).imputed, ROSTER_DATE).select(
        F.col("group_key").alias("state"), "entity_id", "period_no", "family_name")
    near = nearest_names(members.select(F.col("state").alias("region"), F.col("name_last").alias("name")),
                         active.select(F.col("state").alias("region"), F.col("family_name").alias("name")))
    found = near.toDF("state", "name_last", "family_name", "distance").join(active, ["state", "family_name"])
    return (members.join(found, ["state", "name_last"], "left")
            .select("lane", "name", "name_last", "state", "entity_id", "period_no", "family_name", "distance"))


def roster_profile_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: roster rows, periods active on the roster date, and roster rows matched."""
    jobs = LaneJobs(spark, base_dir)
    roster = jobs.roster
    active = active_on(jobs.imputed, ROSTER_DATE)
    keys = active.select(F.col("group_key").alias("state"), F.col("family_name").alias("name_last"))
    matched = roster.join(keys, ["state", "name_last"], "left_semi")
    r = roster.groupBy(F.col("state").alias("group_key")).agg(F.count(F.lit(1)).alias("roster_members"))
    m = matched.groupBy(F.col("state").alias("group_key")).agg(F.count(F.lit(1)).alias("matched"))
    a = active.groupBy("group_key").agg(F.count(F.lit(1)).alias("active_periods"))
    joined = r.join(a, r["group_key"].eqNullSafe(a["group_key"]), "full").select(
        F.coalesce(r["group_key"], a["group_key"]).alias("group_key"), "roster_members", "active_periods")
    joined = joined.join(m, joined["group_key"].eqNullSafe(m["group_key"]), "left").select(
        joined["group_key"], "roster_members", "active_periods", "matched")
    return joined.select("group_key", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                        for c in ("roster_members", "active_periods", "matched")])
