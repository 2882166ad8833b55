"""Jobs that combine profiles, roster and printed chronologies: the seat holders' dataset, and the
reports published from all inputs."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import chamber, intervals, issues, lanes as LN, matching
from seatwise.operators.checks import count_ambiguous, count_violations
from seatwise.operators.profiles import SEAT_TITLE
from seatwise.plans.chronology import ChronologyJobs
from seatwise.plans.roster import LaneJobs
from seatwise.plans.tenure import BULK_DELIVERY_DATE, CAPACITY, ROSTER_DATE
from seatwise.session import checkpoint_dir, ship_package
from seatwise.sources.reports import publish
from seatwise.sources.sinks import write_report_csv

#: Region codes of the chronologies of the profiled seats.
SEAT_REGION_CODE = r"[A-Z]{2,5}"


class DatasetJobs(LaneJobs):
    """The lane chain joined with the printed chronologies of the profiled seats."""

    @cached_property
    def cycle_lanes(self) -> DataFrame:
        return LN.cycle_lanes(self.lanes, self.imputed, ROSTER_DATE)

    @cached_property
    def matches(self) -> DataFrame:
        ship_package(self.spark)
        entries = ChronologyJobs(self.spark, self.base_dir, "seat_words", SEAT_REGION_CODE).table
        names = self.current.select(F.col("member_id").alias("entity_id"), "family_name")
        return self._table("chronology_matches", matching.match_entries(
            entries, self.periods.join(names, "entity_id", "left")))

    @cached_property
    def dataset(self) -> DataFrame:
        return self._table("tenure_dataset", matching.tenure_dataset(
            self.cycle_lanes, self.imputed, self.current, self.matches))

    @cached_property
    def issues(self) -> DataFrame:
        return (issues.overlapping_ends(self.sweep, self.imputed, CAPACITY)
                .unionByName(issues.missing_departures(self.periods, self.matches))
                .unionByName(issues.undated_terms(self.positions)))


def cycle_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lanes from successions, and from the seats' three-term cycle where those left them open."""
    return DatasetJobs(spark, base_dir).cycle_lanes


def chronology_profile_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed entries matched with profile periods, and what either side lacks."""
    return DatasetJobs(spark, base_dir).matches


def tenure_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seat holder since 1914 with lane, party, dates and the source of each date; the dataset
    is written as a typed table."""
    return DatasetJobs(spark, base_dir).dataset


def party_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of each party and of the whole chamber after every day on which the party changed."""
    return chamber.party_balance(DatasetJobs(spark, base_dir).dataset)


def seat_mandates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tenure split at its seat's regular elections, with the kind of mandate."""
    jobs = DatasetJobs(spark, base_dir)
    return chamber.seat_mandates(jobs.cycle_lanes, jobs.imputed,
                                 LN.lane_remainders(jobs.lanes, jobs.imputed, ROSTER_DATE), jobs.calendar)


def issue_log(spark: SparkSession, base_dir: str, until: str = BULK_DELIVERY_DATE) -> DataFrame:
    """Contradictory or missing dates to report to the publisher, and which of them deliveries after
    ``until`` have mended; the log is also written as CSV beside the library's other tables."""
    now = DatasetJobs(spark, base_dir)
    log = now._table(f"issue_log_{until}", issues.issue_log(DatasetJobs(spark, base_dir, until).issues, now.issues))
    write_report_csv(log, f"{checkpoint_dir(spark).rstrip('/')}/reports/issue_log-{uuid.uuid4().hex}")
    return log


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the overlap report, the chronology and the roster as CSV and as typed tables below
    ``out_dir`` (a folder beside the library's other tables by default) and count what was written."""
    jobs = LaneJobs(spark, base_dir)
    reports = {
        "overlap_report": intervals.overlap_report(jobs.points, jobs.imputed),
        "chronology_table": ChronologyJobs(spark, base_dir).table,
        "roster_table": jobs.roster,
    }
    return publish(spark, reports, out_dir or f"{checkpoint_dir(spark).rstrip('/')}/reports")


def assumption_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the jobs take for granted when they skip profile fields and join tables, and how often it fails."""
    jobs, printed = LaneJobs(spark, base_dir), ChronologyJobs(spark, base_dir)
    seats = (jobs.current_full.select(F.explode("positions").alias("p"))
             .where(F.col("p.role.title") == SEAT_TITLE))
    other_reason = F.col("p.affiliation.departureReason")
    terms = jobs.calendar.where(F.col("term_no").isNotNull()).groupBy("term_no").agg(F.count("*").alias("rows"))
    roster = jobs.roster.where(F.col("state").isNotNull() & F.col("name_last").isNotNull())
    return (count_violations(seats, {
        "deleted": F.col("p.deleted"),
        "circa": F.coalesce("p.startCirca", F.lit(False)) | F.coalesce("p.endCirca", F.lit(False)),
        "departure_reason": other_reason.isNotNull() & ~other_reason.eqNullSafe(F.col("p.departureReason"))})
        .unionByName(count_violations(terms, {"term_dates": F.col("rows") > 1}))
        .unionByName(count_ambiguous(printed.lined, "line_year", ["doc_id", "page", "line_y"], F.col("start_year")))
        .unionByName(count_ambiguous(roster, "roster_name", ["state", "name_last"], F.col("lane"))))
