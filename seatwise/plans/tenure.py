"""Jobs over delivered profiles: from raw JSON deliveries to periods and interval reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import intervals, periods as P, profiles as PR, reports as R, revisions
from seatwise.operators.key_paths import key_paths
from seatwise.operators.learned import evaluate_end_date_model, predict_missing_end_dates
from seatwise.session import input_state, materialize
from seatwise.sources.tables import read_table

ROSTER_DATE = "2024-04-11"
LANES_SINCE = "1914-01-01"
VACANCIES_SINCE = "1914-01-01"
CAPACITY = 2
BULK_DELIVERY_DATE = "2024-03-04"


class ProfileJobs:
    """The chain of DataFrames built from one folder of raw tables.

    Each property is a lazily built DataFrame; jobs that need several of them share plan subtrees,
    so Spark can reuse their exchanges instead of recomputing them. With ``until`` (a date), only
    deliveries that arrived by the end of that day count.
    """

    def __init__(self, spark: SparkSession, base_dir: str, until: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.until = until
        self.state = input_state(spark, base_dir)

    def _table(self, name: str, df: DataFrame) -> DataFrame:
        """Tables read by several later steps are written once to the checkpoint folder."""
        return materialize(df, name, (self.base_dir, self.state, self.until))

    @cached_property
    def docs(self) -> DataFrame:
        docs = read_table(self.spark, self.base_dir, "profile_docs")
        return docs if self.until is None else docs.where(
            F.to_date("loaded_at") <= F.lit(self.until).cast("date"))

    @cached_property
    def fixes(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "term_fixes")

    @cached_property
    def parsed(self) -> DataFrame:
        """Every row parsed where it is read. Jobs that count deliveries remove repeats afterwards, from
        the few columns they keep, so no body is ever shuffled."""
        return PR.parse_bodies(self.docs)

    @cached_property
    def profiles(self) -> DataFrame:
        return PR.distinct_deliveries(PR.typed_profiles(self.parsed))

    @cached_property
    def current_full(self) -> DataFrame:
        return self._table("current_profiles", PR.current_versions(
            PR.typed_profiles(self.parsed, keep_positions=True)))

    @cached_property
    def current(self) -> DataFrame:
        return self.current_full.select(*PR.CURRENT_COLUMNS)

    @cached_property
    def positions(self) -> DataFrame:
        return PR.seat_positions(self.current_full)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._table("term_calendar", P.term_calendar(self.positions, self.fixes))

    @cached_property
    def periods(self) -> DataFrame:
        """Written once: imputation alone reads the periods three times, and each time every position of every
        profile would be unpacked and put in order again."""
        return self._table("service_periods", P.service_periods(self.positions, self.calendar))

    @cached_property
    def imputed(self) -> DataFrame:
        return self._table("imputed_periods", P.impute_periods(self.periods, self.current))

    @cached_property
    def sweep(self) -> DataFrame:
        return intervals.concurrency_sweep(self.imputed)

    @cached_property
    def points(self) -> DataFrame:
        """Written once: usually small, and the written file's size lets the planner broadcast it
        into the overlap join up front (beyond the broadcast limit it plans a shuffle join)."""
        return self._table("over_capacity_points", intervals.over_capacity_points(self.sweep, CAPACITY))

    @cached_property
    def horizon(self):
        """End of the last term: a scalar subquery, evaluated once inside the plan."""
        return self.calendar.agg(F.max("term_end")).scalar()


def profile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per distinct usable delivery; unusable ones go to :func:`profile_quarantine`."""
    return ProfileJobs(spark, base_dir).profiles.select(*PR.PROFILE_COLUMNS)


def profile_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unusable deliveries with reason 'null', 'empty' or 'malformed'."""
    return PR.quarantine(ProfileJobs(spark, base_dir).parsed)


def profile_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every member: newest revision wins, however late it arrived."""
    return ProfileJobs(spark, base_dir).current


def position_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per seat position of each member's current profile."""
    return ProfileJobs(spark, base_dir).positions


def term_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term dates after known fixes; terms whose dates still disagree keep one row per pair."""
    return ProfileJobs(spark, base_dir).calendar


def service_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive seat positions collapsed into unbroken service periods."""
    return ProfileJobs(spark, base_dir).periods


def imputed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods with missing dates filled from term and cohort, flagged, with surnames."""
    return ProfileJobs(spark, base_dir).imputed


def cohort_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest known start per first term and earliest known end per last term."""
    return P.cohort_bounds(ProfileJobs(spark, base_dir).periods)


def concurrency_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holders in office per region after every start and end event."""
    return ProfileJobs(spark, base_dir).sweep


def over_capacity_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events after which a region has more holders than its two seats."""
    return ProfileJobs(spark, base_dir).points


def overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone serving in a region at each moment it had more than two holders."""
    jobs = ProfileJobs(spark, base_dir)
    return intervals.overlap_report(jobs.points, jobs.imputed)


def vacancy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days after 1914 on which a region was left with nobody serving."""
    jobs = ProfileJobs(spark, base_dir)
    return intervals.vacancy_report(jobs.imputed, jobs.horizon, VACANCIES_SINCE)


def active_on_date(spark: SparkSession, base_dir: str, on: str = ROSTER_DATE) -> DataFrame:
    """Who held office on ``on`` (both period ends included)."""
    return (intervals.active_on(ProfileJobs(spark, base_dir).imputed, on)
            .select("group_key", "entity_id", "period_no", "family_name", "start_date", "end_date"))


def period_boundary_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each period's start and end as two event rows."""
    return intervals.boundary_rows(ProfileJobs(spark, base_dir).imputed)


def departure_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each departure reason occurs among seat positions."""
    return R.departure_reason_counts(ProfileJobs(spark, base_dir).positions)


def term_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms whose delivered dates disagree between profiles, and whether a fix exists."""
    jobs = ProfileJobs(spark, base_dir)
    return R.term_date_conflicts(jobs.positions, jobs.fixes)


def missing_region_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seat positions naming no region."""
    return R.missing_region_positions(ProfileJobs(spark, base_dir).positions)


def repeated_term_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members with more than one seat position in one term."""
    return R.repeated_term_positions(ProfileJobs(spark, base_dir).positions)


def term_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seat positions and distinct members per term."""
    return R.term_headcount(ProfileJobs(spark, base_dir).positions)


def reversed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods that end before they start, or on the day they start, after imputation."""
    return R.reversed_periods(ProfileJobs(spark, base_dir).imputed)


def cohort_start_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known starts far before their term, and how many imputed starts inherited them."""
    return R.cohort_start_outliers(ProfileJobs(spark, base_dir).imputed)


def imputation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per term: periods starting and ending there, and how many of those dates were imputed."""
    return R.imputation_summary(ProfileJobs(spark, base_dir).imputed)


def member_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: periods, regions, first and last dates, and days served."""
    return R.member_service_summary(ProfileJobs(spark, base_dir).imputed)


def region_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct members serving each region in each term."""
    return R.region_term_counts(ProfileJobs(spark, base_dir).imputed)


def longest_periods_top_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` longest service periods of each region."""
    return R.longest_periods(ProfileJobs(spark, base_dir).imputed, k)


def member_return_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time between a member's consecutive periods."""
    return R.member_return_gaps(ProfileJobs(spark, base_dir).imputed)


def multi_region_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members who held seats for more than one region."""
    return R.multi_region_members(ProfileJobs(spark, base_dir).imputed)


def region_first_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last terms, first start and size of each region's record."""
    return R.region_first_terms(ProfileJobs(spark, base_dir).imputed)


def vacancy_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which a region had nobody in office."""
    return intervals.vacancy_spells(ProfileJobs(spark, base_dir).imputed)


def over_capacity_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days on which a region had more than two holders."""
    return intervals.over_capacity_spans(ProfileJobs(spark, base_dir).imputed, CAPACITY)


def co_service_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of periods of one region that overlap, with the days they share."""
    return intervals.co_service_pairs(ProfileJobs(spark, base_dir).imputed)


def approx_distinct_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct members per region."""
    return R.approx_distinct_members(ProfileJobs(spark, base_dir).imputed)


def approx_period_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile period length per region."""
    return R.approx_period_length_quantiles(ProfileJobs(spark, base_dir).imputed)


def approx_surname_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family names shared by at least 0.5% of current members."""
    return R.surname_heavy_hitters(ProfileJobs(spark, base_dir).current)


def profile_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: delivered rows, exact repeats, unusable bodies by reason, usable rows."""
    docs = read_table(spark, base_dir, "profile_docs")
    deliveries = PR.parse_bodies(docs).groupBy("file_path", "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("reason").alias("reason"))
    return deliveries.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeats"),
        F.count_if(F.col("reason") == "null").alias("null_bodies"),
        F.count_if(F.col("reason") == "empty").alias("empty_bodies"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason").isNull()).alias("valid"))


def profile_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members delivered in more than one version, with the span of their revisions."""
    parsed = ProfileJobs(spark, base_dir).parsed
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    return R.profile_revision_log(PR.distinct_deliveries(PR.typed_profiles(parsed, keep=(digest,))))


def position_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each revised profile changed in the member's seat positions."""
    jobs = ProfileJobs(spark, base_dir)
    versions = jobs._table("profile_versions", PR.distinct_deliveries(
        PR.typed_profiles(jobs.parsed, keep_positions=True)))
    return revisions.position_changes(versions)


def overlap_changes(spark: SparkSession, base_dir: str, until: str = BULK_DELIVERY_DATE) -> DataFrame:
    """Over-capacity dates that deliveries after ``until`` resolved, introduced or changed."""
    return revisions.changed_points(ProfileJobs(spark, base_dir, until).points,
                                    ProfileJobs(spark, base_dir).points)


def correction_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which reviewed corrections are still open, and the contradictions of their region without and
    with all of them. The periods rebuilt from the corrected positions are written as a table."""
    jobs = ProfileJobs(spark, base_dir)
    fixes = read_table(spark, base_dir, "position_fixes")
    corrected = revisions.apply_position_fixes(jobs.positions, fixes)
    rebuilt = jobs._table("corrected_periods", P.impute_periods(
        P.service_periods(corrected, jobs.calendar), jobs.current))
    after = intervals.over_capacity_points(intervals.concurrency_sweep(rebuilt), CAPACITY)
    return revisions.correction_effects(jobs.positions, fixes, jobs.points, after)


def unbox_singletons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level array keys that always hold at most one value and could become plain columns."""
    parsed = ProfileJobs(spark, base_dir).parsed
    bodies = parsed.where(F.col("reason").isNull()).select("body").distinct()
    keys = bodies.select(F.explode(F.from_json("body", "map<string, variant>")).alias("key_name", "value"))
    kind = F.schema_of_variant("value")
    is_null = F.is_variant_null("value") | F.col("value").isNull()
    is_array = kind.startswith("ARRAY")
    size = F.json_array_length(F.to_json("value"))
    return (keys.groupBy("key_name").agg(
        F.bool_or(is_array).alias("_has_array"),
        F.bool_and(is_null | (is_array & (size == 1))).alias("singleton"),
        F.count_if(~is_null).alias("documents"))
        .where(F.col("_has_array")).select("key_name", "singleton", "documents"))


def profile_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key path found in the delivered profiles, with its types, frequency and whether it is read."""
    parsed = PR.parse_bodies(read_table(spark, base_dir, "profile_docs"))
    return key_paths(parsed.where(F.col("reason").isNull()), PR.READ_PATHS)


def learned_end_date_imputer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned end dates for every period whose end was filled by rule, beside the rule's date."""
    return predict_missing_end_dates(ProfileJobs(spark, base_dir).imputed)


def end_date_model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out mean absolute error of the learned end dates and of the rule-based fill."""
    return evaluate_end_date_model(ProfileJobs(spark, base_dir).imputed)


def term_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive terms whose dates do not meet in the fixed calendar."""
    return R.term_calendar_gaps(ProfileJobs(spark, base_dir).calendar)
