"""Counts, validations and summaries over positions, periods and deliveries.

Each is a single declarative aggregate or filter; Spark combines partial aggregates map-side, so
a dominant key costs one hash-table entry per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.scan import bucketed_prior_max


def departure_reason_counts(positions: DataFrame) -> DataFrame:
    return positions.groupBy("departure_reason").agg(F.count(F.lit(1)).alias("positions"))


def term_date_conflicts(positions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Terms carrying more than one distinct (start, end) pair as delivered (NULL is a value)."""
    pairs = positions.groupBy("term_no", "term_start", "term_end").agg(
        F.count(F.lit(1)).alias("positions"))
    per_term = Window.partitionBy("term_no")
    fixed = fixes.select("term_no", F.lit(True).alias("_fixed"))
    return (pairs.withColumn("_pairs", F.count(F.lit(1)).over(per_term))
            .where(F.col("_pairs") > 1)
            .join(fixed, "term_no", "left")
            .select("term_no", "term_start", "term_end", "positions",
                    F.coalesce("_fixed", F.lit(False)).alias("fixed")))


def missing_region_positions(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("group_key").isNull()).select("entity_id", "position_no", "term_no")


def repeated_term_positions(positions: DataFrame) -> DataFrame:
    return (positions.groupBy("entity_id", "term_no").agg(F.count(F.lit(1)).alias("positions"))
            .where(F.col("positions") > 1))


def term_headcount(positions: DataFrame) -> DataFrame:
    return positions.groupBy("term_no").agg(F.count(F.lit(1)).alias("positions"),
                                            F.countDistinct("entity_id").alias("members"))


def reversed_periods(periods: DataFrame) -> DataFrame:
    return (periods.where(F.col("end_date") <= F.col("start_date"))
            .select("entity_id", "period_no", "group_key", "start_date", "end_date",
                    F.when(F.col("end_date") < F.col("start_date"), F.lit("reversed"))
                    .otherwise(F.lit("zero_length")).alias("kind")))


def cohort_start_outliers(periods: DataFrame, days: int = 365) -> DataFrame:
    """Known starts more than ``days`` before their term's start, with the number of imputed
    starts of the same first term that inherited exactly that date."""
    outliers = periods.where(~F.col("start_imputed") & F.col("term_start").isNotNull()
                             & (F.datediff("term_start", "start_date") > days))
    inherited = (periods.where(F.col("start_imputed") & F.col("start_date").isNotNull())
                 .groupBy("first_term", "start_date").agg(F.count(F.lit(1)).alias("spread")))
    return (outliers.join(inherited, ["first_term", "start_date"], "left")
            .select("entity_id", "period_no", "first_term", "start_date", "term_start",
                    F.datediff("term_start", "start_date").cast("int").alias("days_early"),
                    F.coalesce("spread", F.lit(0)).cast("long").alias("spread")))


def imputation_summary(periods: DataFrame) -> DataFrame:
    starts = periods.where(F.col("first_term").isNotNull()).groupBy(
        F.col("first_term").alias("term_no")).agg(
        F.count(F.lit(1)).alias("starting"),
        F.count_if(F.col("start_imputed")).alias("starts_imputed"))
    ends = periods.where(F.col("last_term").isNotNull()).groupBy(
        F.col("last_term").alias("term_no")).agg(
        F.count(F.lit(1)).alias("ending"),
        F.count_if(F.col("end_imputed")).alias("ends_imputed"))
    return starts.join(ends, "term_no", "full").select(
        "term_no", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("starting", "starts_imputed", "ending", "ends_imputed")])


def member_service_summary(periods: DataFrame) -> DataFrame:
    days = F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                  F.datediff("end_date", "start_date"))
    return periods.groupBy("entity_id").agg(
        F.first("family_name").alias("family_name"),
        F.count(F.lit(1)).alias("periods"),
        F.countDistinct("group_key").alias("regions"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.sum(days).cast("long").alias("days_served"))


def region_term_counts(periods: DataFrame) -> DataFrame:
    """Distinct members per (region, term) for every term a period spans."""
    spans = periods.where(F.col("group_key").isNotNull() & F.col("first_term").isNotNull()
                          & F.col("last_term").isNotNull()
                          & (F.col("first_term") <= F.col("last_term")))
    terms = spans.select("group_key", "entity_id",
                         F.explode(F.sequence("first_term", "last_term")).alias("term_no"))
    return terms.groupBy("group_key", "term_no").agg(F.countDistinct("entity_id").alias("members"))


def longest_periods(periods: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` longest periods of each region (ties: earlier start, entity, period).

    Each region first keeps its local top ``k`` per calendar year of start, so the final ranking
    per region only sees ``k`` rows per year instead of the whole region.
    """
    known = (periods.where(F.col("group_key").isNotNull() & F.col("start_date").isNotNull()
                           & F.col("end_date").isNotNull())
             .withColumn("days", F.datediff("end_date", "start_date").cast("int")))
    order = [F.col("days").desc(), F.col("start_date").asc(), F.col("entity_id").asc(),
             F.col("period_no").asc()]
    local = Window.partitionBy("group_key", F.year("start_date")).orderBy(*order)
    pre = known.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("group_key").orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(final).cast("int"))
            .where(F.col("rank") <= k)
            .select("group_key", "rank", "entity_id", "period_no", "days"))


def member_return_gaps(periods: DataFrame) -> DataFrame:
    """Each later period of a member against the one before it (``period_no`` minus one)."""
    prev = periods.select("entity_id", (F.col("period_no") + 1).alias("period_no"),
                          F.col("end_date").alias("_prev_end"), F.col("group_key").alias("_prev_group"))
    return (periods.where(F.col("period_no") > 1).join(prev, ["entity_id", "period_no"])
            .select("entity_id", "period_no",
                    F.datediff("start_date", "_prev_end").cast("int").alias("gap_days"),
                    F.col("group_key").eqNullSafe(F.col("_prev_group")).alias("same_group")))


def multi_region_members(periods: DataFrame) -> DataFrame:
    return (periods.where(F.col("group_key").isNotNull()).groupBy("entity_id").agg(
        F.first("family_name").alias("family_name"),
        F.array_sort(F.collect_set("group_key")).alias("groups"))
        .withColumn("regions", F.size("groups").cast("long"))
        .where(F.col("regions") > 1)
        .select("entity_id", "family_name", "regions", "groups"))


def region_first_terms(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("group_key").isNotNull()).groupBy("group_key").agg(
        F.min("first_term").alias("first_term"), F.max("last_term").alias("last_term"),
        F.min("start_date").alias("first_start"), F.count(F.lit(1)).alias("periods"),
        F.countDistinct("entity_id").alias("members"))


def approx_distinct_members(periods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per region (relative standard error ``rsd``)."""
    return periods.where(F.col("group_key").isNotNull()).groupBy("group_key").agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("members_est"))


def approx_period_length_quantiles(periods: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and Greenwald-Khanna estimates of the median and 90th percentile length."""
    known = periods.where(F.col("group_key").isNotNull() & F.col("start_date").isNotNull()
                          & F.col("end_date").isNotNull())
    length = F.datediff("end_date", "start_date")
    q = F.percentile_approx(length, [0.5, 0.9], accuracy)
    return known.groupBy("group_key").agg(F.count(F.lit(1)).alias("periods"), q.alias("_q")).select(
        "group_key", "periods", F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"))


def surname_heavy_hitters(current: DataFrame, share: float = 0.005) -> DataFrame:
    """Family names held by at least ``share`` of current members.

    Counts are exact: a grouped count with map-side combining is as cheap as a sketch here and
    never misses or overcounts a name.
    """
    total = current.agg(F.count(F.lit(1))).scalar()
    counts = current.groupBy("family_name").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(share) * total)
            .select("family_name", F.col("_n").cast("double").alias("members_est")))


def late_arrival_flags(profiles: DataFrame) -> DataFrame:
    """Mark deliveries whose ``updated_at`` is older than that of a strictly earlier arrival of
    the same member. The scan runs per (member, arrival day), so a member delivered very often is
    still spread over many tasks."""
    flagged = bucketed_prior_max(profiles, ["member_id"], F.unix_micros("loaded_at"),
                                 F.to_date("loaded_at"), F.col("updated_at"), "_prior_newest")
    return flagged.withColumn("_late", F.col("updated_at") < F.col("_prior_newest"))


def profile_revision_log(profiles: DataFrame) -> DataFrame:
    """Members with more than one version; ``profiles`` has a ``digest`` of each delivered body."""
    flagged = late_arrival_flags(profiles)
    return (flagged.groupBy("member_id").agg(
        F.countDistinct("digest").alias("versions"),
        F.min("updated_at").alias("first_updated"), F.max("updated_at").alias("last_updated"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late_arrivals"))
        .where(F.col("versions") > 1))


def term_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Consecutive terms whose dates do not meet: the latest end of term n against the earliest
    start of term n + 1 (a NULL on either side counts as not meeting). A self-join on the term
    number, so no window runs over the whole calendar."""
    bounds = calendar.groupBy("term_no").agg(F.min("term_start").alias("term_start"),
                                             F.max("term_end").alias("term_end"))
    nxt = bounds.select((F.col("term_no") - 1).alias("term_no"),
                        F.col("term_start").alias("next_term_start"))
    joined = bounds.join(nxt, "term_no")
    return (joined.where(~F.col("term_end").eqNullSafe(F.col("next_term_start")))
            .select("term_no", "term_end", "next_term_start",
                    F.datediff("next_term_start", "term_end").cast("int").alias("gap_days")))
