"""From seat positions to service periods with imputed dates.

A member's positions are collapsed into unbroken periods (a gaps-and-islands pass over one
member's rows), term dates come from a calendar derived from the positions themselves, and
missing period dates are filled from the term and from the period's cohort -- other periods that
began (or ended) in the same term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["entity_id", "period_no", "group_key", "start_date", "end_date",
                  "term_start", "term_end", "first_term", "last_term"]
IMPUTED_COLUMNS = PERIOD_COLUMNS + ["start_imputed", "end_imputed", "family_name"]


def apply_term_fixes(positions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace term dates by known-good ones; a NULL fix leaves the delivered date.

    ``fixes`` holds a handful of rows; the plan leaves the join strategy to Catalyst, which
    broadcasts it from its size estimate (or adaptively, from the measured size).
    """
    f = fixes.select("term_no", F.col("term_start").alias("_fix_start"),
                     F.col("term_end").alias("_fix_end"))
    return (positions.join(f, "term_no", "left")
            .withColumn("term_start", F.coalesce("_fix_start", "term_start"))
            .withColumn("term_end", F.coalesce("_fix_end", "term_end"))
            .drop("_fix_start", "_fix_end"))


def term_calendar(positions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distinct (term_no, term_start, term_end) after fixes; disagreeing dates stay visible."""
    fixed = apply_term_fixes(positions.select("term_no", "term_start", "term_end"), fixes)
    return fixed.select("term_no", "term_start", "term_end").distinct()


def term_bounds(calendar: DataFrame) -> DataFrame:
    """One row per term: earliest known start and latest known end (NULLs ignored)."""
    return calendar.groupBy("term_no").agg(F.min("term_start").alias("term_start"),
                                           F.max("term_end").alias("term_end"))


def mark_periods(positions: DataFrame) -> DataFrame:
    """Number each member's periods: a position opens a new period when it is the member's first,
    its term is not the previous term plus one, either region is NULL or they differ, or the
    previous position carries an explicit end date. An explicit start never splits."""
    # The date to sort by is a column, not an expression, so that all windows share one sort.
    positions = positions.withColumn("_known_date", F.coalesce("start_date", "end_date"))
    w = Window.partitionBy("entity_id").orderBy(F.col("term_no").asc_nulls_last(), F.col("_known_date").asc_nulls_last(),
                                                F.col("position_no").asc())
    prev_term = F.lag("term_no").over(w)
    prev_group = F.lag("group_key").over(w)
    prev_end = F.lag("end_date").over(w)
    consecutive = F.coalesce(F.col("term_no") == prev_term + 1, F.lit(False))
    same_group = F.coalesce(F.col("group_key") == prev_group, F.lit(False))
    opens = (F.row_number().over(w) == 1) | ~consecutive | ~same_group | prev_end.isNotNull()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (positions
            .withColumn("_seq", F.row_number().over(w))
            .withColumn("_opens", opens.cast("int"))
            .withColumn("period_no", F.sum("_opens").over(running).cast("long"))
            .drop("_known_date"))


def collapsed_positions(positions: DataFrame, *more: Column) -> DataFrame:
    """Consecutive positions as periods, without term dates; ``more`` are further aggregates of a period's positions.

    Start values come from a period's first position and end values from its last, NULLs kept
    (``min_by``/``max_by`` over the row sequence). The window and the aggregate share the
    ``entity_id`` partitioning, so this is one shuffle.
    """
    return mark_periods(positions).groupBy("entity_id", "period_no").agg(
        F.min_by("group_key", "_seq").alias("group_key"),
        F.min_by("start_date", "_seq").alias("start_date"),
        F.max_by("end_date", "_seq").alias("end_date"),
        F.min_by("term_no", "_seq").alias("first_term"),
        F.max_by("term_no", "_seq").alias("last_term"), *more,
    )


def with_term_dates(periods: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the start of each period's first term and the end of its last (see :func:`term_bounds`)."""
    starts = bounds.select(F.col("term_no").alias("first_term"), "term_start")
    ends = bounds.select(F.col("term_no").alias("last_term"), "term_end")
    return (periods.join(starts, "first_term", "left").join(ends, "last_term", "left")
            .select(*PERIOD_COLUMNS))


def service_periods(positions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Collapse consecutive positions into periods, with the earliest calendar start of the first term
    and the latest calendar end of the last term; the per-term bounds are tiny."""
    return with_term_dates(collapsed_positions(positions), term_bounds(calendar))


def cohort_bounds(periods: DataFrame) -> DataFrame:
    """Per term: earliest known start among periods that begin in it and earliest known end
    among periods that end in it (a minimum in both cases)."""
    first = periods.groupBy(F.col("first_term").alias("term_no")).agg(
        F.min("start_date").alias("first_start"))
    last = periods.groupBy(F.col("last_term").alias("term_no")).agg(
        F.min("end_date").alias("last_end"))
    return (first.join(last, "term_no", "full")
            .where(F.col("term_no").isNotNull())
            .select("term_no", "first_start", "last_end"))


def impute_dates(periods: DataFrame, cohort: DataFrame) -> DataFrame:
    """Fill missing dates and flag them.

    A NULL start becomes the earlier of the term start and the cohort start, a NULL end the later
    of the term end and the cohort end (``least``/``greatest`` skip a missing cohort date). A NULL
    term date leaves the date NULL; known dates never change. ``cohort`` are the :func:`cohort_bounds` of
    all periods, even if ``periods`` are only some of them.
    """
    first = cohort.select(F.col("term_no").alias("first_term"), "first_start")
    last = cohort.select(F.col("term_no").alias("last_term"), "last_end")
    return (periods.join(first, "first_term", "left").join(last, "last_term", "left")
            .withColumn("start_imputed", F.col("start_date").isNull())
            .withColumn("end_imputed", F.col("end_date").isNull())
            .withColumn("start_date", F.coalesce(
                "start_date", F.when(F.col("term_start").isNotNull(),
                                     F.least("term_start", "first_start"))))
            .withColumn("end_date", F.coalesce(
                "end_date", F.when(F.col("term_end").isNotNull(),
                                   F.greatest("term_end", "last_end")))))


def impute_periods(periods: DataFrame, names: DataFrame) -> DataFrame:
    """Fill missing dates (see :func:`impute_dates`), then attach each member's current family name."""
    # Names grow with the members, but look small beside the files that hold the members' positions too.
    surnames = names.select(F.col("member_id").alias("entity_id"), "family_name").hint("merge")
    return impute_dates(periods, cohort_bounds(periods)).join(surnames, "entity_id", "left").select(*IMPUTED_COLUMNS)
