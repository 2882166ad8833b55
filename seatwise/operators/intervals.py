"""Interval analytics over service periods: event sweeps, over-capacity and vacancy reports,
snapshots, coverage runs and overlapping pairs.

Regions are few and can be very unequal in size, so nothing here runs a window or a join keyed by
region alone. Sweeps use the two-level scan of :mod:`seatwise.operators.scan` over ranges of about
equal size; day-by-day runs use calendar months as buckets; interval joins add a year bucket to the join key (each interval is exploded over the
years it spans, each point lives in one year), which turns a points-by-intervals comparison per
region into many small per-year ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.scan import bucketed_running_sum, range_buckets

SWEEP_COLUMNS = ["group_key", "event_no", "date", "delta", "entity_id", "period_no", "concurrent"]
POINT_COLUMNS = ["group_key", "event_no", "date", "concurrent"]
REPORT_COLUMNS = ["group_key", "date", "concurrent", "entity_id", "family_name", "start_date",
                  "end_date", "first_term", "last_term", "start_imputed", "end_imputed"]


def month_bucket(date: Column) -> Column:
    """Scan bucket of a date: its calendar month (at most ~12 per year and region, so the per-bucket
    summary stays tiny while a busy region is split into many small tasks)."""
    return F.year(date) * 12 + F.month(date)


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def period_events(periods: DataFrame, end_shift: int = 0) -> DataFrame:
    """+1 at each start and -1 at each end (moved by ``end_shift`` days); NULL dates give none."""
    events = periods.where(F.col("group_key").isNotNull()).select(
        "group_key", "entity_id", "period_no",
        F.inline(F.array(
            F.struct(F.col("start_date").alias("date"), F.lit(1).alias("delta")),
            F.struct(F.date_add("end_date", end_shift).alias("date"), F.lit(-1).alias("delta")),
        )))
    return events.where(F.col("date").isNotNull())


def concurrency_sweep(periods: DataFrame, end_shift: int = 0) -> DataFrame:
    """Holders in office in each region after every event.

    Events are ordered by date, ends before starts on the same date, then entity and period;
    ``event_no`` numbers them and ``concurrent`` is the running sum of deltas. Reversed or
    zero-length periods are not corrected, so a count may dip.
    """
    events = period_events(periods, end_shift)
    order = [F.col("date"), F.col("delta"), F.col("entity_id"), F.col("period_no")]
    swept = bucketed_running_sum(range_buckets(events, ["group_key"], order), ["group_key"], order, "_range",
                                 {"concurrent": F.col("delta").cast("long"),
                                  "event_no": F.lit(1).cast("long")})
    return swept.select(*SWEEP_COLUMNS)


def over_capacity_points(sweep: DataFrame, capacity: int = 2) -> DataFrame:
    """Events after which more than ``capacity`` holders are in office."""
    return sweep.where(F.col("concurrent") > capacity).select(*POINT_COLUMNS)


#: Spans are cut into pieces of 1, 2, 4, ... years or days, up to these powers of two.
_YEAR_LEVELS, _DAY_LEVELS = 14, 22


def _pieces(first: Column, after: Column, levels: int) -> Column:
    """The fewest pieces of 1, 2, 4, ... aligned whole numbers that make up those from ``first`` to before ``after``.

    There are at most two of each size. Each piece is a struct of its level and its number.
    """
    def of_level(level: int) -> Column:
        size = 1 << level
        low, high = F.floor((first + (size - 1)) / size), F.floor(after / size)
        number = lambda n: F.struct(F.lit(level).alias("level"), n.cast("int").alias("number"))
        return F.array(F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), number(low)),
                       F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), number(high - 1)))

    return F.array_compact(F.concat(*[of_level(level) for level in range(levels)]))


def _pieces_of(number: Column, levels: int) -> Column:
    """The piece of each size that holds ``number``; exactly one of them is in any span around it."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.floor(number / (1 << level)).cast("int").alias("number"))
                     for level in range(levels)])


def year_pieces(start: Column, end: Column) -> Column:
    """The pieces that make up the years from ``start`` to ``end``: a span of centuries has a dozen or
    two, not one for every year."""
    return _pieces(F.year(start), F.year(end) + 1, _YEAR_LEVELS)


def pieces_with(date: Column) -> Column:
    """The piece of years of each size that holds ``date``."""
    return _pieces_of(F.year(date), _YEAR_LEVELS)


def day_pieces(start: Column, end: Column) -> Column:
    """The pieces that make up the days from ``start`` to before ``end``; a period with a piece covers all its days."""
    return _pieces(F.unix_date(start), F.unix_date(end), _DAY_LEVELS)


def day_pieces_with(date: Column) -> Column:
    """The piece of days of each size that holds ``date``."""
    return _pieces_of(F.unix_date(date), _DAY_LEVELS)


def overlap_report(points: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each over-capacity point with every period of its region covering the point's date,
    both ends included (so a count of 3 can list four people). A point no period covers appears
    once with NULL period columns.

    The join key is (region, piece of years): each period has the few :func:`year_pieces` that make it up
    and each point the pieces that hold it, so every (point, period) pair meets exactly once. Both sides
    are shuffled: once exploded, they are many times larger than the files they come from, by whose size
    the planner would choose to send one of them whole to every executor.
    Uncovered points are those that an anti-join with the covered ones leaves, so the work grows with
    the points and the pairs found, not with the square of the points of a region and year.
    """
    spans = (periods.where(F.col("group_key").isNotNull() & (F.col("start_date") <= F.col("end_date")))
             .select(F.col("group_key").alias("_g"),
                     F.explode(year_pieces(F.col("start_date"), F.col("end_date"))).alias("_piece"),
                     "entity_id", "family_name", "start_date", "end_date", "first_term", "last_term",
                     "start_imputed", "end_imputed"))
    pts = points.select("group_key", "event_no", "date", "concurrent")
    placed = pts.withColumn("_of", F.explode(pieces_with(F.col("date"))))
    covered = placed.join(spans.hint("merge"), (placed["group_key"] == spans["_g"]) & (placed["_of"] == spans["_piece"])
                          & placed["date"].between(spans["start_date"], spans["end_date"]))
    point = ["group_key", "event_no"]
    uncovered = pts.join(covered.select(*point).distinct(), point, "left_anti")
    return covered.select(*REPORT_COLUMNS).unionByName(uncovered, allowMissingColumns=True).select(*REPORT_COLUMNS)


def vacancy_report(periods: DataFrame, horizon: Column, since="1914-01-01") -> DataFrame:
    """Events that leave a region with nobody in office, dated after ``since``.

    Every end is moved back one day before sweeping, so the reported date is the last day covered;
    the event one day before ``horizon`` (the end of the last term) is not a vacancy. A date on
    which both seats change hands counts, and identical rows may repeat.
    """
    sweep = concurrency_sweep(periods, end_shift=-1)
    return (sweep.where((F.col("concurrent") == 0) & (F.col("date") > _as_date(since))
                        & ~F.col("date").eqNullSafe(F.date_sub(horizon, 1)))
            .select("group_key", "date", "concurrent"))


def active_on(periods: DataFrame, on="2024-04-11") -> DataFrame:
    """Periods covering ``on``, both ends included; a NULL date never matches."""
    return periods.where(_as_date(on).between(F.col("start_date"), F.col("end_date")))


def boundary_rows(periods: DataFrame) -> DataFrame:
    """Two rows per period, kind 'start' and 'end', keeping NULL dates."""
    return periods.select(
        "group_key", "entity_id", "period_no",
        F.inline(F.array(
            F.struct(F.lit("start").alias("kind"), F.col("start_date").alias("date")),
            F.struct(F.lit("end").alias("kind"), F.col("end_date").alias("date")))))


def _daily_counts(events: DataFrame) -> DataFrame:
    """Net change per (region, date), pre-aggregated before the scan, then the running count:
    ``count`` holders from ``date`` until the next change, ``before`` on the day before."""
    daily = events.groupBy("group_key", "date").agg(F.sum("delta").cast("long").alias("delta"))
    swept = bucketed_running_sum(daily, ["group_key"], [F.col("date")], month_bucket(F.col("date")),
                                 {"count": F.col("delta")})
    return swept.withColumn("before", F.col("count") - F.col("delta"))


def _runs(daily: DataFrame, inside: Column, inside_before: Column, first: Column,
          limit: Column | None = None) -> DataFrame:
    """Maximal runs of consecutive days on which ``inside`` holds, from the daily change table.

    A run opens on a date where ``inside`` holds and did not on the day before (or the date is
    the first of the range). Runs are numbered by a running count of openings; a run ends the day
    before its first later date where ``inside`` fails, or the day before ``limit``.
    """
    opens = inside & (first | ~inside_before)
    marked = bucketed_running_sum(daily.withColumn("_opens", opens.cast("long")), ["group_key"],
                                  [F.col("date")], month_bucket(F.col("date")), {"_run": F.col("_opens")})
    marked = marked.withColumn("_inside", inside)
    agg = [F.min(F.when(F.col("_inside"), F.col("date"))).alias("run_start"),
           F.min(F.when(~F.col("_inside"), F.col("date"))).alias("_stop"),
           F.max(F.when(F.col("_inside"), F.col("count"))).alias("max_count")]
    keys = ["group_key", "_run"]
    if limit is not None:
        marked = marked.withColumn("_limit", limit)
        agg.append(F.max("_limit").alias("_limit"))
    runs = marked.where(F.col("_run") > 0).groupBy(*keys).agg(*agg)
    stop = F.col("_stop") if limit is None else F.coalesce(F.col("_stop"), F.col("_limit"))
    runs = runs.withColumn("run_end", F.date_sub(stop, 1))
    return runs.where(F.col("run_start") <= F.col("run_end")).withColumn(
        "days", (F.datediff("run_end", "run_start") + 1).cast("int"))


def over_capacity_spans(periods: DataFrame, capacity: int = 2) -> DataFrame:
    """Maximal runs of calendar days covered by more than ``capacity`` periods of a region, with
    both period ends included; ``max_concurrent`` is the highest daily count in the run."""
    known = periods.where(F.col("group_key").isNotNull()
                          & (F.col("start_date") <= F.col("end_date")))
    events = known.select("group_key", F.inline(F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("delta")),
        F.struct(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("delta")))))
    daily = _daily_counts(events)
    runs = _runs(daily, F.col("count") > capacity, F.col("before") > capacity, F.lit(False))
    return runs.select("group_key", F.col("run_start").alias("span_start"),
                       F.col("run_end").alias("span_end"), "days",
                       F.col("max_count").alias("max_concurrent"))


def vacancy_spells(periods: DataFrame) -> DataFrame:
    """Maximal runs of days with nobody in office, between a region's earliest start and its
    latest end (that end day itself excluded, as no period covers its own end day); a day is
    covered by a period when ``start <= day < end``."""
    known = periods.where(F.col("group_key").isNotNull() & F.col("start_date").isNotNull()
                          & F.col("end_date").isNotNull())
    ranges = known.groupBy("group_key").agg(F.min("start_date").alias("_first"),
                                            F.max("end_date").alias("_last"))
    covering = known.where(F.col("start_date") < F.col("end_date"))
    events = covering.select("group_key", F.inline(F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("delta")),
        F.struct(F.col("end_date").alias("date"), F.lit(-1).alias("delta")))))
    edges = ranges.select("group_key", F.inline(F.array(
        F.struct(F.col("_first").alias("date"), F.lit(0).alias("delta")),
        F.struct(F.col("_last").alias("date"), F.lit(0).alias("delta")))))
    daily = _daily_counts(events.unionByName(edges)).join(ranges, "group_key")
    in_range = F.col("date") < F.col("_last")
    runs = _runs(daily, (F.col("count") == 0) & in_range,
                 (F.col("before") == 0) & (F.col("date") > F.col("_first")),
                 F.col("date") == F.col("_first"), limit=F.col("_last"))
    return runs.select("group_key", F.col("run_start").alias("spell_start"),
                       F.col("run_end").alias("spell_end"), "days")


def co_service_pairs(periods: DataFrame) -> DataFrame:
    """Unordered pairs of periods of one region that share at least their boundary day.

    The later start of a pair lies within the other period. So each period, by the year of its start, meets
    those of its region that cover that year: each pair is found once, at its later start, and no region
    is compared all-against-all. Both sides are shuffled, as in :func:`overlap_report`.
    """
    known = periods.where(F.col("group_key").isNotNull() & F.col("start_date").isNotNull()
                          & F.col("end_date").isNotNull()).select(
        "group_key", F.struct("entity_id", "period_no").alias("period"), "start_date", "end_date")
    later = known.select(*[F.col(c).alias(f"later_{c}") for c in known.columns], F.year("start_date").alias("_year"))
    earlier = known.where(F.col("start_date") <= F.col("end_date")).withColumn(
        "_covered", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))))
    cond = ((F.col("group_key") == F.col("later_group_key")) & (F.col("_covered") == F.col("_year"))
            & F.col("later_start_date").between(F.col("start_date"), F.col("end_date"))
            & (F.col("start_date") <= F.col("later_end_date"))
            & ((F.col("start_date") < F.col("later_start_date")) | (F.col("period") < F.col("later_period"))))
    one, other = F.least("period", "later_period"), F.greatest("period", "later_period")
    shared = F.datediff(F.least("end_date", "later_end_date"), F.col("later_start_date")) + 1
    return later.join(earlier.hint("merge"), cond).select(
        "group_key", one["entity_id"].alias("entity_a"), one["period_no"].alias("period_a"),
        other["entity_id"].alias("entity_b"), other["period_no"].alias("period_b"),
        shared.cast("int").alias("shared_days"))
