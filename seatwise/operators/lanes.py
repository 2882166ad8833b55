"""Seat lanes: which of a region's two seats each period held.

Lanes are seeded from a roster of sitting members, then passed backwards from successors to
predecessors, and finally read as chains of successions and lineages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.operators.intervals import _as_date, active_on
from seatwise.operators.scan import bucketed_before, bucketed_next, bucketed_running_sum, range_buckets
from seatwise.session import checkpoint_dir, materialize

SEEDED_COLUMNS = ["entity_id", "period_no", "group_key", "start_date", "end_date",
                  "family_name", "lane"]


def seed_lanes(periods: DataFrame, roster: DataFrame, on="2024-04-11") -> DataFrame:
    """Label periods active on ``on`` with the lane of the roster row of the same region and
    surname (exact comparison); the smallest lane wins when several match. Every other period
    keeps a NULL lane. Only the few active periods meet the roster; the result is joined back
    by key."""
    r = roster.select(F.col("state").alias("_state"), F.col("name_last").alias("_last"), "lane")
    active = active_on(periods, on)
    matches = (active.join(r, (active["group_key"] == r["_state"])
                           & (active["family_name"] == r["_last"]))
               .groupBy("entity_id", "period_no").agg(F.min("lane").alias("lane")))
    return periods.join(matches, ["entity_id", "period_no"], "left").select(*SEEDED_COLUMNS)


STATUSES = ["ok", "ambiguous", "conflict"]
#: Stands for a missing start in days since 1970: nothing ends before it, so nothing fits.
_NO_DAY = -(1 << 31)


def _fit(end: Column, day_1: Column, day_2: Column) -> Column:
    """Position in STATUSES of what happens to an unlabelled row that ends on day ``end``."""
    fits = (end <= day_1).cast("int") + (end <= day_2).cast("int")
    return F.when(fits == 1, 0).when(fits == 2, 1).otherwise(2)


def _pass_down(rows: DataFrame, regions: DataFrame, order: list[Column]) -> DataFrame:
    """Give lanes to a stretch of unlabelled rows, starting from each region's two frontiers.

    A row that fits one lane always takes the one with the later frontier, which then moves to the row's
    start. So the earlier frontier after each row is the least start so far, and the other lane has its turn
    whenever a start falls below that. Both follow from running minima and counts, which need no walk.
    ``rows`` bring the next row's end, the least start of earlier rows and the stretch's first end.
    """
    keys, start = ["group_key"], F.col("_start")
    same = F.col("lane_1").eqNullSafe(F.col("lane_2"))
    rows = (rows.join(regions, "group_key")
            .withColumn("_low", F.least("day_1", "day_2", "_least"))
            .withColumns({"_other": F.when(same, start).otherwise(F.col("_low")),
                          "_turn": (start < F.col("_low")).cast("int")})
            .withColumn("_stop", F.when(F.col("_next_end").isNull(), 0)
                        .otherwise(_fit(F.col("_next_end"), start, F.col("_other")))))
    rows = bucketed_before(rows, keys, order, "_range", {
        "_turns": F.col("_turn"), "_stops": (F.col("_stop") > 0).cast("int")})
    at_once = F.when(F.col("status") > 0, F.col("status")).otherwise(
        _fit(F.col("_first_end"), F.col("day_1"), F.col("day_2")))
    slot = 1 + F.pmod(F.when(F.col("day_1") >= F.col("day_2"), 0).otherwise(1) + F.col("_turns"), F.lit(2))
    return (rows.withColumns({"_at_once": at_once, "_slot": slot})
            .withColumn("_fitted", (F.col("_at_once") == 0) & (F.col("_stops") == 0))
            .withColumn("lane", F.when(F.col("_fitted"), F.when(F.col("_slot") == 1, F.col("lane_1"))
                                       .otherwise(F.col("lane_2")))))


def _after(passed: DataFrame) -> DataFrame:
    """Status and frontiers of each region after :func:`_pass_down`."""
    place = [-F.col("_end"), F.col("entity_id"), F.col("period_no")]
    days = [F.when(F.col("_slot") == slot, F.col("_start")).otherwise(F.col("_other")) for slot in (1, 2)]
    return passed.groupBy("group_key").agg(
        F.max("_at_once").alias("_at_once"),
        F.min(F.when(F.col("_stop") > 0, F.struct(*place, F.col("_stop")))).alias("_stopped"),
        F.max(F.struct(*place, days[0].alias("day_1"), days[1].alias("day_2"))).alias("_last")).select(
        "group_key", F.when(F.col("_at_once") > 0, F.col("_at_once"))
        .otherwise(F.coalesce("_stopped._stop", F.lit(0))).alias("_status"),
        F.col("_last.day_1").alias("_day_1"), F.col("_last.day_2").alias("_day_2"))


def infer_lanes(seeded: DataFrame, since="1914-01-01") -> DataFrame:
    """Lanes passed backwards through each region's periods that end after ``since``.

    The walk goes from the latest end to the earliest (labelled rows first on ties, then entity
    and period). The first two labelled rows define the lanes, each with a frontier at that row's
    start. A labelled row moves its lane's frontier to its start. An unlabelled row fits a lane when
    it ends on or before that lane's frontier: with one fit it takes the lane and moves the
    frontier; with two the walk stops as 'ambiguous'; with none, as 'conflict'. Rows from the stop
    on keep their seeded lane.

    Nothing walks row by row: between two labelled rows, lanes follow from running minima and counts
    over ranges of rows, so a region with most of the rows is spread over many tasks. Labelled rows are
    the members sitting on the roster date, about two in a region; each stretch of rows between them is one
    round, and all regions take their first, second, ... stretch together.
    """
    columns = ["group_key", "entity_id", "period_no", "start_date", "end_date", "lane"]
    kept = seeded.where(F.col("group_key").isNotNull() & (F.col("end_date") > _as_date(since)))
    order = [F.col("end_date").desc(), F.col("lane").isNull(), F.col("entity_id"), F.col("period_no")]
    days = {"_start": F.coalesce(F.unix_date("start_date"), F.lit(_NO_DAY)), "_end": F.unix_date("end_date")}
    rows = range_buckets(kept.select(*columns).withColumns(days), ["group_key"], order)
    rows = materialize(bucketed_running_sum(rows, ["group_key"], order, "_range",
                                            {"_labels": F.col("lane").isNotNull().cast("int")}))
    labelled, free = rows.where("lane is not null"), rows.where("lane is null").drop("lane")

    def of_label(number: int, value: str) -> Column:
        return F.max(F.when((F.col("_labels") == number) & F.col("lane").isNotNull(), F.col(value)))

    regions = rows.groupBy("group_key").agg(
        of_label(1, "lane").alias("lane_1"), F.coalesce(of_label(1, "_start"), F.lit(_NO_DAY)).alias("day_1"),
        of_label(2, "lane").alias("lane_2"), F.coalesce(of_label(2, "_start"), F.lit(_NO_DAY)).alias("day_2"),
        F.lit(0).alias("status"))
    stretch, free_order = ["group_key", "_labels"], [F.col("end_date").desc(), F.col("entity_id"), F.col("period_no")]
    free = materialize(bucketed_next(free, stretch, free_order, "_range", {"_next_end": F.col("_end")}))
    free = materialize(bucketed_before(free, stretch, free_order, "_range", {"_least": F.col("_start")}, how="min"))
    in_region = Window.partitionBy("group_key").orderBy("_labels")
    stretches = materialize(free.groupBy(*stretch).agg(F.max("_end").alias("_first_end")).select(
        *stretch, "_first_end", F.lag("_labels", 1, 0).over(in_region).alias("_before"),
        F.row_number().over(in_region).alias("_round")))
    done = []
    for number in range(1, (stretches.agg(F.max("_round")).first()[0] or 0) + 1):
        turn = stretches.where(F.col("_round") == number)
        of_region = turn.join(regions, "group_key").withColumnRenamed("_labels", "_up_to")
        moved = (labelled.select("group_key", "lane", "_start", "_labels").join(of_region, "group_key")
                 .where((F.col("_labels") > F.col("_before")) & (F.col("_labels") <= F.col("_up_to")))
                 .groupBy("group_key").agg(*[
                     F.max_by("_start", F.when(F.col("lane") == F.col(f"lane_{i}"), F.col("_labels")))
                     .alias(f"_moved_{i}") for i in (1, 2)]))
        starting = regions.join(moved, "group_key", "left").select(
            "group_key", "lane_1", F.coalesce("_moved_1", "day_1").alias("day_1"),
            "lane_2", F.coalesce("_moved_2", "day_2").alias("day_2"), "status")
        rows = free.join(turn.drop("_before", "_round"), stretch)
        passed = materialize(_pass_down(rows, starting, free_order))
        done.append(passed)
        regions = materialize(regions.join(_after(passed), "group_key", "left").select(
            "group_key", "lane_1", F.coalesce("_day_1", "day_1").alias("day_1"),
            "lane_2", F.coalesce("_day_2", "day_2").alias("day_2"),
            F.coalesce("_status", "status").alias("status")))
    out = labelled.select(*columns)
    for passed in done:
        out = out.unionByName(passed.select(*columns))
    return out.join(regions.select("group_key", F.array(*[F.lit(s) for s in STATUSES])[F.col("status")].alias("status")),
                    "group_key")


def _regular_remainders(lanes: DataFrame, periods: DataFrame, on, cycle: int) -> DataFrame:
    """``lanes`` with the remainder of the last term, ``_remainder``, where a period ended regularly."""
    went_on = periods.select("entity_id", "group_key", (F.col("first_term") - 1).alias("last_term"),
                             F.lit(True).alias("_went_on")).distinct()
    terms = (periods.join(went_on, ["entity_id", "group_key", "last_term"], "left")
             .select("entity_id", "period_no", "term_end", "_went_on",
                     F.pmod("last_term", F.lit(cycle)).alias("_remainder")))
    regular = ((F.col("end_date") == F.col("term_end")) & (F.col("end_date") < _as_date(on))
               & F.col("_went_on").isNull())
    return (lanes.join(terms, ["entity_id", "period_no"], "left")
            .withColumn("_remainder", F.when(regular, F.col("_remainder"))))


def _usual_remainders(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("lane").isNotNull() & F.col("_remainder").isNotNull())
            .groupBy("lane", "_remainder").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("lane").agg(F.max_by("_remainder", F.struct("_n", -F.col("_remainder"))).alias("_remainder")))


def lane_remainders(lanes: DataFrame, periods: DataFrame, on="2024-04-11", cycle: int = 3) -> DataFrame:
    """``lane`` and ``remainder``: what the numbers of the terms that end the lane's cycles leave when
    divided by ``cycle``; see :func:`cycle_lanes`."""
    return _usual_remainders(_regular_remainders(lanes, periods, on, cycle)).toDF("lane", "remainder")


def cycle_lanes(lanes: DataFrame, periods: DataFrame, on="2024-04-11", cycle: int = 3) -> DataFrame:
    """Fill lanes that the walk left open from the seats' regular cycle of ``cycle`` terms.

    A lane's regular terms all end with the same remainder of the term number. An end is regular when
    it is the term's end, lies before ``on``, and the member did not go on in that region. Each lane
    takes its most frequent remainder (the smallest on ties), counted over all regions; an open
    period with a regular end takes the one lane of its region with that remainder, if there is
    exactly one. ``lane_source`` tells 'succession' from 'cycle'.
    """
    rows = _regular_remainders(lanes, periods, on, cycle)
    usual = _usual_remainders(rows)
    offered = (lanes.where(F.col("lane").isNotNull()).select("group_key", "lane").distinct()
               .join(usual, "lane").groupBy("group_key", "_remainder")
               .agg(F.min("lane").alias("_cycle_lane"), F.count(F.lit(1)).alias("_lanes"))
               .where(F.col("_lanes") == 1).drop("_lanes"))
    source = (F.when(F.col("lane").isNotNull(), F.lit("succession"))
              .when(F.col("_cycle_lane").isNotNull(), F.lit("cycle")))
    return (rows.join(offered, ["group_key", "_remainder"], "left")
            .select("group_key", "entity_id", "period_no", "start_date", "end_date",
                    F.coalesce("lane", "_cycle_lane").alias("lane"), source.alias("lane_source")))


def lane_coverage(lanes: DataFrame) -> DataFrame:
    """Periods with and without a lane."""
    return lanes.groupBy(F.col("lane").isNotNull().alias("labelled")).agg(
        F.count(F.lit(1)).alias("periods"))


def lane_snapshot(lanes: DataFrame, on="2024-04-11") -> DataFrame:
    """Holders of each labelled lane on ``on``; two rows for one lane mean a contradiction."""
    return (active_on(lanes.where(F.col("lane").isNotNull()), on)
            .select("group_key", "lane", "entity_id", "period_no", "start_date", "end_date"))


def seat_successions(lanes: DataFrame) -> DataFrame:
    """Consecutive holders of each lane, ordered by start, end (NULLs last), entity, period;
    ``gap_days`` is the successor's start minus the predecessor's end (negative: overlap)."""
    labelled = lanes.where(F.col("lane").isNotNull())
    order = [F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last(),
             F.col("entity_id"), F.col("period_no")]
    bucket = F.coalesce(F.year("start_date"), F.lit(1 << 30))
    nxt = bucketed_next(labelled, ["group_key", "lane"], order, bucket,
                        {"successor": F.col("entity_id"), "successor_period": F.col("period_no"),
                         "_next_start": F.col("start_date")})
    return (nxt.where(F.col("successor").isNotNull())
            .select("group_key", "lane", F.col("entity_id").alias("predecessor"),
                    F.col("period_no").alias("predecessor_period"), "successor",
                    "successor_period",
                    F.datediff("_next_start", "end_date").cast("int").alias("gap_days")))


def succession_conflicts(successions: DataFrame, periods: DataFrame) -> DataFrame:
    """Successions where the successor starts before the predecessor's end, with whether each of
    the two dates was imputed."""
    pred = periods.select(F.col("entity_id").alias("predecessor"),
                          F.col("period_no").alias("predecessor_period"),
                          F.col("end_imputed").alias("predecessor_end_imputed"))
    succ = periods.select(F.col("entity_id").alias("successor"),
                          F.col("period_no").alias("successor_period"),
                          F.col("start_imputed").alias("successor_start_imputed"))
    return (successions.where(F.col("gap_days") < 0)
            .join(pred, ["predecessor", "predecessor_period"], "left")
            .join(succ, ["successor", "successor_period"], "left")
            .select("group_key", "lane", "predecessor", "predecessor_period", "successor",
                    "gap_days", "predecessor_end_imputed", "successor_start_imputed"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(low, "u").select(F.col("v").alias("u"), "m")
    anchor = low.select("u", "m")
    return (moved.unionByName(anchor).where(F.col("u") != F.col("m"))
            .select(F.greatest("u", "m").alias("u"), F.least("u", "m").alias("v")).distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in
    O(log^2 n) rounds, each a few shuffles of the edge list. Every round is checkpointed to the
    shared checkpoint folder, so lineage stays short and a lost executor recomputes one round.
    Returns ``(node, component)`` for every node of ``edges`` (columns ``u``, ``v``).
    """
    checkpoint_dir(spark)
    nodes = edges.select(F.col("u").alias("node")).union(edges.select(F.col("v").alias("node"))).distinct()
    current = (edges.where(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .distinct().checkpoint())
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            current = nxt
            break
        current = nxt
    parent = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return (nodes.join(parent, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def seat_lineages(spark: SparkSession, successions: DataFrame) -> DataFrame:
    """Members linked by any succession, grouped into connected lineages named by their smallest
    member id, with the number of members in each."""
    edges = successions.select(F.col("predecessor").alias("u"), F.col("successor").alias("v"))
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("entity_id"), F.col("component").alias("lineage"), "size"))
