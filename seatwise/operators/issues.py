"""Errors worth reporting to the publisher of the profiles, and which of them have been mended since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.intervals import day_pieces, day_pieces_with
from seatwise.operators.matching import PERIOD_KEY, sole_matches

ISSUE_KEY = ["kind", "entity_id", "term_no", "other_id", "recorded_date", "other_date"]
_TYPES = {"kind": "string", "entity_id": "string", "term_no": "int", "other_id": "string",
          "recorded_date": "date", "other_date": "date"}


def _issues(rows: DataFrame, kind: str, **values) -> DataFrame:
    values["kind"] = F.lit(kind)
    return rows.select(*[values.get(name, F.lit(None)).cast(kept).alias(name) for name, kept in _TYPES.items()])


def overlapping_ends(sweep: DataFrame, periods: DataFrame, capacity: int = 2) -> DataFrame:
    """Recorded starts that put a region over ``capacity``, each with the holder who should have left.

    That is the other period of the region covering the day which ends first. Nothing is reported when
    either of the two dates was imputed.

    Each period is cut into the few pieces of days that make it up. Of each piece only the two periods
    ending first are kept, as one of them may be the starter's own, so the work grows with the periods
    and not with the pairs of a busy region.
    """
    starter = ["_starter", "_starter_period"]
    starts = (sweep.where((F.col("concurrent") > capacity) & (F.col("delta") == 1))
              .select("group_key", "event_no", "date", F.col("entity_id").alias("_starter"),
                      F.col("period_no").alias("_starter_period"),
                      F.explode(day_pieces_with(F.col("date"))).alias("_piece")))
    first = Window.partitionBy("group_key", "_piece").orderBy("p")
    leavers = (periods.where("group_key is not null and start_date < end_date")
               .select("group_key", F.struct("end_date", *PERIOD_KEY, "last_term", "end_imputed").alias("p"),
                       F.explode(day_pieces(F.col("start_date"), F.col("end_date"))).alias("_piece"))
               .withColumn("_rank", F.row_number().over(first)).where("_rank <= 2").drop("_rank"))
    other = (F.col("p.entity_id") != F.col("_starter")) | (F.col("p.period_no") != F.col("_starter_period"))
    leaving = (starts.join(leavers.hint("merge"), ["group_key", "_piece"]).where(other)
               .groupBy("group_key", "event_no", "date", *starter).agg(F.min("p").alias("p")))
    recorded = periods.where(~F.col("start_imputed")).select(
        F.col("entity_id").alias("_starter"), F.col("period_no").alias("_starter_period"))
    return _issues(leaving.where("not p.end_imputed").join(recorded, starter, "left_semi"),
                   "overlap", entity_id=F.col("p.entity_id"), term_no=F.col("p.last_term"), other_id=F.col("_starter"),
                   recorded_date=F.col("p.end_date"), other_date=F.col("date"))


def missing_departures(periods: DataFrame, matches: DataFrame) -> DataFrame:
    """Periods without a recorded end whose printed entry has one before the end of the term."""
    left = (periods.where("end_date is null").select(*PERIOD_KEY, "last_term", "term_end")
            .join(sole_matches(matches), PERIOD_KEY).where("printed_end < term_end"))
    return _issues(left, "no_departure", entity_id=F.col("entity_id"), term_no=F.col("last_term"),
                   other_date=F.col("printed_end"))


def undated_terms(positions: DataFrame) -> DataFrame:
    """Terms for which no position gives a start, or none an end."""
    terms = (positions.where("term_no is not null").groupBy("term_no")
             .agg(F.count("term_start").alias("starts"), F.count("term_end").alias("ends")))
    return _issues(terms.where("starts = 0 or ends = 0"), "no_term_date", term_no=F.col("term_no"))


def issue_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per distinct issue of two states of the data: 'open' in both, 'fixed' or 'new'."""
    seen = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    status = (F.when(F.every("_new"), F.lit("new")).when(F.some("_new"), F.lit("open")).otherwise(F.lit("fixed")))
    return seen.groupBy(*ISSUE_KEY).agg(status.alias("status"))
