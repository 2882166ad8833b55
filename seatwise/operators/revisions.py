"""What later information changed: revised profiles, reviewed corrections, and the contradictions
that either of them removes or brings in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.intervals import month_bucket
from seatwise.operators.profiles import seat_positions
from seatwise.operators.scan import bucketed_next

AUDITED_FIELDS = ["group_key", "start_date", "end_date", "departure_reason"]
CORRECTED_FIELDS = ["start_date", "end_date", "departure_reason"]


def _with_next_version(profiles: DataFrame) -> DataFrame:
    """Path and arrival time of the version that follows each one of the same member. Members with
    very many versions are scanned in pieces, one per month of revision."""
    order = [F.col("updated_at").asc_nulls_first(), F.col("loaded_at"), F.col("file_path")]
    versions = profiles.select("member_id", "updated_at", "loaded_at", "file_path")
    return bucketed_next(versions, ["member_id"], order,
                         F.coalesce(month_bucket(F.col("updated_at")), F.lit(-1)),
                         {"next_path": F.col("file_path"), "next_loaded": F.col("loaded_at")})


def _field_change(field: str) -> Column:
    old, new = F.col("old")[field], F.col("new")[field]
    return F.when(~old.eqNullSafe(new), F.struct(
        F.lit("changed").alias("change"), F.lit(field).alias("field"),
        old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))


def position_changes(profiles: DataFrame) -> DataFrame:
    """Every difference between the seat positions of a profile version and the version before it.

    ``profiles`` holds one row per usable delivery with its ``positions``. A member's versions follow
    each other by revision time (unknown first), arrival and path. Positions correspond when term and
    rank within the term (in the document's order) agree, an unknown term being a term of its own. One
    row per altered field, or one per position that only one of both versions has. A member's first
    version gives no rows.
    """
    links = (_with_next_version(profiles).where(F.col("next_path").isNotNull())
             .select("file_path", "loaded_at", "next_path", "next_loaded"))
    version = ["file_path", "loaded_at"]
    seats = seat_positions(profiles, keep=version).select(
        *version, F.col("entity_id").alias("member_id"), "term_no",
        F.struct("position_no", *AUDITED_FIELDS).alias("seat"))
    as_old = seats.join(links, version).select(
        F.col("next_path").alias("file_path"), F.col("next_loaded").alias("loaded_at"),
        "member_id", "term_no", F.col("seat").alias("old_seat"))
    revised = links.select(F.col("next_path").alias("file_path"), F.col("next_loaded").alias("loaded_at"))
    as_new = seats.join(revised, version, "left_semi").withColumnRenamed("seat", "new_seat")
    terms = (as_old.unionByName(as_new, allowMissingColumns=True)
             .groupBy("member_id", *version, "term_no")
             .agg(F.array_sort(F.collect_list("old_seat")).alias("old"),
                  F.array_sort(F.collect_list("new_seat")).alias("new")))
    pairs = (terms.select("member_id", *version, "term_no", F.posexplode(F.arrays_zip("old", "new")))
             .select("member_id", *version, "term_no", (F.col("pos") + 1).cast("int").alias("term_rank"),
                     "col.old", "col.new"))
    missing = F.lit(None).cast("string")
    whole = F.struct(F.when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                     missing.alias("field"), missing.alias("old_value"), missing.alias("new_value"))
    changes = (F.when(F.col("old").isNull() | F.col("new").isNull(), F.array(whole))
               .otherwise(F.array_compact(F.array(*[_field_change(f) for f in AUDITED_FIELDS]))))
    return pairs.select("member_id", *version, "term_no", "term_rank", F.inline(changes))


def changed_points(before: DataFrame, after: DataFrame) -> DataFrame:
    """Over-capacity dates whose largest number of holders differs between two states of the data."""
    def largest(points: DataFrame, name: str) -> DataFrame:
        return points.groupBy("group_key", "date").agg(F.max("concurrent").alias(name))

    change = (F.when(F.col("concurrent_after").isNull(), F.lit("resolved"))
              .when(F.col("concurrent_before").isNull(), F.lit("introduced")).otherwise(F.lit("changed")))
    return (largest(before, "concurrent_before")
            .join(largest(after, "concurrent_after"), ["group_key", "date"], "full")
            .where(~F.col("concurrent_before").eqNullSafe(F.col("concurrent_after")))
            .withColumn("change", change))


def apply_position_fixes(positions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Positions with the reviewed values of their member and term; where several corrections set
    a field, the latest (greatest ``fix_id``) holds. Fields that no correction sets stay."""
    latest = fixes.groupBy(F.col("member_id").alias("entity_id"), "term_no").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("fix_id"))).alias(f"_{f}") for f in CORRECTED_FIELDS])
    return (positions.join(latest, ["entity_id", "term_no"], "left")
            .withColumns({f: F.coalesce(f"_{f}", f) for f in CORRECTED_FIELDS})
            .select(*positions.columns))


def correction_effects(positions: DataFrame, fixes: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Whether each correction is still needed, and the over-capacity points of its region without and
    with all corrections.

    ``no_position``: the member has no position in that term. ``fixed``: every position concerned is
    already delivered with all values that the correction sets. ``open``: the rest.
    """
    seat = positions.select(F.col("entity_id").alias("member_id"), "term_no", "position_no", "group_key",
                            *[F.col(f).alias(f"_{f}") for f in CORRECTED_FIELDS])
    done = F.lit(True)
    for f in CORRECTED_FIELDS:
        done = done & (F.col(f).isNull() | F.coalesce(F.col(f) == F.col(f"_{f}"), F.lit(False)))
    checked = (fixes.join(seat, ["member_id", "term_no"], "left")
               .groupBy("fix_id", "member_id", "term_no")
               .agg(F.count("position_no").alias("_positions"), F.bool_and(done).alias("_done"),
                    F.min_by("group_key", "position_no").alias("group_key")))
    status = (F.when(F.col("_positions") == 0, F.lit("no_position"))
              .when(F.col("_done"), F.lit("fixed")).otherwise(F.lit("open")))

    def per_region(points: DataFrame, name: str) -> DataFrame:
        return points.groupBy("group_key").agg(F.count(F.lit(1)).alias(name))

    def known(name: str) -> Column:
        return F.when(F.col("group_key").isNotNull(), F.coalesce(F.col(name), F.lit(0))).alias(name)

    return (checked.join(per_region(before, "points_before"), "group_key", "left")
            .join(per_region(after, "points_after"), "group_key", "left")
            .select("fix_id", "member_id", "term_no", status.alias("status"), "group_key",
                    known("points_before"), known("points_after")))

