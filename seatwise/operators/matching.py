"""Profiles and printed chronologies brought together: which entry tells of which period, and the
seat holders' dataset that takes each date from the best source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.text import search_key

ENTRY_KEY = ["doc_id", "page", "line_y"]
PERIOD_KEY = ["entity_id", "period_no"]
MATCH_COLUMNS = ["status", "group_key", *ENTRY_KEY, "member", "party", "printed_start", "printed_end",
                 *PERIOD_KEY, "family_name", "start_date", "end_date"]


def match_entries(entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Printed entries and periods of the same region, surname and start year.

    Surnames are compared without case and accents. Every matching pair gives a row ('matched'); an
    entry without a period ('no_period') and a period without an entry ('no_entry') are kept with
    the other side NULL. A missing region, surname or year matches nothing.
    """
    printed = entries.select(
        F.col("state").alias("_region"), search_key(F.substring_index("member", ",", 1)).alias("_surname"),
        F.col("start_year").alias("_year"), *ENTRY_KEY, "member", "party",
        F.col("start_date").alias("printed_start"), F.col("end_date").alias("printed_end"))
    held = periods.select(
        "group_key", search_key(F.col("family_name")).alias("_family"),
        F.year(F.coalesce("start_date", "term_start")).alias("_first_year"),
        *PERIOD_KEY, "family_name", "start_date", "end_date")
    same = ((F.col("_region") == F.col("group_key")) & (F.col("_surname") == F.col("_family"))
            & (F.col("_year") == F.col("_first_year")))
    status = (F.when(F.col("entity_id").isNull(), F.lit("no_period"))
              .when(F.col("doc_id").isNull(), F.lit("no_entry")).otherwise(F.lit("matched")))
    return (printed.join(held, same, "full")
            .withColumns({"status": status, "group_key": F.coalesce("group_key", "_region")})
            .select(*MATCH_COLUMNS))


def sole_matches(matches: DataFrame) -> DataFrame:
    """Party and printed dates of the periods with one entry that belongs to no other period."""
    pairs = matches.where(F.col("status") == "matched")
    sole_entries = pairs.groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")
    details = [*ENTRY_KEY, "party", "printed_start", "printed_end"]
    return (pairs.groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("_n"),
                                           F.any_value(F.struct(*details)).alias("_entry"))
            .where("_n = 1").select(*PERIOD_KEY, "_entry.*")
            .join(sole_entries, ENTRY_KEY, "left_semi").drop(*ENTRY_KEY))


def _dated(side: str) -> tuple[Column, Column]:
    """The date of a period's ``side`` and the source it is taken from."""
    own, printed, imputed = F.col(f"{side}_date"), F.col(f"printed_{side}"), F.col(f"{side}_imputed")
    date = F.when(imputed, F.coalesce(printed, own)).otherwise(own)
    source = (F.when(date.isNull(), F.lit(None)).when(~imputed, F.lit("profile"))
              .when(printed.isNotNull(), F.lit("chronology")).otherwise(F.lit("imputed")))
    return date.alias(f"{side}_date"), source.alias(f"{side}_source")


def tenure_dataset(lanes: DataFrame, periods: DataFrame, names: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per period of ``lanes`` with names, party, lane and dates.

    A date known from the profile is never replaced; a missing one is taken from the period's printed
    entry, else imputed. Only unambiguous pairs of entry and period lend their party and dates.
    """
    flags = periods.select(*PERIOD_KEY, "start_imputed", "end_imputed")
    people = names.select(F.col("member_id").alias("entity_id"), "given_name", "family_name")
    return (lanes.join(flags, PERIOD_KEY).join(sole_matches(matches), PERIOD_KEY, "left")
            .join(people, "entity_id", "left")
            .select(*PERIOD_KEY, "group_key", "lane", "given_name", "family_name", "party",
                    *_dated("start"), *_dated("end")))
