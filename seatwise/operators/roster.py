"""Roster of sitting members parsed from HTML table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.text import extract_group

ROSTER_COLUMNS = ["lane", "name", "name_last", "name_first", "party", "state"]

# "Surname, Given [, Jr.] (PARTY-REGION)": the name ends at the first " (", the party runs from
# that "(" to the next "-", the region from there to the next ")".
_NAME = r"(?s)^(.*?) \("
_PARTY = r"(?s)^.*? \(([^-]*)-"
_STATE = r"(?s)^.*? \([^-]*-([^)]*)\)"


def parse_roster_rows(rows: DataFrame, skip=("Independents",)) -> DataFrame:
    """One roster row per table row whose first cell is not a sub-heading in ``skip``.

    The lane is the page's 1-based position in its list. The surname is the name up to its first
    comma and the given name what follows that surname and ", ", so suffixes stay with the given name;
    a name that doesn't start like this is a given name as a whole.
    A party must be word characters and a region two to five capital letters; any part that is
    missing or malformed is NULL.
    """
    x = F.col("cells")[0]
    kept = rows.where(~x.isin(*skip) | x.isNull())
    name = extract_group(x, _NAME, 1)
    party = extract_group(x, _PARTY, 1)
    state = extract_group(x, _STATE, 1)
    return kept.select(
        F.col("list_pos").cast("string").alias("lane"),
        name.alias("name"),
        extract_group(name, r"^([^,]+),", 1).alias("name_last"),
        F.coalesce(extract_group(name, r"(?s)^[^,]+, (.*)$", 1), name).alias("name_first"),
        F.when(party.rlike(r"^(?U)\w+$"), party).alias("party"),
        F.when(state.rlike(r"^[A-Z]{2,5}$"), state).alias("state"),
    )
