"""Date parsing as Column expressions.

Parsing never throws: text that is not a date in the expected layout becomes NULL, which is what
the validation jobs look for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# English month names and the spellings accepted for them in printed dates: the full name, its
# first three letters and "sept", compared in lower case after any trailing dot is removed.
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8, "sep": 9,
    "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Month word (with an optional dot), day number with an optional comma, four-digit year.
MDY_PATTERN = r"^\s*([A-Za-z]+)\.?\s+(\d{1,2})(?:,\s*|\s+)(\d{4})\s*$"


def parse_iso_date(text: Column) -> Column:
    """A date only if the text is exactly ``yyyy-MM-dd`` and names a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def parse_mdy(text: Column) -> Column:
    """Month-day-year text such as ``Mar. 4, 1801`` or ``september 30 1850`` to a date, else NULL."""
    month = _month_map()[F.lower(F.regexp_extract(text, MDY_PATTERN, 1))]
    day = F.regexp_extract(text, MDY_PATTERN, 2)
    year = F.regexp_extract(text, MDY_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(MDY_PATTERN) & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
