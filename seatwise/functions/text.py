"""Text helpers as Column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def squish(text: Column) -> Column:
    """Trim and collapse every run of white space (Unicode included) to one space."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | $", "")


def remove_first(text: Column, pattern: str) -> Column:
    """Remove only the first match of ``pattern``; text without a match is unchanged."""
    return F.regexp_replace(text, r"^(?s)(.*?)(?:" + pattern + ")", "$1")


def extract_first(text: Column, pattern: str) -> Column:
    """The first match of ``pattern`` (lookaround allowed), or NULL when there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def extract_group(text: Column, pattern: str, group: int) -> Column:
    """Capture group ``group`` of the first match, or NULL when the pattern does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def fold_for_search(value: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case and make every white space run one space."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return re.sub(r"\s+", " ", stripped.lower())


@pandas_udf(T.StringType())
def search_key(values: pd.Series) -> pd.Series:
    """Arrow-batched form of :func:`fold_for_search`; Spark has no Unicode normalisation."""
    return values.map(fold_for_search, na_action="ignore")
