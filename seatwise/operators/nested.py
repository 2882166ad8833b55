"""Reshaping nested columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def singleton_array_columns(df: DataFrame) -> list[str]:
    """Array columns in which every value is NULL or has exactly one element (an empty array
    blocks a column). One aggregate over the whole table decides all columns at once."""
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    if not arrays:
        return []
    checks = [F.coalesce(F.bool_and(F.col(c).isNull() | (F.size(c) == 1)), F.lit(True)).alias(c)
              for c in arrays]
    row = df.agg(*checks).first()
    return [c for c in arrays if row[c]]


def unbox_singletons(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace array columns that always hold at most one value by that value."""
    columns = singleton_array_columns(df) if columns is None else columns
    return df.withColumns({c: F.get(F.col(c), 0) for c in columns}) if columns else df
