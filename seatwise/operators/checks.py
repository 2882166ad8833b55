"""Assumptions about the data, checked by counting what breaks them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check: rows of ``df`` examined, and those for which its condition is true.

    All checks of a table are counted in one pass. A NULL condition is no violation; an empty table
    gives zeros.
    """
    counts = df.agg(F.count("*").alias("checked"), *[
        F.count_if(F.coalesce(broken, F.lit(False))).alias(f"_{name}") for name, broken in checks.items()])
    return counts.select("checked", F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"_{name}").alias("violations")) for name in checks]))
    ).select("check_name", "checked", "violations")


def count_ambiguous(df: DataFrame, name: str, keys: list[str], value: Column) -> DataFrame:
    """One row: how many groups of ``keys`` there are, and how many hold more than one ``value``.

    For values that later steps take from any row of a group.
    """
    groups = df.groupBy(*keys).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    return count_violations(groups, {name: F.col("_low") != F.col("_high")})
