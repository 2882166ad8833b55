"""Similar surnames, found through an index of shortened names instead of comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.text import search_key
from seatwise.session import materialize, ship_package


def shortened(name: Column, edits: int) -> Column:
    """The name with up to ``edits`` characters left out, in every way.

    Two names that differ by as many insertions, deletions or replacements have one of these in common.
    """
    forms = F.array(name)
    for _ in range(edits):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, lambda form: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1))),
            lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))))))
    return forms


def nearest_names(wanted: DataFrame, offered: DataFrame, edits: int = 2) -> DataFrame:
    """For each row of ``wanted`` (``region``, ``name``), the most similar names of its region.

    ``offered`` has the same two columns. Case, accents and white space don't count. Returns ``region``,
    ``name``, ``near_name`` and ``distance`` (edits between them), ties included; a row without any name in its
    region is left out, NULL names too. Names up to ``edits`` apart are found through the index; only rows
    without such a match are compared with all different names of their region.
    """
    ship_package(wanted.sparkSession)

    def keyed(df: DataFrame, name: str) -> DataFrame:
        known = df.select("region", F.col("name").alias(name)).where(F.col("region").isNotNull() & F.col(name).isNotNull())
        return materialize(known.distinct().withColumn(f"{name}_key", search_key(F.col(name))))

    left, right = keyed(wanted, "name"), keyed(offered, "near_name")

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.select("region", "name", "near_name",
                            F.levenshtein("name_key", "near_name_key").alias("distance")).distinct()

    def forms(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("form", F.explode(shortened(F.col(key), edits)))

    close = measured(forms(left, "name_key").join(forms(right, "near_name_key"), ["region", "form"]))
    close = materialize(close.where(F.col("distance") <= edits))
    rest = left.join(close.select("region", "name").distinct(), ["region", "name"], "left_anti")
    pairs = close.unionByName(measured(rest.join(right, "region")))
    least = pairs.groupBy("region", "name").agg(F.min("distance").alias("distance"))
    return pairs.join(least, ["region", "name", "distance"]).select("region", "name", "near_name", "distance")
