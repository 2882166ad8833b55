"""Connected components of a table of links, with the smallest member as label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize


def components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node of the links (``a``, ``b``).

    Every pass takes the smallest label among a node and its neighbours and then follows that label
    to its own label, which halves long chains; passes go on until no label changes. Each pass is
    written to shared storage, so a lost executor costs one pass at most. A hub with very many
    links is summed up before its labels are shuffled. Null ends are ignored; no links give no rows.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    both = materialize(links.union(links.select("b", "a")).distinct().toDF("node", "other"))
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = (both.join(labels.toDF("other", "label"), "other")
                .groupBy("node").agg(F.min("label").alias("label")))
        best = (labels.join(near, "node")
                .select("node", F.col("component").alias("old"),
                        F.least("component", "label").alias("label")))
        step = materialize(best.join(labels.toDF("label", "further"), "label")
                           .select("node", "old", F.least("label", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
