"""Published reports: each as CSV and as a typed table, replaced as a whole by the next run.

A run writes a new version beside the old one and readers take the newest finished version, so a
report is never half replaced and nothing is deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.sources.sinks import write_report_csv, write_table
from seatwise.streaming.snapshots import finished

#: The CSV is written from the finished table, so that each report is computed once.
FORMATS = {"table": write_table, "csv": write_report_csv}


def read_published(spark: SparkSession, out_dir: str, report: str, kind: str) -> DataFrame:
    """The newest version of a published report; ``kind`` is 'csv' (all columns text) or 'table'."""
    versions = finished(spark, f"{out_dir}/{report}/{kind}")
    path = versions[max(versions)]
    if kind == "table":
        return spark.read.parquet(path)
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "NA").csv(path))


def publish(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report in both formats and return the manifest: rows and columns of each output,
    counted by reading it back."""
    manifest = []
    for report, df in reports.items():
        for kind, write in FORMATS.items():
            folder = f"{out_dir}/{report}/{kind}"
            version = max(finished(spark, folder), default=-1) + 1
            write(df, f"{folder}/v={version}-{uuid.uuid4().hex}")
            written = read_published(spark, out_dir, report, kind)
            if kind == "table":
                df = written
            manifest.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(report).alias("report"), F.lit(kind).alias("format"), "n_rows",
                F.lit(len(written.columns)).alias("n_columns")))
    return reduce(DataFrame.unionByName, manifest)
