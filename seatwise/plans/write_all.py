"""Every table the batch jobs produce, written once below one folder.

Typed tables are Parquet (read back with their schema by later runs); the three reports meant for
people -- the overlap report, the chronology and the roster -- are also written as CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from seatwise.operators import intervals
from seatwise.operators import profiles as PR
from seatwise.plans import chronology
from seatwise.plans.roster import LaneJobs
from seatwise.sources.sinks import write_report_csv, write_table


def write_all_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write every table and return ``{table: path}``."""
    jobs = LaneJobs(spark, base_dir)
    chron = chronology.ChronologyJobs(spark, base_dir)
    report = intervals.overlap_report(jobs.points, jobs.imputed)
    tables = {
        "profiles": jobs.profiles.select(*PR.PROFILE_COLUMNS),
        "quarantine": PR.quarantine(jobs.parsed),
        "current_profiles": jobs.current,
        "positions": jobs.positions,
        "term_calendar": jobs.calendar,
        "service_periods": jobs.periods,
        "imputed_periods": jobs.imputed,
        "over_capacity_points": jobs.points,
        "overlap_report": report,
        "roster": jobs.roster,
        "lanes": jobs.lanes,
        "chronology": chron.table,
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(out_dir, name)
        write_table(df, paths[name])
    for name in ("overlap_report", "chronology", "roster"):
        paths[f"{name}_csv"] = os.path.join(out_dir, f"{name}_csv")
        write_report_csv(tables[name], paths[f"{name}_csv"])
    return paths
