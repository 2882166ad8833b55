"""Writers for finished tables: typed Parquet tables and CSV reports.

CSV reports have a header row, ISO dates, ``TRUE``/``FALSE`` booleans and ``NA`` for missing
values; each is a folder of part files, as Spark writes them in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table (Parquet) that later jobs read back with its schema. By default an
    existing ``path`` is an error rather than replaced."""
    df.write.mode(mode).parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as upper-case text and dates as ISO text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV report with a header; missing values are written as ``NA``. By default an
    existing ``path`` is an error rather than replaced."""
    (csv_ready(df).write.mode(mode)
     .option("header", True).option("nullValue", "NA").option("emptyValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
