"""Declared schemas of the raw input tables and a reader for them.

Inputs are Parquet tables named after their content (``profile_docs``, ``page_words``,
``seat_words``, ``roster_pages``, ``position_fixes``, ``term_fixes``, ``name_fixes``) inside one folder. Reading with a declared schema
keeps the plan independent of file footers and lets Catalyst prune columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_DOCS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

PAGE_WORDS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("word_no", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("space", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("font_name", T.StringType()),
    T.StructField("font_size", T.DoubleType()),
])

ROSTER_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_list", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

TERM_FIXES = T.StructType([
    T.StructField("term_no", T.IntegerType()),
    T.StructField("term_start", T.DateType()),
    T.StructField("term_end", T.DateType()),
])

NAME_FIXES = T.StructType([
    T.StructField("wrong_name", T.StringType()),
    T.StructField("right_name", T.StringType()),
])

POSITION_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("term_no", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("departure_reason", T.StringType()),
])

SCHEMAS = {
    "profile_docs": PROFILE_DOCS,
    "page_words": PAGE_WORDS,
    "seat_words": PAGE_WORDS,
    "position_fixes": POSITION_FIXES,
    "roster_pages": ROSTER_PAGES,
    "term_fixes": TERM_FIXES,
    "name_fixes": NAME_FIXES,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Timestamps without a zone are delivered as wall-clock UTC; they are read as such and cast to
    session timestamps, which equals the wall clock when the session zone is UTC.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(os.path.join(base_dir, f"{name}.parquet"))
    casts = {f.name: F.col(f.name).cast(T.TimestampType())
             for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df
