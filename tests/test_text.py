"""Text and date column functions."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.functions.dates import parse_iso_date, parse_mdy
from seatwise.functions.text import fold_for_search, remove_first, search_key, squish


def test_fold_for_search():
    assert fold_for_search("  Möttvik,  ROSINA ") == " mottvik, rosina "
    assert fold_for_search("ﬁeld") == "field"
    assert fold_for_search(None) is None


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("Mar. 4, 1801", "1801-03-04", " a \t b ", "x1 y1"), ("sept 30 1850", "1850-02-30", None, "z"),
         ("Feb. 30, 1849", "1850-2-3", "c", "1"), ("Sept. 3,1850", "1850-02-03T00:00:00", "d", "q"),
         ("Junk 1, 1900", "", "e", "w"), ("May 2 1907", None, "f", "v")],
        "mdy string, iso string, s string, r string")
    out = df.select(parse_mdy(F.col("mdy")).alias("mdy"), parse_iso_date(F.col("iso")).alias("iso"),
                    squish(F.col("s")).alias("s"), remove_first(F.col("r"), r"\d").alias("r"),
                    search_key(F.col("s")).alias("k")).collect()
    assert [r.mdy for r in out] == [dt.date(1801, 3, 4), dt.date(1850, 9, 30), None, dt.date(1850, 9, 3),
                                    None, dt.date(1907, 5, 2)]
    assert [r.iso for r in out] == [dt.date(1801, 3, 4), None, None, None, None, None]
    assert [r.s for r in out] == ["a b", None, "c", "d", "e", "f"]
    assert [r.r for r in out] == ["x y1", "z", "", "q", "w", "v"]
    assert [r.k for r in out] == [" a b ", None, "c", "d", "e", "f"]
