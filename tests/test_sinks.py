"""CSV reports and typed tables round-trip."""

import datetime as dt
import glob
import os
import tempfile

from seatwise.sources.sinks import write_report_csv, write_table


def test_csv_report_format(spark):
    df = spark.createDataFrame([("QA", dt.date(1789, 3, 4), True, None), ("Q,B", None, False, 3)],
                               "g string, d date, b boolean, n int")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "csv")
    write_report_csv(df, out)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        lines += open(part, encoding="utf-8").read().splitlines()
    body = sorted(line for line in lines if line != "g,d,b,n")
    assert body == ['"Q,B",NA,FALSE,3', "QA,1789-03-04,TRUE,NA"]


def test_typed_table_round_trip(spark):
    df = spark.createDataFrame([("QA", dt.date(1789, 3, 4), True)], "g string, d date, b boolean")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "table")
    write_table(df, out)
    back = spark.read.schema(df.schema).parquet(out)
    assert back.collect() == df.collect()
