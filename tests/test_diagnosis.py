"""Key paths, assumption counts, similar surnames and pieces of years, on rows made up for the tests."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from seatwise.operators.checks import count_ambiguous, count_violations
from seatwise.operators.intervals import pieces_with, year_pieces
from seatwise.operators.near_names import nearest_names
from seatwise.plans import dataset, roster
from tests.conftest import rows


def test_counts_of_violations(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (2, "y"), (2, "z")], "k int, v string")
    assert rows(count_violations(df, {"two": F.col("k") == 2, "x": F.col("v") == "x"})) == [("two", 4, 3), ("x", 4, 1)]
    assert rows(count_ambiguous(df, "one value", ["k"], F.col("v"))) == [("one value", 2, 1)]
    assert rows(count_violations(df.limit(0), {"two": F.col("k") == 2})) == [("two", 0, 0)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    rnd = random.Random(3)
    names = ["".join(rnd.choice("abñ") for _ in range(rnd.randint(0, 7))) for _ in range(60)]
    wanted = [(rnd.choice(["QA", "QB", None]), name) for name in names[:30]] + [("QC", "a"), ("QA", None), ("QA", "AB")]
    offered = [(rnd.choice(["QA", "QB", None]), name) for name in names[30:]] + [("QA", "zzzzzzzz"), ("QB", None)]
    plain = str.maketrans("ñ", "n")
    want = set()
    for region, name in wanted:
        far = {other: _edits(name.lower().translate(plain), other.translate(plain))
               for where, other in offered if where == region and None not in (region, name, other)}
        want |= {(region, name, other, d) for other, d in far.items() if d == min(far.values())}
    kind = "region string, name string"
    got = nearest_names(spark.createDataFrame(wanted, kind), spark.createDataFrame(offered, kind)).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_every_year_of_a_span_meets_exactly_one_piece(spark):
    years = [1, 2, 1789, 1800, 1801, 1899, 1914, 2024, 2025, 9998, 9999]
    spans = [(dt.date(a, 3, 1), dt.date(b, 3, 1)) for a, b in itertools.combinations_with_replacement(years, 2)]
    table = spark.createDataFrame(spans, "s date, e date").withColumn("own", year_pieces(F.col("s"), F.col("e")))
    dates = spark.createDataFrame([(dt.date(y, 7, 1),) for y in range(1, 10000, 7)], "d date")
    met = table.join(dates, F.lit(True)).select(
        F.size(F.array_intersect("own", pieces_with(F.col("d")))).alias("n"),
        F.year("d").between(F.year("s"), F.year("e")).cast("int").alias("inside"))
    assert met.where("n <> inside").count() == 0
    assert table.agg(F.max(F.size("own"))).first()[0] <= 26


def test_checks_and_near_matches_on_the_given_tables(spark, small_dir):
    checks = {row.check_name: row for row in dataset.assumption_checks(spark, small_dir).collect()}
    assert set(checks) == {"deleted", "circa", "departure_reason", "term_dates", "line_year", "roster_name"}
    assert checks["deleted"].checked > 0 == checks["deleted"].violations
    near = roster.roster_near_matches(spark, small_dir)
    unmatched = roster.roster_unmatched(spark, small_dir).distinct()
    assert near.select("lane", "name", "state").distinct().count() == unmatched.select("lane", "name", "state").distinct().count()
