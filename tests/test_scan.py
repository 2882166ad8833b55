"""Two-level ordered scans agree with plain windows, whatever the bucket layout."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise.operators.scan import (bucketed_before, bucketed_fill_down, bucketed_next, bucketed_prior_max,
                                     bucketed_running_sum, range_buckets)


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 30), rnd.choice([1, -1, 2]),
             rnd.choice([None, None, "x", "y"])) for i in range(n)]
    return spark.createDataFrame(data, "k string, id int, t int, v int, s string")


def test_running_sum_matches_window(spark):
    df = _frame(spark)
    order = [F.col("t"), F.col("id")]
    got = bucketed_running_sum(df, ["k"], order, F.floor(F.col("t") / 7), {"run": F.col("v")})
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())


def test_fill_down_matches_window(spark):
    df = _frame(spark)
    order = [F.col("t"), F.col("id")]
    got = bucketed_fill_down(df, ["k"], order, F.floor(F.col("t") / 5), {"f": F.col("s")})
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("f", F.last("s", ignorenulls=True).over(w))
    assert sorted(got.select("id", "f").collect()) == sorted(want.select("id", "f").collect())


def test_next_matches_lead(spark):
    df = _frame(spark)
    order = [F.col("t"), F.col("id")]
    got = bucketed_next(df, ["k"], order, F.floor(F.col("t") / 3), {"n": F.col("s"), "ni": F.col("id")})
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("n", F.lead("s").over(w)).withColumn("ni", F.lead("id").over(w))
    assert (sorted(got.select("id", "n", "ni").collect())
            == sorted(want.select("id", "n", "ni").collect()))


def test_prior_max_matches_range_window(spark):
    df = _frame(spark).withColumn("t2", F.col("t") * 10 + (F.col("id") % 3))
    got = bucketed_prior_max(df, ["k"], F.col("t2"), F.floor(F.col("t2") / 60), F.col("v"), "pm")
    w = Window.partitionBy("k").orderBy("t2").rangeBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("pm", F.max("v").over(w))
    assert sorted(got.select("id", "pm").collect()) == sorted(want.select("id", "pm").collect())


def test_ranges_split_a_key_whose_rows_fall_on_one_day(spark):
    df = spark.range(4000).select(F.lit("a").alias("k"), F.lit(0).alias("t"), "id", (F.col("id") % 7).alias("v"))
    order = [F.col("t"), F.col("id").desc()]
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    ranged = range_buckets(df, ["k"], order)
    spark.conf.unset(conf)
    sizes = [row["count"] for row in ranged.groupBy("_range").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1500
    got = bucketed_running_sum(ranged, ["k"], order, "_range", {"run": F.col("v")})
    got = bucketed_before(got, ["k"], order, "_range", {"least": F.col("v")}, how="min")
    got = bucketed_before(got, ["k"], order, "_range", {"earlier": F.col("v")})
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumns({"run": F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                           "least": F.min("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                           "earlier": F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    cols = ["id", "run", "least", "earlier"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
