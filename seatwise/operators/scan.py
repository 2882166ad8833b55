"""Ordered scans (running sums, fill-down, next value) that stay parallel under skew.

A window partitioned only by a low-cardinality key (a region, a document) sends every row of that
key to one task; one region or document holding a third of the data would then be a single task.
These helpers split each key's ordered rows into buckets that follow the order (a month, a
page): the scan runs inside each (key, bucket), and a small per-bucket summary, itself scanned over
the buckets, supplies what came before. Each bucket is a separate task, and the summary has one
row per (key, bucket).

The bucket must be non-decreasing in the scan order within a key. :func:`range_buckets` cuts any input
into such buckets of about equal size, even if all rows of a key fall on one day. Passing the bucket as the name
of an existing column (for example ``"page"``) lets the per-bucket windows reuse a partitioning by
(keys, bucket) that the input already has, so the scan adds no shuffle of the full input; the
per-bucket summary is small and joins back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.session import materialize

_BUCKET = "_bucket"


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "_range") -> DataFrame:
    """Number the rows' ranges of the full sort key (``keys``, then ``order``) in the column ``name``.

    Spark samples the sort key to find bounds that give every range about as many rows, so a busy key or
    day is cut as finely as a quiet one. Rows that are equal in the whole sort key share a range. The
    result is written once: all steps of a scan, and tasks that run again, see the same ranges.
    """
    return materialize(df.repartitionByRange(*[F.col(k) for k in keys], *order)
                       .withColumn(name, F.spark_partition_id()))


def _with_bucket(df: DataFrame, bucket) -> tuple[DataFrame, str]:
    """Use an existing column as the bucket, or add the bucket expression as a column."""
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn(_BUCKET, bucket), _BUCKET


def _join_back(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of the per-row frame with the small per-bucket summary; NULL keys match.

    The summary's keys are renamed first: both sides come from the same input, and referring to
    them by name would be ambiguous. The output keeps the per-row frame's own key columns, so its
    partitioning carries over to the next step.
    """
    renamed = right.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_key_{i}" for i in range(len(keys))])


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         bucket, sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums ``{name: expr}`` over ``keys`` in ``order``.

    Equivalent to ``F.sum(expr).over(partitionBy(keys).orderBy(order).rowsBetween(-inf, 0))``.
    """
    keys = list(keys)
    d, b = _with_bucket(df, bucket)
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = d.withColumns({f"_local_{n}": F.sum(e).over(within) for n, e in sums.items()})
    totals = d.groupBy(*keys, b).agg(*[F.sum(e).alias(f"_total_{n}") for n, e in sums.items()])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, *[
        F.coalesce(F.sum(f"_total_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in sums])
    out = _join_back(local, offsets, keys + [b])
    out = out.withColumns({n: F.col(f"_local_{n}") + F.col(f"_offset_{n}") for n in sums})
    out = out.drop(*[f"_local_{n}" for n in sums], *[f"_offset_{n}" for n in sums])
    return out.drop(_BUCKET) if b == _BUCKET else out


def bucketed_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket,
                    values: dict[str, Column], how: str = "sum") -> DataFrame:
    """Add ``{name: expr}`` summed (0 on a key's first row) or, with ``how="min"``, minimised (NULL
    there) over all earlier rows of the same key."""
    keys = list(keys)
    combine = {"sum": F.sum, "min": F.min}[how]
    d, b = _with_bucket(df, bucket)
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(*earlier)
    local = d.withColumns({f"_local_{n}": combine(e).over(within) for n, e in values.items()})
    totals = d.groupBy(*keys, b).agg(*[combine(e).alias(f"_total_{n}") for n, e in values.items()])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(*earlier)
    carried = totals.select(*keys, b, *[combine(f"_total_{n}").over(before).alias(f"_carried_{n}") for n in values])
    out = _join_back(local, carried, keys + [b])
    for n in values:
        parts = [F.col(f"_local_{n}"), F.col(f"_carried_{n}")]
        merged = (F.least(*parts) if how == "min"
                  else F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0)))
        out = out.withColumn(n, merged).drop(f"_local_{n}", f"_carried_{n}")
    return out.drop(_BUCKET) if b == _BUCKET else out


def bucketed_fill_down(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       bucket, cols: dict[str, Column]) -> DataFrame:
    """Add ``{name: expr}`` filled down: the last non-NULL value at or before each row.

    Inside a bucket this is ``last(expr, ignorenulls)``; rows before a bucket's first value take
    the last value of the nearest earlier bucket that has one. ``order`` must be plain ascending
    columns (they also form the ordering key of the per-bucket summary).
    """
    keys = list(keys)
    d, b = _with_bucket(df, bucket)
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = d.withColumns({f"_local_{n}": F.last(e, ignorenulls=True).over(within)
                           for n, e in cols.items()})
    # A bucket's carry-out is its last non-NULL value in scan order: a max_by whose ordering key
    # is NULL for NULL values (max_by skips those), combined map-side like any aggregate.
    carry = d.groupBy(*keys, b).agg(*[
        F.max_by(e, F.when(e.isNotNull(), F.struct(*order))).alias(f"_out_{n}")
        for n, e in cols.items()])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = carry.select(*keys, b, *[
        F.last(f"_out_{n}", ignorenulls=True).over(before).alias(f"_in_{n}") for n in cols])
    out = _join_back(local, carry_in, keys + [b])
    out = out.withColumns({n: F.coalesce(f"_local_{n}", f"_in_{n}") for n in cols})
    out = out.drop(*[f"_local_{n}" for n in cols], *[f"_in_{n}" for n in cols])
    return out.drop(_BUCKET) if b == _BUCKET else out


def bucketed_next(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket,
                  cols: dict[str, Column]) -> DataFrame:
    """Add ``{name: expr}`` taken from the next row in order (``lead``), NULL after the last.

    The last row of a bucket takes the value of the first row of the next non-empty bucket.
    """
    keys = list(keys)
    d, b = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    ranked = d.withColumns({"_rank": F.row_number().over(w),
                            "_is_last": F.lead(F.lit(True)).over(w).isNull(),
                            **{f"_local_{n}": F.lead(e).over(w) for n, e in cols.items()}})
    heads = ranked.where(F.col("_rank") == 1).select(
        *keys, b, *[e.alias(f"_head_{n}") for n, e in cols.items()])
    after = Window.partitionBy(*keys).orderBy(b)
    next_heads = heads.select(*keys, b, *[
        F.lead(f"_head_{n}").over(after).alias(f"_next_{n}") for n in cols])
    out = _join_back(ranked, next_heads, keys + [b])
    out = out.withColumns({n: F.when(F.col("_is_last"), F.col(f"_next_{n}"))
                           .otherwise(F.col(f"_local_{n}")) for n in cols})
    out = out.drop("_rank", "_is_last", *[f"_local_{n}" for n in cols], *[f"_next_{n}" for n in cols])
    return out.drop(_BUCKET) if b == _BUCKET else out


def bucketed_prior_max(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column,
                       value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same key whose numeric ``order`` is
    strictly smaller (NULL when there is none).

    Inside a bucket this is a RANGE frame ending just before the row's own order value; earlier
    buckets contribute their maximum through the per-bucket summary.
    """
    keys = list(keys)
    d, b = _with_bucket(df.withColumn("_order", order), bucket)
    within = Window.partitionBy(*keys, b).orderBy("_order").rangeBetween(
        Window.unboundedPreceding, -1)
    local = d.withColumn("_local", F.max(value).over(within))
    totals = d.groupBy(*keys, b).agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, F.max("_bucket_max").over(before).alias("_carry"))
    out = _join_back(local, carry, keys + [b])
    out = out.withColumn(name, F.greatest("_local", "_carry")).drop("_order", "_local", "_carry")
    return out.drop(_BUCKET) if b == _BUCKET else out
