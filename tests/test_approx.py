"""Approximate jobs stay within their stated error bounds of exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from seatwise.plans import tenure


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no input folder {request.param}")
    return path


def test_distinct_members_within_five_percent(spark, folder):
    jobs = tenure.ProfileJobs(spark, folder)
    exact = {r.group_key: r.n for r in jobs.imputed.where("group_key is not null")
             .groupBy("group_key").agg(F.countDistinct("entity_id").alias("n")).collect()}
    est = {r.group_key: r.members_est for r in tenure.approx_distinct_members(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_length_quantiles_within_bounds(spark, folder):
    jobs = tenure.ProfileJobs(spark, folder)
    lengths = {}
    for r in jobs.imputed.where("group_key is not null and start_date is not null and end_date is not null") \
            .selectExpr("group_key", "datediff(end_date, start_date) AS d").collect():
        lengths.setdefault(r.group_key, []).append(r.d)
    got = {r.group_key: r for r in tenure.approx_period_length_quantiles(spark, folder).collect()}
    assert set(got) == set(lengths)
    for g, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[g].periods == n
        for q, est in ((0.5, got[g].p50), (0.9, got[g].p90)):
            exact = values[max(0, math.ceil(q * n) - 1)]
            rank_ok = any(abs(i + 1 - math.ceil(q * n)) <= 0.01 * n + 1e-9 for i, v in enumerate(values) if v == est)
            assert abs(est - exact) <= 0.05 * abs(exact) or rank_ok, (g, q, est, exact)


def test_heavy_hitters_bounds(spark, folder):
    current = tenure.ProfileJobs(spark, folder).current.collect()
    n = len(current)
    counts = {}
    for r in current:
        counts[r.family_name] = counts.get(r.family_name, 0) + 1
    got = {r.family_name: r.members_est for r in tenure.approx_surname_heavy_hitters(spark, folder).collect()}
    for name, c in counts.items():
        if c >= 0.005 * n:
            assert name in got
        if c < 0.004 * n:
            assert name not in got
    assert all(abs(got[name] - counts[name]) <= 0.001 * n for name in got)
