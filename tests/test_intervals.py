"""Sweeps, reports, coverage runs and overlapping pairs against small cases and brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise.operators import intervals as I
from tests.conftest import rows

D = dt.date.fromisoformat
SCHEMA = ("entity_id string, period_no long, group_key string, start_date date, end_date date, "
          "first_term int, last_term int, start_imputed boolean, end_imputed boolean, family_name string")


def _periods(spark, data):
    return spark.createDataFrame(
        [(e, 1, g, s and D(s), t and D(t), 1, 1, False, False, e.upper()) for e, g, s, t in data], SCHEMA)


def _case_b(spark):
    y = lambda n: f"{n}-01-01"
    return _periods(spark, [("p", "QA", y(2001), y(2010)), ("q", "QA", y(2002), y(2010)),
                            ("r", "QA", y(2003), y(2004)), ("s", "QA", y(2004), y(2005)),
                            ("t", "QB", y(2001), y(2003)), ("u", "QB", y(2001), y(2003)),
                            ("v", "QB", y(2003), y(2010)), ("w", "QB", y(2003), y(2010))])


def test_points_report_and_vacancies(spark):
    periods = _case_b(spark)
    points = I.over_capacity_points(I.concurrency_sweep(periods))
    assert rows(points, "group_key", "date", "concurrent") == [
        ("QA", D("2003-01-01"), 3), ("QA", D("2004-01-01"), 3)]
    report = I.overlap_report(points, periods)
    assert rows(report, "date", "entity_id") == sorted(
        [(D("2003-01-01"), e) for e in "pqr"] + [(D("2004-01-01"), e) for e in "pqrs"], key=repr)
    vac = I.vacancy_report(periods, F.lit(D("2010-01-01")))
    assert rows(vac) == [("QB", D("2002-12-31"), 0)]


def test_sweep_orders_ends_first_and_keeps_every_event(spark):
    periods = _periods(spark, [("a", "QA", "2000-01-01", "2000-01-01"), ("b", "QA", "2000-01-01", None),
                               ("c", None, "2000-01-01", "2001-01-01")])
    sweep = I.concurrency_sweep(periods)
    assert rows(sweep, "event_no", "delta", "entity_id", "concurrent") == [
        (1, -1, "a", -1), (2, 1, "a", 0), (3, 1, "b", 1)]


def _random_periods(spark, seed, n=60):
    rnd = random.Random(seed)
    base = D("2000-01-01")
    data = []
    for i in range(n):
        s = base + dt.timedelta(days=rnd.randint(0, 400))
        t = s + dt.timedelta(days=rnd.randint(-5, 120))
        data.append((f"m{i:02d}", rnd.choice(["QA", "QB"]), s.isoformat(), t.isoformat()))
    return data


def _brute_runs(days_ok):
    runs, start, prev = [], None, None
    for d in sorted(days_ok):
        if start is None or d != prev + dt.timedelta(days=1):
            if start is not None:
                runs.append((start, prev))
            start = d
        prev = d
    if start is not None:
        runs.append((start, prev))
    return runs


def test_spans_and_spells_match_day_by_day_counts(spark):
    for seed in (1, 2):
        data = _random_periods(spark, seed)
        periods = _periods(spark, data)
        want_spans, want_spells = [], []
        for g in ("QA", "QB"):
            ps = [(D(s), D(t)) for _, gg, s, t in data if gg == g]
            lo, hi = min(s for s, _ in ps), max(t for _, t in ps)
            days = [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)]
            incl = {d: sum(1 for s, t in ps if s <= d <= t) for d in days}
            excl = {d: sum(1 for s, t in ps if s <= d < t) for d in days}
            for a, b in _brute_runs([d for d in days if incl[d] > 2]):
                peak = max(incl[a + dt.timedelta(days=k)] for k in range((b - a).days + 1))
                want_spans.append((g, a, b, (b - a).days + 1, peak))
            for a, b in _brute_runs([d for d in days if excl[d] == 0 and d < hi]):
                want_spells.append((g, a, b, (b - a).days + 1))
        assert rows(I.over_capacity_spans(periods)) == sorted(want_spans, key=repr)
        assert rows(I.vacancy_spells(periods)) == sorted(want_spells, key=repr)


def test_co_service_pairs_match_all_pairs(spark):
    data = _random_periods(spark, 3, n=40)
    periods = _periods(spark, data)
    want = []
    for i, (a, ga, sa, ta) in enumerate(data):
        for b, gb, sb, tb in data[i + 1:]:
            if ga == gb and D(sa) <= D(tb) and D(sb) <= D(ta):
                shared = (min(D(ta), D(tb)) - max(D(sa), D(sb))).days + 1
                want.append((ga, a, 1, b, 1, shared))
    assert rows(I.co_service_pairs(periods)) == sorted(want, key=repr)


def test_report_keeps_uncovered_points_once(spark):
    periods = _periods(spark, [("p", "QA", "2001-01-01", "2002-01-01"), ("q", "QA", "2001-06-01", "2003-01-01")])
    points = spark.createDataFrame([("QA", 1, D("2001-07-01"), 3), ("QA", 2, D("2005-01-01"), 3),
                                    ("QZ", 1, D("2001-07-01"), 3)],
                                   "group_key string, event_no long, date date, concurrent long")
    got = rows(I.overlap_report(points, periods), "group_key", "date", "entity_id")
    assert got == sorted([("QA", D("2001-07-01"), "p"), ("QA", D("2001-07-01"), "q"),
                          ("QA", D("2005-01-01"), None), ("QZ", D("2001-07-01"), None)], key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_many_periods_are_not_sent_whole_to_every_task(spark):
    pairs = I.co_service_pairs(_case_b(spark))
    assert "SortMergeJoin" in _plan(pairs) and "Broadcast" not in _plan(pairs)
    reversed_period = _periods(spark, [("a", "QA", "2005-01-01", "2001-01-01"), ("b", "QA", "2000-01-01", "2009-01-01"),
                                       ("c", "QA", "2000-01-01", "2009-01-01")])
    assert rows(I.co_service_pairs(reversed_period), "entity_a", "entity_b") == [("a", "b"), ("a", "c"), ("b", "c")]


def test_report_does_not_send_exploded_points_or_periods_to_every_task(spark):
    periods = _case_b(spark)
    points = spark.createDataFrame([("QA", 1, D("2003-01-01"), 3)], "group_key string, event_no long, date date, concurrent long")
    report = _plan(I.overlap_report(points, periods))
    assert report.count("SortMergeJoin") >= 1 and "BroadcastHashJoin [_g" not in report
    assert not [line for line in report.splitlines() if "BroadcastHashJoin" in line and "_piece" in line]
