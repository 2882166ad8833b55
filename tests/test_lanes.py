"""Lane seeding, inference and lineages."""

import datetime as dt
import random

from seatwise.operators import lanes as LN
from tests.conftest import rows

D = dt.date.fromisoformat


def _seeded(spark, data):
    y = lambda n: D(f"{n}-01-01")
    return spark.createDataFrame(
        [(e, 1, g, y(s), y(t), e.upper(), lane) for g, e, s, t, lane in data],
        "entity_id string, period_no long, group_key string, start_date date, end_date date, "
        "family_name string, lane string")


def test_inference_statuses(spark):
    data = [("QA", "a1", 2015, 2025, "1"), ("QA", "a2", 2010, 2025, "2"),
            ("QA", "a3", 2005, 2015, None), ("QA", "a4", 2000, 2010, None),
            ("QB", "b1", 2015, 2025, "1"), ("QB", "b2", 2015, 2025, "2"),
            ("QB", "b3", 2009, 2015, None), ("QB", "b4", 2003, 2009, None),
            ("QC", "c1", 2015, 2025, "1"), ("QC", "c2", 2010, 2025, "2"), ("QC", "c3", 2012, 2018, None),
            ("QD", "d1", 2015, 2025, None), ("QE", "e1", 1900, 1910, None)]
    got = rows(LN.infer_lanes(_seeded(spark, data)), "entity_id", "lane", "status")
    want = [("a1", "1", "ok"), ("a2", "2", "ok"), ("a3", "1", "ok"), ("a4", "2", "ok"),
            ("b1", "1", "ambiguous"), ("b2", "2", "ambiguous"), ("b3", None, "ambiguous"),
            ("b4", None, "ambiguous"), ("c1", "1", "conflict"), ("c2", "2", "conflict"),
            ("c3", None, "conflict"), ("d1", None, "conflict")]
    assert got == sorted(want, key=repr)


def test_seeding_matches_exact_surname_and_smallest_lane(spark):
    seeded = _seeded(spark, [("QA", "roe", 2020, 2026, None), ("QA", "poe", 2000, 2010, None)])
    periods = seeded.drop("lane")
    roster = spark.createDataFrame([("2", "ROE", "QA"), ("1", "ROE", "QA"), ("3", "POE", "QA"),
                                    ("1", "Roe", "QA")], "lane string, name_last string, state string")
    got = rows(LN.seed_lanes(periods, roster, "2024-04-11"), "entity_id", "lane")
    assert got == [("poe", None), ("roe", "1")]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(30, 70)]  # one long chain
    parent = {n: n for a, b in edges for n in (a, b)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = sorted((n, find(n)) for n in parent)
    df = spark.createDataFrame(edges, "u string, v string")
    got = sorted((r.node, r.component) for r in LN.connected_components(spark, df).collect())
    assert got == want


def _walk_plain(rows):
    """The lane walk written out directly from its definition, for comparison."""
    rows = sorted(rows, key=lambda r: (-r[2].toordinal(), r[3] is None, r[0]))
    seeds = [r for r in rows if r[3] is not None][:2]
    slots = [[r[3], r[1]] for r in seeds]
    result, status = {}, "ok"
    for i, (entity, start, end, lane) in enumerate(rows):
        if lane is not None:
            for s in slots:
                if s[0] == lane:
                    s[1] = start
            result[entity] = lane
            continue
        fit = [s for s in slots if end <= s[1]]
        if len(fit) != 1:
            status = "conflict" if not fit else "ambiguous"
            for entity2, _, _, lane2 in rows[i:]:
                result[entity2] = lane2
            break
        result[entity] = fit[0][0]
        for s in slots:
            if s[0] == fit[0][0]:
                s[1] = start
    return result, status


def test_inference_matches_plain_walk(spark):
    rnd = random.Random(11)
    data, groups = [], {}
    for g in range(40):
        rows = []
        for k in range(rnd.randint(1, 9)):
            end = 2024 - rnd.randint(0, 80)
            start = end - rnd.randint(1, 12)
            lane = rnd.choice(["1", "2", None, None]) if end > 2010 else rnd.choice([None, None, None, "1"])
            rows.append((f"g{g}e{k}", dt.date(start, 1, 1), dt.date(end, 1, 1), lane))
        groups[f"G{g}"] = rows
        data += [(f"G{g}", e, s.year, t.year, lane) for e, s, t, lane in rows]
    got = {}
    for r in LN.infer_lanes(_seeded(spark, data)).collect():
        got.setdefault(r.group_key, ({}, set()))
        got[r.group_key][0][r.entity_id] = r.lane
        got[r.group_key][1].add(r.status)
    for g, rows in groups.items():
        want_lanes, want_status = _walk_plain(rows)
        assert got[g][0] == want_lanes, g
        assert got[g][1] == {want_status}, g


def test_long_region_matches_plain_walk_over_many_ranges(spark):
    rnd = random.Random(2)
    day, rows, frontier = dt.date(2025, 1, 1), [], {}
    for i, lane in enumerate(["1", "2"]):
        frontier[lane] = day - dt.timedelta(days=400 + 100 * i)
        rows.append((f"s{lane}", frontier[lane], day, lane))
    for i in range(900):
        lane = max(frontier, key=frontier.get)
        end = frontier[lane]
        frontier[lane] = end - dt.timedelta(days=rnd.randint(2, 60))
        if frontier[lane] in frontier.values() and list(frontier.values()).count(frontier[lane]) > 1:
            frontier[lane] -= dt.timedelta(days=1)
        rows.append((f"e{i:04d}", frontier[lane], end, None))
    data = [(e, 1, "QA", s, t, e, lane) for e, s, t, lane in rows]
    seeded = spark.createDataFrame(data, "entity_id string, period_no long, group_key string, start_date date, "
                                         "end_date date, family_name string, lane string")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    got = {r.entity_id: (r.lane, r.status) for r in LN.infer_lanes(seeded, "1800-01-01").collect()}
    spark.conf.unset(conf)
    lanes, status = _walk_plain(rows)
    assert got == {e: (lane, status) for e, lane in lanes.items()} and status == "ok"


def test_coverage_counts_periods_with_and_without_a_lane(spark):
    lanes = spark.createDataFrame([("a", "1"), ("b", None), ("c", "2"), ("d", ""), ("e", None)], "entity_id string, lane string")
    assert rows(LN.lane_coverage(lanes)) == [(False, 2), (True, 3)]
    assert LN.lane_coverage(lanes.limit(0)).count() == 0


def test_succession_conflicts_tell_which_dates_were_filled(spark):
    successions = spark.createDataFrame(
        [("QA", "1", "a", 1, "b", 1, -4), ("QA", "1", "b", 1, "c", 1, 0)],
        "group_key string, lane string, predecessor string, predecessor_period long, successor string, "
        "successor_period long, gap_days int")
    periods = spark.createDataFrame([("a", 1, False, True), ("b", 1, False, False), ("c", 1, True, True)],
                                    "entity_id string, period_no long, start_imputed boolean, end_imputed boolean")
    assert rows(LN.succession_conflicts(successions, periods)) == [("QA", "1", "a", 1, "b", -4, True, False)]
