"""Roster and lane jobs against direct Python computations over the same inputs."""

import datetime as dt
import os

import pytest

from seatwise.plans import roster

ON = dt.date(2024, 4, 11)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def jobs(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no input folder {request.param}")
    return path, roster.LaneJobs(spark, path)


def _active(periods):
    return [p for p in periods if p.start_date is not None and p.end_date is not None
            and p.start_date <= ON <= p.end_date]


def test_seeding_and_roster_diagnostics(spark, jobs):
    path, j = jobs
    periods = j.imputed.collect()
    rost = j.roster.collect()
    active = _active(periods)
    want_seed = {}
    for p in active:
        lanes = [r.lane for r in rost if r.state == p.group_key and r.name_last == p.family_name]
        if lanes:
            want_seed[(p.entity_id, p.period_no)] = min(lanes)
    got_seed = {(r.entity_id, r.period_no): r.lane for r in roster.seeded_lanes(spark, path).collect()}
    assert len(got_seed) == len(periods)
    assert {k: v for k, v in got_seed.items() if v is not None} == want_seed

    unmatched = sorted((r.lane, r.name, r.name_last, r.state) for r in rost
                       if not any(p.group_key == r.state and p.family_name == r.name_last for p in active))
    got = sorted(tuple(r) for r in roster.roster_unmatched(spark, path).collect())
    assert got == unmatched

    regions = {r.state for r in rost} | {p.group_key for p in active}
    want = sorted((g, sum(r.state == g for r in rost), sum(p.group_key == g for p in active),
                   sum(r.state == g and any(p.group_key == r.state and p.family_name == r.name_last
                                            for p in active) for r in rost)) for g in regions)
    got = sorted(tuple(r) for r in roster.roster_profile_reconcile(spark, path).collect())
    assert got == want


def test_successions_lineages_snapshot(spark, jobs):
    path, j = jobs
    lanes = [r for r in j.lanes.collect() if r.lane is not None]
    far = dt.date.max
    want = []
    for key in {(r.group_key, r.lane) for r in lanes}:
        chain = sorted((r for r in lanes if (r.group_key, r.lane) == key),
                       key=lambda r: (r.start_date or far, r.end_date or far, r.entity_id, r.period_no))
        for a, b in zip(chain, chain[1:]):
            gap = (b.start_date - a.end_date).days if a.end_date and b.start_date else None
            want.append((key[0], key[1], a.entity_id, a.period_no, b.entity_id, b.period_no, gap))
    got = sorted(tuple(r) for r in roster.seat_successions(spark, path).collect())
    assert got == sorted(want, key=repr)

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s in want:
        ra, rb = find(s[2]), find(s[4])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {m for s in want for m in (s[2], s[4])}
    sizes = {}
    for m in members:
        sizes[find(m)] = sizes.get(find(m), 0) + 1
    want_lineage = sorted((m, find(m), sizes[find(m)]) for m in members)
    assert sorted(tuple(r) for r in roster.seat_lineages(spark, path).collect()) == want_lineage

    snap = sorted((r.group_key, r.lane, r.entity_id, r.period_no) for r in lanes
                  if r.start_date and r.end_date and r.start_date <= ON <= r.end_date)
    got = sorted((r.group_key, r.lane, r.entity_id, r.period_no)
                 for r in roster.lane_snapshot(spark, path).collect())
    assert got == snap
