"""Delivery validation, current versions and seat positions on invented profiles."""

import re
import datetime as dt
import json

from seatwise.operators import profiles as PR
from tests.conftest import rows


def _doc(mid, updated="2020-01-01T00:00:00", positions=None, **extra):
    body = {"memberId": mid, "givenName": "Ann", "familyName": "Roe", "updatedAt": updated,
            "positions": positions if positions is not None else []}
    body.update(extra)
    return json.dumps(body)


def _pos(title, term, region="QA", start=None, end=None, reason=None):
    p = {"role": {"title": title}, "affiliation": {
        "term": {"termNumber": term, "startDate": "2001-01-03", "endDate": "2003-01-03"},
        "represents": {"regionCode": region} if region is not None else None}}
    if start is not None:
        p["startDate"] = start
    if end is not None:
        p["endDate"] = end
    if reason is not None:
        p["departureReason"] = reason
    return p


T0 = dt.datetime(2024, 3, 4, 1, 0, 0)


def _docs(spark, data):
    return spark.createDataFrame(data, "file_path string, loaded_at timestamp, body string")


def test_quarantine_reasons(spark):
    # Deliberately broken bodies, made up for the test.
    data = [("a", T0, None), ("b", T0, "   "), ("c", T0, '{"memberId": "X1", "positions": [{'),
            ("d", T0, '[{"memberId": "X2"}]'), ("e", T0, '{"memberId": 12}'),
            ("f", T0, '{"memberId": ""}'), ("g", T0, _doc("X3")), ("g", T0, _doc("X3"))]
    parsed = PR.parse_deliveries(_docs(spark, data))
    got = dict(rows(PR.quarantine(parsed), "file_path", "reason"))
    assert got == {"a": "null", "b": "empty", "c": "malformed", "d": "malformed",
                   "e": "malformed", "f": "malformed"}
    valid = PR.typed_profiles(parsed)
    assert rows(valid, "file_path", "member_id") == [("g", "X3")]


def test_escapes_and_counts(spark):
    body = ('{"memberId": "X9", "givenName": " Pe\\u00f1a ", "familyName": "DE PE\\u00d1A", '
            '"positions": [{"role": {"title": "Councillor"}}, {"role": {"title": "councillor"}}, '
            '{"role": {"title": "Delegate"}}]}')
    valid = PR.typed_profiles(PR.parse_deliveries(_docs(spark, [("p", T0, body)])))
    r = valid.collect()[0]
    assert (r.given_name, r.family_name) == (" Peña ", "DE PEÑA")
    assert (r.n_positions, r.n_seat_positions, r.updated_at) == (3, 1, None)


def test_current_version_ignores_arrival_order(spark):
    late = T0 + dt.timedelta(days=30)
    data = [("v1", T0, _doc("M", "2021-01-01T00:00:00", familyName="Old")),
            ("v2", T0 + dt.timedelta(hours=1), _doc("M", "2023-01-01T00:00:00", familyName="New")),
            ("v0", late, _doc("M", "2019-01-01T00:00:00", familyName="Late")),
            ("n1", T0, _doc("N", None, familyName="NoDate")),
            ("n2", late, _doc("N", "bad", familyName="AlsoNoDate"))]
    valid = PR.typed_profiles(PR.parse_deliveries(_docs(spark, data)))
    cur = PR.current_versions(valid)
    assert rows(cur, "member_id", "family_name") == [("M", "New"), ("N", "AlsoNoDate")]
    # Merging in two batches, in either order and twice, gives the same result.
    first, second = valid.where("file_path in ('v0', 'n2')"), valid.where("file_path not in ('v0', 'n2')")
    merged = PR.current_versions(PR.current_versions(second).unionByName(first).unionByName(first))
    assert rows(merged) == rows(cur)


def test_seat_positions(spark):
    positions = [_pos("Councillor", 1, start="2001-02-30"), _pos("Delegate", 2),
                 _pos("Councillor", 3, region=None, start="2005-01-03T00:00:00", end="2006-05-01",
                      reason="Resigned"),
                 _pos("Councillor", 4, start="01/03/2007")]
    data = [("f", T0, _doc("E", positions=positions))]
    valid = PR.typed_profiles(PR.parse_deliveries(_docs(spark, data)), keep_positions=True)
    got = rows(PR.seat_positions(PR.current_versions(valid)), "position_no", "term_no", "group_key",
               "start_date", "end_date", "departure_reason")
    assert got == [(1, 1, "QA", None, None, None),
                   (3, 3, None, None, dt.date(2006, 5, 1), "Resigned"),
                   (4, 4, "QA", None, None, None)]


def test_each_body_is_parsed_strictly_once(spark):
    valid = PR.typed_profiles(PR.parse_bodies(_docs(spark, [("p", T0, '{"memberId": "A"}')])), keep_positions=True)
    plan = valid._jdf.queryExecution().optimizedPlan().toString().lower()
    assert len(re.findall("parsejson", plan.replace("_", ""))) == 1
