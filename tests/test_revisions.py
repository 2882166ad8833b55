"""What revisions and corrections change, on small made-up rows."""

import datetime as dt
import json

from seatwise.operators import revisions as RV
from seatwise.operators.profiles import parse_deliveries, typed_profiles
from tests.conftest import rows

D = dt.date.fromisoformat


def _body(updated, seats):
    """A made-up profile with seats given as (term, region, end date)."""
    return json.dumps({"memberId": "M", "updatedAt": updated, "positions": [
        {"role": {"title": "Councillor"}, "endDate": end,
         "affiliation": {"term": {"termNumber": term}, "represents": {"regionCode": region}}}
        for term, region, end in seats]})


def test_position_changes(spark):
    t = dt.datetime(2024, 3, 4)
    deliveries = [
        ("late", dt.datetime(2024, 6, 1), _body("2024-01-01T00:00:00", [(1, "QA", None), (None, "QA", None)])),
        ("new", t, _body("2024-02-01T00:00:00", [(1, "QB", "1900-01-02"), (1, "QA", None), (None, "QA", None)])),
        ("last", t, _body("2024-03-01T00:00:00", [(1, "QB", "1900-01-02")])),
        ("bad", t, None)]
    docs = spark.createDataFrame(deliveries * 2, "file_path string, loaded_at timestamp, body string")
    got = RV.position_changes(typed_profiles(parse_deliveries(docs), keep_positions=True))
    assert rows(got, "file_path", "term_no", "term_rank", "change", "field", "old_value", "new_value") == sorted([
        ("new", 1, 1, "changed", "group_key", "QA", "QB"),
        ("new", 1, 1, "changed", "end_date", None, "1900-01-02"),
        ("new", 1, 2, "added", None, None, None),
        ("last", 1, 2, "removed", None, None, None),
        ("last", None, 1, "removed", None, None, None)], key=repr)


def test_changed_points(spark):
    schema = "group_key string, event_no long, date date, concurrent long"
    a, b, c = D("1950-01-01"), D("1951-01-01"), D("1952-01-01")
    before = spark.createDataFrame([("QA", 1, a, 3), ("QA", 2, a, 4), ("QA", 3, b, 3), ("QB", 1, b, 3)], schema)
    after = spark.createDataFrame([("QA", 1, a, 3), ("QA", 3, b, 3), ("QC", 1, c, 5)], schema)
    assert rows(RV.changed_points(before, after)) == [
        ("QA", a, 4, 3, "changed"), ("QB", b, 3, None, "resolved"), ("QC", c, None, 5, "introduced")]
    assert RV.changed_points(before, before).isEmpty()


def test_corrections(spark):
    day, other = D("1950-01-01"), D("1951-01-01")
    positions = spark.createDataFrame(
        [("M", 1, 5, "QA", None, day, "died"), ("M", 2, 6, None, None, None, None)],
        "entity_id string, position_no int, term_no int, group_key string, start_date date, end_date date, "
        "departure_reason string")
    fixes = spark.createDataFrame(
        [(1, "M", 5, None, other, None), (2, "M", 5, day, None, None), (3, "M", 5, None, day, "died"),
         (4, "M", 7, day, None, None), (5, "M", 6, day, None, None)],
        "fix_id long, member_id string, term_no int, start_date date, end_date date, departure_reason string")
    fixed = rows(RV.apply_position_fixes(positions, fixes), "term_no", "start_date", "end_date", "departure_reason")
    assert fixed == [(5, day, day, "died"), (6, day, None, None)]
    points = spark.createDataFrame([("QA",), ("QA",)], "group_key string")
    got = rows(RV.correction_effects(positions, fixes, points, points.limit(0)))
    assert got == [(1, "M", 5, "open", "QA", 2, 0), (2, "M", 5, "open", "QA", 2, 0), (3, "M", 5, "fixed", "QA", 2, 0),
                   (4, "M", 7, "no_position", None, None, None), (5, "M", 6, "open", None, None, None)]
