"""Lanes from the term cycle, printed entries matched with periods, and published reports, on small
made-up rows."""

import datetime as dt

from seatwise.operators import lanes as LN
from seatwise.operators import matching as M
from seatwise.session import ship_package
from seatwise.sources.reports import publish, read_published
from tests.conftest import rows


def y(year):
    return dt.date(year, 1, 1)


def test_cycle_lanes(spark):
    # (region, member, period, last term, end, lane, end of the last term)
    data = [("QA", "a", 1, 10, 1960, "1", 1960), ("QA", "b", 1, 11, 1962, "2", 1962),
            ("QA", "c", 1, 4, 1948, None, 1948),   # remainder 1: lane 1
            ("QA", "d", 1, 5, 1950, None, 1951),   # left early
            ("QA", "e", 1, 6, 1952, None, 1952),   # no lane has remainder 0
            ("QA", "f", 1, 7, 1954, None, 1954),   # went on in term 8
            ("QA", "f", 2, 8, 1955, None, 1956),
            ("QB", "g", 1, 4, 1948, None, 1948)]   # a region without lanes
    lanes = spark.createDataFrame([(g, e, p, y(1940), y(end), lane, "ok") for g, e, p, _, end, lane, _ in data],
                                  "group_key string, entity_id string, period_no long, start_date date, "
                                  "end_date date, lane string, status string")
    periods = spark.createDataFrame([(e, p, g, t, t, y(term_end)) for g, e, p, t, _, _, term_end in data],
                                    "entity_id string, period_no long, group_key string, first_term int, "
                                    "last_term int, term_end date")
    got = rows(LN.cycle_lanes(lanes, periods), "entity_id", "period_no", "lane", "lane_source")
    assert got == sorted([("a", 1, "1", "succession"), ("b", 1, "2", "succession"), ("c", 1, "1", "cycle"),
                          ("d", 1, None, None), ("e", 1, None, None), ("f", 1, None, None), ("f", 2, None, None),
                          ("g", 1, None, None)], key=repr)


def test_long_region_is_walked_in_one_pass(spark):
    n = 100_000
    seeded = spark.range(n).selectExpr(
        "'QA' group_key", "cast(id as string) entity_id", "1L period_no",
        f"date_sub(date'2024-01-01', cast(id div 4 + 1 as int)) start_date",
        "date_sub(date'2024-01-01', cast(id div 4 as int)) end_date",
        "case when id = 0 then '1' end lane")
    walked = LN.infer_lanes(seeded, "1900-01-01")
    assert walked.count() == n and walked.select("status").distinct().count() == 1


def _match(spark):
    entries = spark.createDataFrame(
        [(1, 1, 10, "Róe, Ann", "X", "QA", 1901, y(1901), None), (1, 1, 20, "Poe", "Y", "QA", 1902, y(1902), y(1908)),
         (1, 1, 30, "POE, Bo", "Z", "QA", 1902, None, None), (1, 1, 40, "Doe, Jo", "Z", None, 1902, None, None)],
        "doc_id long, page int, line_y int, member string, party string, state string, start_year int, "
        "start_date date, end_date date")
    periods = spark.createDataFrame(
        [("a", 1, "QA", "roe", None, y(1905), y(1901)), ("b", 1, "QA", "Poe", y(1902), None, None),
         ("c", 1, None, "Doe", y(1902), None, None)],
        "entity_id string, period_no long, group_key string, family_name string, start_date date, end_date date, "
        "term_start date")
    ship_package(spark)
    return M.match_entries(entries, periods)


def test_entries_meet_periods(spark):
    assert rows(_match(spark), "status", "group_key", "line_y", "entity_id") == [
        ("matched", "QA", 10, "a"), ("matched", "QA", 20, "b"), ("matched", "QA", 30, "b"),
        ("no_entry", None, None, "c"), ("no_period", None, 40, None)]


def test_dataset_takes_each_date_from_the_best_source(spark):
    lanes = spark.createDataFrame(
        [("a", 1, "QA", "1", y(1900), y(1905)), ("b", 1, "QA", None, y(1902), y(1909)), ("c", 1, None, None, y(1902), None)],
        "entity_id string, period_no long, group_key string, lane string, start_date date, end_date date")
    flags = spark.createDataFrame([("a", 1, True, False), ("b", 1, False, True), ("c", 1, False, True)],
                                  "entity_id string, period_no long, start_imputed boolean, end_imputed boolean")
    names = spark.createDataFrame([("a", "Ann", "roe")], "member_id string, given_name string, family_name string")
    got = rows(M.tenure_dataset(lanes, flags, names, _match(spark)), "entity_id", "family_name", "party",
               "start_date", "start_source", "end_date", "end_source")
    assert got == [("a", "roe", "X", y(1901), "chronology", y(1905), "profile"),
                   ("b", None, None, y(1902), "profile", y(1909), "imputed"),
                   ("c", None, None, y(1902), "profile", None, None)]


def test_published_reports_are_replaced_and_read_back_whole(spark, tmp_path):
    odd = [('a "quoted", text', 1), ("two\nlines", 2), ("carriage\rreturn\r\n", 3), ("back\\slash\\", 4),
           (None, None), ("", 5), ("#x", 6), ('"', 7)]
    report = spark.createDataFrame(odd + odd, "text string, n int")
    for df, n in ((report, 16), (report.limit(3), 3), (report.limit(0), 0)):
        got = rows(publish(spark, {"made_up": df}, str(tmp_path)))
        assert got == [("made_up", "csv", n, 2), ("made_up", "table", n, 2)]
    assert read_published(spark, str(tmp_path), "made_up", "csv").columns == ["text", "n"]
