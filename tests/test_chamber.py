"""Party balance, mandates, the issue log and shifted page layouts, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from seatwise.operators import chamber, intervals, issues, layout as L
from seatwise.plans.chronology import records_by_learned_columns
from tests.conftest import rows
from tests.test_layout import _words


def d(year, month=1, day=1):
    return dt.date(year, month, day)


def test_party_balance(spark):
    tenures = spark.createDataFrame(
        [("X", d(1900), d(1920)), ("X", d(1920), d(1930)),   # followed by one of the same party
         ("Y", d(1905), d(1914)),                            # leaves on the first day
         (None, d(1920), d(1925)), ("X", d(1950), d(1940)), ("X", None, d(1940)), ("Z", d(1890), d(1900))],
        "party string, start_date date, end_date date")
    assert rows(chamber.party_balance(tenures), "date", "party", "members", "all_members") == sorted([
        (d(1914), "X", 1, 1), (d(1914), "Y", 0, 1), (d(1920), "X", 1, 2), (d(1920), None, 1, 2),
        (d(1925), None, 0, 1), (d(1930), "X", 0, 0)], key=repr)
    assert chamber.party_balance(tenures.limit(0)).count() == 0


def test_party_balance_equals_a_count_of_every_day(spark):
    tenures = spark.range(300).select(
        F.element_at(F.array(F.lit("X"), F.lit("Y"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("party"),
        F.expr("date_add(date'1913-06-01', cast(id * 37 % 500 as int))").alias("start_date"),
        F.expr("date_add(date'1913-07-01', cast(id * 91 % 700 as int))").alias("end_date"))
    held = [r for r in tenures.collect() if r.start_date < r.end_date]
    got = chamber.party_balance(tenures).collect()
    first = d(1914)
    assert {(row.date, row.party) for row in got} == {
        (max(day, first), r.party) for r in held if r.end_date >= first for day in (r.start_date, r.end_date)}
    for row in got:
        covering = [r.party for r in held if r.start_date <= row.date < r.end_date]
        assert (row.members, row.all_members) == (covering.count(row.party), len(covering))


def test_seat_mandates(spark):
    # Lane 1 ends its cycles with terms divisible by 3. (member, period, first term, last term, lane)
    data = [("a", 1, 1, 5, "1"), ("b", 1, 6, 6, "1"), ("b", 2, 6, 9, "1"), ("c", 1, 11, 12, "1"),
            ("e", 1, 1, 3, None), ("f", 1, None, 3, "1"), ("g", 1, 1, 3, "2")]
    lanes = spark.createDataFrame(
        [("QA", e, p, d(1900 + 2 * (first or 0), p), d(1902 + 2 * last), lane) for e, p, first, last, lane in data],
        "group_key string, entity_id string, period_no long, start_date date, end_date date, lane string")
    periods = spark.createDataFrame([row[:4] for row in data],
                                    "entity_id string, period_no long, first_term int, last_term int")
    calendar = spark.createDataFrame([(t, d(1900 + 2 * t, 3)) for t in range(1, 13)] + [(4, d(1908, 4))],
                                     "term_no int, term_start date")
    got = rows(chamber.seat_mandates(lanes, periods, spark.createDataFrame([("1", 0)], "lane string, remainder int"),
                                     calendar),
               "entity_id", "period_no", "mandate_no", "kind", "from_term", "to_term", "start_date", "end_date")
    assert got == [
        ("a", 1, 1, "regular", 1, 3, d(1902), d(1908, 3)), ("a", 1, 2, "regular", 4, 5, d(1908, 3), d(1912)),
        ("b", 1, 1, "unexpired", 6, 6, d(1912), d(1914)),
        ("b", 2, 1, "continued", 6, 6, d(1912, 2), d(1914, 3)), ("b", 2, 2, "regular", 7, 9, d(1914, 3), d(1920)),
        ("c", 1, 1, "unexpired", 11, 12, d(1922), d(1926))]


def test_overlapping_ends_name_who_should_have_left(spark):
    periods = spark.createDataFrame(
        [("a", 1, "QA", d(1900), d(1911), 5, False, False), ("b", 1, "QA", d(1900), d(1912), 6, False, False),
         ("c", 1, "QA", d(1910), d(1920), 9, False, False), ("d", 1, "QA", d(1911, 6), d(1921), 9, True, False)],
        "entity_id string, period_no long, group_key string, start_date date, end_date date, last_term int, "
        "start_imputed boolean, end_imputed boolean")
    sweep = spark.createDataFrame(
        [("QA", 3, d(1910), 1, "c", 1, 3), ("QA", 5, d(1911, 6), 1, "d", 1, 3), ("QA", 2, d(1900), 1, "b", 1, 2)],
        "group_key string, event_no long, date date, delta int, entity_id string, period_no long, concurrent long")
    assert rows(issues.overlapping_ends(sweep, periods)) == [("overlap", "a", 5, "c", d(1911), d(1910))]


def test_issue_log_tells_open_fixed_and_new(spark):
    def terms(*data):
        return issues.undated_terms(spark.createDataFrame(data, "term_no int, term_start date, term_end date"))

    before = terms((1, None, d(1901)), (1, None, d(1902)), (2, d(1903), None), (None, None, None))
    after = terms((1, None, d(1901)), (2, d(1903), d(1904)), (3, None, None), (3, None, None))
    assert rows(issues.issue_log(before, after), "term_no", "status") == [(1, "open"), (2, "fixed"), (3, "new")]


def test_columns_are_found_wherever_they_stand(spark):
    words = _words(spark).where("text <> 'unknown'")
    moved = words.withColumn("x", (F.col("x") + 30 * (F.col("doc_id") - 6) + 18 * (F.col("page") % 2)).cast("int"))
    want = rows(L.line_records(L.cluster_lines(L.strip_furniture(L.section_headers(words)))))
    assert want and rows(records_by_learned_columns(moved)) == want


def test_busy_regions_report_the_first_other_leaver_without_comparing_all_periods(spark):
    day = lambda n: dt.date(1900, 1, 1) + dt.timedelta(n)
    held = [(f"m{i:03d}", 1, "QA", day(7 * i % 50), day(60 + 11 * i % 900), 5, False, False) for i in range(120)]
    periods = spark.createDataFrame(held, "entity_id string, period_no long, group_key string, start_date date, "
                                          "end_date date, last_term int, start_imputed boolean, end_imputed boolean")
    found = issues.overlapping_ends(intervals.concurrency_sweep(periods), periods)
    want = set()
    for number, starter in enumerate(sorted(held, key=lambda p: (p[3], p[0]))):
        if number >= 2:
            end, member = min((p[4], p[0]) for p in held if p[0] != starter[0] and p[3] <= starter[3] < p[4])
            want.add((member, starter[0], end, starter[3]))
    assert {tuple(row) for row in found.select("entity_id", "other_id", "recorded_date", "other_date").collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString() and "strategy=merge" in plan
