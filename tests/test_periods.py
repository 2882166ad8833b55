"""Service periods, cohorts and imputation on a small invented record."""

import datetime as dt

from seatwise.operators import periods as P
from tests.conftest import rows

D = dt.date.fromisoformat
TERMS = {1: ("2001-01-03", "2003-01-03"), 2: ("2003-01-03", "2005-01-03"), 3: ("2005-01-03", "2007-01-03")}


def _positions(spark, data):
    out = []
    for i, (entity, term, group, start, end) in enumerate(data):
        ts, te = TERMS[term]
        out.append((entity, i + 1, term, group, start and D(start), end and D(end), None, D(ts), D(te)))
    return spark.createDataFrame(out, "entity_id string, position_no int, term_no int, group_key string, "
                                      "start_date date, end_date date, departure_reason string, "
                                      "term_start date, term_end date")


CASE = [("a", 1, "QA", None, None), ("a", 2, "QA", "2003-02-01", None),
        ("b", 1, "QA", "2000-12-20", None), ("b", 3, "QA", None, None),
        ("c", 1, "QB", None, None), ("c", 2, "QC", None, "2005-01-10"),
        ("d", 2, "QB", "2003-06-01", "2005-02-01"), ("d", 3, "QB", None, "2006-05-01")]


def _imputed(spark, data=CASE):
    positions = _positions(spark, data)
    fixes = spark.createDataFrame([], "term_no int, term_start date, term_end date")
    calendar = P.term_calendar(positions, fixes)
    periods = P.service_periods(positions, calendar)
    names = spark.createDataFrame([(e, e.upper()) for e in "abcd"], "member_id string, family_name string")
    return periods, P.impute_periods(periods, names)


def test_periods_and_imputation(spark):
    _, imputed = _imputed(spark)
    got = rows(imputed, "entity_id", "period_no", "first_term", "last_term", "start_date", "end_date",
               "start_imputed", "end_imputed")
    want = [("a", 1, 1, 2, D("2000-12-20"), D("2005-01-10"), True, True),
            ("b", 1, 1, 1, D("2000-12-20"), D("2003-01-03"), False, True),
            ("b", 2, 3, 3, D("2005-01-03"), D("2007-01-03"), True, True),
            ("c", 1, 1, 1, D("2000-12-20"), D("2003-01-03"), True, True),
            ("c", 2, 2, 2, D("2003-01-03"), D("2005-01-10"), True, False),
            ("d", 1, 2, 2, D("2003-06-01"), D("2005-02-01"), False, False),
            ("d", 2, 3, 3, D("2005-01-03"), D("2006-05-01"), True, False)]
    assert got == sorted(want, key=repr)


def test_repeated_term_splits_and_cohort_bounds(spark):
    periods, _ = _imputed(spark, [("e", 1, "QA", None, None), ("e", 1, "QA", "2002-01-01", None)])
    assert rows(periods, "entity_id", "period_no", "first_term") == [("e", 1, 1), ("e", 2, 1)]
    periods, _ = _imputed(spark)
    got = rows(P.cohort_bounds(periods))
    assert got == sorted([(1, D("2000-12-20"), None), (2, D("2003-06-01"), D("2005-01-10")),
                          (3, None, D("2006-05-01"))], key=repr)


def test_term_fixes_replace_only_given_dates(spark):
    positions = _positions(spark, [("a", 1, "QA", None, None), ("b", 2, "QA", None, None)])
    fixes = spark.createDataFrame([(1, None, D("2003-01-04"))], "term_no int, term_start date, term_end date")
    got = rows(P.term_calendar(positions, fixes))
    assert got == sorted([(1, D("2001-01-03"), D("2003-01-04")), (2, D("2003-01-03"), D("2005-01-03"))],
                         key=repr)


def test_term_calendar_gaps(spark):
    from seatwise.operators.reports import term_calendar_gaps

    cal = spark.createDataFrame([(1, D("2001-01-03"), D("2003-01-03")), (2, D("2003-01-03"), D("2005-01-03")),
                                 (2, D("2003-01-04"), None), (3, D("2005-01-05"), D("2007-01-03")),
                                 (4, None, D("2009-01-03"))],
                                "term_no int, term_start date, term_end date")
    got = rows(term_calendar_gaps(cal))
    assert got == sorted([(2, D("2005-01-03"), D("2005-01-05"), 2), (3, D("2007-01-03"), None, None)], key=repr)


def test_positions_are_sorted_once_to_find_periods(spark):
    plan = P.mark_periods(_positions(spark, CASE))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
