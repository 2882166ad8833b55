"""Properties that must hold whatever the data: order and partitioning do not matter, every
position lands in exactly one period, known dates survive imputation, sweeps balance, and
documents never affect each other."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise.operators import intervals as I
from seatwise.operators import layout as L
from seatwise.operators import periods as P
from tests.conftest import rows
from tests.test_layout import _words

D0 = dt.date(1900, 1, 1)


def _random_positions(spark, seed, n_entities=25):
    rnd = random.Random(seed)
    data = []
    for e in range(n_entities):
        term = rnd.randint(1, 5)
        for k in range(rnd.randint(1, 6)):
            term += rnd.choice([0, 1, 1, 1, 2])
            ts = D0 + dt.timedelta(days=730 * term)
            start = rnd.choice([None, None, ts + dt.timedelta(days=rnd.randint(-30, 300))])
            end = rnd.choice([None, None, None, ts + dt.timedelta(days=rnd.randint(100, 700))])
            group = rnd.choice(["QA", "QA", "QB", None])
            data.append((f"e{e:02d}", k + 1, term, group, start, end, None, ts, ts + dt.timedelta(days=730)))
    return spark.createDataFrame(data, "entity_id string, position_no int, term_no int, group_key string, "
                                       "start_date date, end_date date, departure_reason string, "
                                       "term_start date, term_end date")


def _periods_of(positions, spark):
    fixes = spark.createDataFrame([], "term_no int, term_start date, term_end date")
    periods = P.service_periods(positions, P.term_calendar(positions, fixes))
    names = positions.select(F.col("entity_id").alias("member_id"), F.upper("entity_id").alias("family_name")).distinct()
    return periods, P.impute_periods(periods, names)


def test_order_and_partitioning_do_not_matter(spark):
    positions = _random_positions(spark, 1)
    _, a = _periods_of(positions, spark)
    shuffled = positions.orderBy(F.rand(3)).repartition(7)
    _, b = _periods_of(shuffled, spark)
    assert rows(a) == rows(b)
    assert rows(I.concurrency_sweep(a)) == rows(I.concurrency_sweep(b))


def test_each_position_in_one_period_and_known_dates_survive(spark):
    positions = _random_positions(spark, 2)
    marked = P.mark_periods(positions)
    assert marked.count() == positions.count()
    assert marked.where(F.col("period_no") < 1).count() == 0
    periods, imputed = _periods_of(positions, spark)
    per_entity = {r.entity_id: r.n for r in marked.groupBy("entity_id").agg(F.max("period_no").alias("n")).collect()}
    assert sum(per_entity.values()) == periods.count()
    before = {(r.entity_id, r.period_no): r for r in periods.collect()}
    for r in imputed.collect():
        b = before[(r.entity_id, r.period_no)]
        if not r.start_imputed:
            assert r.start_date == b.start_date
        if not r.end_imputed:
            assert r.end_date == b.end_date


def test_sweep_balances(spark):
    _, imputed = _periods_of(_random_positions(spark, 4), spark)
    sweep = I.concurrency_sweep(imputed)
    last = {r.group_key: r.concurrent for r in sweep.groupBy("group_key").agg(
        F.max_by("concurrent", "event_no").alias("concurrent")).collect()}
    counts = {}
    for r in imputed.where("group_key is not null").collect():
        counts[r.group_key] = counts.get(r.group_key, 0) + (r.start_date is not None) - (r.end_date is not None)
    assert last == {g: c for g, c in counts.items() if g in last}


def test_documents_never_affect_each_other(spark):
    fixes = spark.createDataFrame([], "wrong_name string, right_name string")

    def table(words):
        lined = L.cluster_lines(L.strip_furniture(L.section_headers(words), header_font="Bold"))
        records = L.line_records(lined)
        return rows(L.chronology(records, L.parse_member_cells(records, fixes), L.footnotes(lined)))

    both = table(_words(spark, doc_ids=(7, 9)))
    alone = table(_words(spark, doc_ids=(7,)))
    assert [r for r in both if r[0] == 7] == alone
