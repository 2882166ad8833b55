"""Chronology reconstruction on a two-page invented document, repeated as two documents."""

import datetime as dt
import re

from pyspark.sql import functions as F

from seatwise.operators import layout as L
from seatwise.plans import chronology
from tests.conftest import rows

# (page, y, [(text, x, font, size)]) -- an invented page layout.
PAGE = [
    (1, 40, [("Intro", 72, "Regular", 12.0)]),
    (1, 60, [("*", 280, "Regular", 12.0), ("1901", 290, "Bold", 12.0), ("*", 330, "Regular", 12.0)]),
    (1, 99, [("1", 210, "Regular", 7.92)]),
    (1, 100, [("March", 72, "Regular", 12.0), ("4", 110, "Regular", 12.0), ("May", 414, "Regular", 12.0),
              ("2,", 440, "Regular", 12.0), ("1907", 460, "Regular", 12.0)]),
    (1, 101, [("Roe,", 150, "Regular", 12.0), ("Ann", 180, "Regular", 12.0), ("(XY/Z-QA)", 230, "Regular", 12.0)]),
    (1, 114, [("(acting", 150, "Regular", 12.0), ("chair)", 420, "Regular", 12.0)]),
    (1, 128, [("Poe,", 150, "Regular", 12.0), ("Bo", 180, "Regular", 12.0), ("(X-QB)", 230, "Regular", 12.0),
              ("unknown", 414, "Regular", 12.0)]),
    (1, 700, [("1", 72, "Regular", 10.0), ("Seated", 80, "Regular", 10.0)]),
    (1, 712, [("late.", 72, "Regular", 10.0)]),
    (1, 760, [("1", 300, "Regular", 12.0)]),
    (2, 60, [("Key", 72, "Regular", 12.0)]),
]


def _words(spark, doc_ids=(7, 9)):
    data = []
    for doc in doc_ids:
        n = 0
        for page, y, words in PAGE:
            for text, x, font, size in words:
                data.append((doc, page, n, x, y, 7 * len(text), 10, True, text, font, size))
                n += 1
    return spark.createDataFrame(data, "doc_id long, page int, word_no long, x int, y int, width int, "
                                       "height int, space boolean, text string, font_name string, "
                                       "font_size double")


def test_chronology_case(spark):
    words = _words(spark)
    lined = L.cluster_lines(L.strip_furniture(L.section_headers(words), header_font="Bold"))
    records = L.line_records(lined)
    fixes = spark.createDataFrame([], "wrong_name string, right_name string")
    table = L.chronology(records, L.parse_member_cells(records, fixes), L.footnotes(lined))
    got = rows(table, "doc_id", "member", "party", "state", "start_date", "end_date", "note", "footnote")
    want = []
    for doc in (7, 9):
        want.append((doc, "Roe, Ann", "XY/Z", "QA", dt.date(1901, 3, 4), dt.date(1907, 5, 2),
                     "(acting chair)", "1 Seated late."))
        want.append((doc, "Poe, Bo", "X", "QB", dt.date(1901, 3, 4), None, None, None))
    assert got == sorted(want, key=repr)
    audit = rows(L.undated_entries(records), "doc_id", "end_text")
    assert audit == [(7, "unknown"), (9, "unknown")]


def test_lines_chain_and_round_half_even(spark):
    data = [(1, 1, i, 72 + i, y, 1, 1, True, "w", "Regular", 12.0)
            for i, y in enumerate([100, 103, 106, 120, 121])]
    df = spark.createDataFrame(data, "doc_id long, page int, word_no long, x int, y int, width int, "
                                     "height int, space boolean, text string, font_name string, "
                                     "font_size double").withColumn("start_year", __import__(
                                         "pyspark.sql.functions", fromlist=["lit"]).lit(1900))
    got = rows(L.cluster_lines(df), "word_no", "line_y")
    assert got == [(0, 103), (1, 103), (2, 103), (3, 120), (4, 120)]


def test_member_cell_markers(spark):
    recs = spark.createDataFrame(
        [(1, 1, 1, "Doe, Jo 21st (A-QA)"), (1, 1, 2, "Doe, Jo 1st (A-QA)"), (1, 1, 3, "Quellmont Arvid B. 3 (Q/X-ZZ)")],
        "doc_id long, page int, line_y int, member string")
    fixes = spark.createDataFrame([("Quellmont Arvid B.", "Quellmont, Arvid B.")], "wrong_name string, right_name string")
    got = rows(L.parse_member_cells(recs, fixes), "line_y", "name", "party", "state", "marker")
    assert got == [(1, "Doe, Jo 1st", "A", "QA", 2), (2, "Doe, Jo 1st", "A", "QA", None),
                   (3, "Quellmont, Arvid B.", "Q/X", "ZZ", 3)]


def test_learned_bands_find_the_printed_columns(spark):
    from seatwise.operators.learned import learn_column_bands

    words = _words(spark, doc_ids=(3,))
    lined = L.cluster_lines(L.strip_furniture(L.section_headers(words), header_font="Bold"))
    # The same when only entries with a start day are left, so that all columns are equally full.
    for part in (lined, lined.where("line_y < 110")):
        bands = learn_column_bands(part)
        assert rows(bands, "doc_id", "start_x", "member_x", "end_x") == [(3, 72, 150, 414)]
    learned = L.line_records(lined.join(bands, "doc_id"), F.col("member_x"), F.col("end_x"))
    assert rows(learned) == rows(L.line_records(lined))


def test_full_word_rows_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = L.cluster_lines(L.strip_furniture(L.section_headers(_words(spark))))._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        text = plan.explainString(mode)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [node for node in text.split("\n\n") if re.search(r"^\(\d+\) Exchange", node.strip())]
    assert len(exchanges) > 1
    assert len([node for node in exchanges if "font_size" in node]) == 1


def test_many_words_are_shuffled_into_more_tasks(spark, monkeypatch):
    words = _words(spark)
    few = rows(chronology._with_years(words))
    monkeypatch.setattr(chronology, "WORDS_PER_TASK", 1)
    many = chronology._with_years(words)
    exchange = rf"hashpartitioning\(doc_id#\d+L?, page#\d+, {words.count()}\), REPARTITION_BY_NUM"
    assert re.search(exchange, many._jdf.queryExecution().executedPlan().toString())
    assert rows(many) == few


def test_entries_and_footnotes_come_from_lines_made_where_the_words_lie(spark):
    words = L.cluster_lines(L.strip_furniture(L.section_headers(_words(spark)), header_font="Bold"))
    lines = L.printed_lines(words)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not re.search(r"Exchange hashpartitioning\([^)]*line_y", plan)
    # A footnote marker one size down belongs to the body; a line may hold both kinds of text.
    made_up = spark.createDataFrame(
        [(1, 1, 1, 72, "Jan. 3", 12.0, 50, 1900), (1, 1, 2, 150, "Doe, Jo", 12.0, 50, 1900),
         (1, 1, 3, 190, "1", 7.92, 50, 1900), (1, 1, 4, 200, "aside", 10.0, 50, 1900), (1, 1, 5, 72, "1 Note", 10.0, 70, 1900)],
        "doc_id long, page int, word_no long, x int, text string, font_size double, line_y int, start_year int")
    assert rows(L.printed_lines(made_up), "line_y", "has_body", "start_md", "member", "end_text", "small_text") == [
        (50, True, "Jan. 3", "Doe, Jo 1", None, "aside"), (70, False, None, None, None, "1 Note")]
