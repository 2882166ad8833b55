"""HTML table rows and roster parsing on invented pages."""

from seatwise.operators.roster import parse_roster_rows
from seatwise.sources.html_tables import html_table_rows, table_rows
from tests.conftest import rows

PAGE = ('<table><tr><td><a href="#">Roe, Al B., Jr.</a> (X-QA)<br></td></tr></table>\n'
        '<table><tr><th>Member<tr><td>Others<tr><td>De Pe&ntilde;a, Bo (Y-QB)</table>')


def test_table_rows_imply_end_tags():
    assert table_rows(PAGE) == [(1, 1, ["Roe, Al B., Jr. (X-QA)"]), (2, 1, ["Others"]),
                                (2, 2, ["De Peña, Bo (Y-QB)"])]
    assert table_rows("<table><tr><td> a &amp;\n b <td>c<") == [(1, 1, ["a & b", "c"])]
    assert table_rows(None) == []


def test_roster_case(spark):
    pages = spark.createDataFrame([(1, 1, PAGE), (1, 1, PAGE), (2, 3, "<table><tr><td>Q, X (Q/X-QQ)<tr><td>Solo (A-Qx)")],
                                  "page_id long, list_pos int, html string")
    got = rows(parse_roster_rows(html_table_rows(pages), skip=("Others",)))
    assert got == sorted([("1", "Roe, Al B., Jr.", "Roe", "Al B., Jr.", "X", "QA"),
                          ("1", "De Peña, Bo", "De Peña", "Bo", "Y", "QB"),
                          ("3", "Q, X", "Q", "X", None, "QQ"),
                          ("3", "Solo", None, "Solo", "A", None)], key=repr)
