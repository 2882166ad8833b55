"""Jobs follow their input, and unusual input gets the defined result. All rows are made up."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from seatwise.functions.text import fold_for_search
from seatwise.operators.intervals import vacancy_report
from seatwise.operators.profiles import parse_deliveries
from seatwise.operators.roster import parse_roster_rows
from seatwise.plans import tenure
from seatwise.session import input_state
from seatwise.sources.html_tables import table_rows


def test_a_second_delivery_in_the_same_session_is_seen(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("profile_docs", "term_fixes"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    before = tenure.profile_upsert(spark, str(folder)).count()
    docs = spark.read.parquet(f"{small_dir}/profile_docs.parquet")
    body = json.dumps({"memberId": "made-up", "updatedAt": "2024-05-01T00:00:00"})
    new = docs.limit(1).withColumns({"file_path": F.lit("landing/2024-05-01/made-up.json"), "body": F.lit(body)})
    docs.union(new).write.parquet(str(tmp_path / "second"))
    shutil.move(folder / "profile_docs.parquet", tmp_path / "first.parquet")
    shutil.move(tmp_path / "second", folder / "profile_docs.parquet")
    assert tenure.profile_upsert(spark, str(folder)).count() == before + 1


@pytest.mark.parametrize("body, reason", [
    ('{"memberId": "a"}', None), ('{"memberId": "a", "positions": 5}', None), (' {"memberId": "a"} ', None),
    ('{"memberId": "a"} junk', "malformed"), ('{"memberId": "a"}{"memberId": "b"}', "malformed"),
    ('{"memberId": "a"},{"memberId": "b"}', "malformed"), ("{'memberId': 'a'}", "malformed"),
    ('{"memberId": "a", "x": NaN}', "malformed"), ('{"memberId": "a"}]', "malformed"),
    ('{"memberId": "a"},0] junk', "malformed"), ('{"memberId": "a"}} junk', "malformed"),
    ('{"memberId": "a"}, "y": 2', "malformed"), ("", "empty"), (None, "null")])
def test_only_one_whole_json_object_is_valid(spark, body, reason):
    docs = spark.createDataFrame([("f", None, body)], "file_path string, loaded_at timestamp_ntz, body string")
    assert parse_deliveries(docs).first().reason == reason


def test_a_new_file_in_a_deep_partition_is_seen(spark, tmp_path):
    table = tmp_path / "profile_docs.parquet"
    body = spark.range(1).select(F.lit("x").alias("body"))
    body.write.parquet(str(table / "year=2024" / "month=3" / "day=4"))
    before = input_state(spark, str(tmp_path))
    assert input_state(spark, str(tmp_path)) == before
    body.write.mode("append").parquet(str(table / "year=2024" / "month=3" / "day=4"))
    assert input_state(spark, str(tmp_path)) != before


def test_pages_with_many_open_brackets_take_linear_time():
    assert table_rows("<table><tr><td>A" + "<a" * 200000 + ">")[0][2] == ["A"]


def test_cell_text_after_a_less_than_sign_stays():
    assert table_rows("<table><tr><td>A<td>B < C")[0][2] == ["A", "B < C"]


@pytest.mark.parametrize("cell, name, last, first", [
    ("Foo(bar) Z, Q (X-QA)", "Foo(bar) Z, Q", "Foo(bar) Z", "Q"), ("A,B, C (X-QA)", "A,B, C", "A", "A,B, C")])
def test_roster_names_with_brackets_and_tight_commas(spark, cell, name, last, first):
    rows = spark.createDataFrame([(1, [cell])], "list_pos int, cells array<string>")
    row = parse_roster_rows(rows).first()
    assert (row.name, row.name_last, row.name_first, row.party, row.state) == (name, last, first, "X", "QA")


def test_all_combining_marks_are_ignored_in_searches():
    assert fold_for_search("A⃝  bः ") == "a b "


def test_vacancies_without_a_known_horizon(spark):
    periods = spark.sql("select 'm' member_id, 'm' entity_id, 1 period_no, 'QA' group_key, date'1950-01-01' start_date, "
                        "date'1960-01-01' end_date")
    assert vacancy_report(periods, F.lit(None).cast("date")).count() == 1
