"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from seatwise.plans import chronology, tenure
from seatwise.plans.chronology_sql import REFERENCE_SQL as CHRONOLOGY_SQL
from seatwise.plans.tenure_sql import REFERENCE_SQL as TENURE_SQL

JOBS = {**{n: getattr(tenure, n) for n in TENURE_SQL}, **{n: getattr(chronology, n) for n in CHRONOLOGY_SQL}}
SQL = {**TENURE_SQL, **CHRONOLOGY_SQL}
TABLES = ["profile_docs", "term_fixes", "page_words", "name_fixes", "roster_pages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no input folder {request.param}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    rel = con.execute(SQL[name])
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    df = JOBS[name](spark, path)
    assert df.columns == cols
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == want
