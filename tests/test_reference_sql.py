"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import glob
import os

import pytest

from helpers import assert_same, duck, spark_rows
from pubsheets import queries
from pubsheets.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "pubsheets", "operators", "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        expected = con.execute(f.read()).fetchall()
    cols = [c[0] for c in con.description]
    got = spark_rows((getattr(jobs, name, None) or getattr(queries, name))(spark, folder), cols)
    assert_same(got, expected)
