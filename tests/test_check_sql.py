"""Jobs with an exact answer compared with check SQL run by DuckDB.

Every job here has a result that plain SQL states exactly: parsing,
quarantine, recoding, statistics, correlations, levels, indexes, keyed
splits and exact curves.  DuckDB runs the SQL over the same Parquet tables,
registered as views under their names; results are compared without regard
to row order, with a small float tolerance.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tessera.plans import applicants
from tests.conftest import assert_same_rows


def test_gpa_logistic_matches_newton_in_sql(spark, tables_small):
    df = applicants.applicant_gpa_logistic(spark, tables_small)
    cols, expected = duckdb_rows(tables_small, applicants.GPA_LOGISTIC_SQL)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, rel=1e-6)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
