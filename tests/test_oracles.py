"""Every job that has an SQL statement of its result gives the same rows as DuckDB running it."""

from __future__ import annotations

from pathlib import Path

import pytest

import cellarlens
from cellarlens.jobs import JOBS

from .conftest import assert_same_rows, duckdb_result

SQL_DIR = Path(cellarlens.__file__).parent / "plans" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_statement(spark, sf0001, name):
    expected = duckdb_result(sf0001, (SQL_DIR / f"{name}.sql").read_text())
    actual = JOBS[name](spark, sf0001).toPandas()
    assert_same_rows(actual, expected)
