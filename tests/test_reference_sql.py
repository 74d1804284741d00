"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from tests.conftest import duckdb_rows, sorted_rows, spark_rows
from tillwatch.plans import jobs
from tillwatch.sql import reference_sql

NAMES = sorted(
    p.name[:-4]
    for p in resources.files("tillwatch.operators").iterdir()
    if p.name.endswith(".sql") and p.name != "typed_inputs.sql"
)


def test_every_sql_file_has_a_job():
    assert NAMES, "no reference SQL found"
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    cols, expected = duckdb_rows(reference_sql(name), sf01)
    assert df.columns == cols
    assert sorted_rows(spark_rows(df)) == sorted_rows(expected)
