"""Every query with reference SQL agrees with DuckDB on the sf0.01 tables."""

import os

import pytest

from careops import jobs
from careops.oracle import ORACLE_SQL
from tests.oracle_compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def con(data_root):
    return duck(os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, con, data_root, name):
    cols, expected = rows_of_duck(con, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    assert list(df.columns) == cols
    assert diff(rows_of_spark(df), expected) == ""
