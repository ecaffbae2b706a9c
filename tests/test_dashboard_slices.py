"""Filtered and empty dashboard slices, and search wildcards, against DuckDB."""

import os

import pytest

from careops.oracle import WAREHOUSE_CTES
from careops.plans.patients import featured_patients, search_patients
from careops.plans.warehouse import warehouse_for
from tests.oracle_compare import duck


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return warehouse_for(spark, os.path.join(data_root, "sf0.01")).tables


@pytest.fixture(scope="module")
def con(data_root):
    return duck(os.path.join(data_root, "sf0.01"))


def _sql(con, select):
    return con.execute("WITH " + WAREHOUSE_CTES + select).fetchall()


def test_search_wildcards_and_blank(wh):
    everyone = wh["Patients"].count()
    assert search_patients(wh, "%", k=everyone + 1).count() == everyone
    assert search_patients(wh, "_", k=everyone + 1).count() == everyone
    assert search_patients(wh, "\\", k=10).count() == 0
    blank = [r["id"] for r in search_patients(wh, "   ").collect()]
    assert blank == [r["id"] for r in featured_patients(wh, 10).collect()]
