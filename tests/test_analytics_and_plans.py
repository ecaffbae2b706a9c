import os

import pytest
from pyspark.sql import functions as F

from careops import jobs
from careops.plans.analytics import approx_distinct_patients_by_specialty, invoice_charge_quantiles
from careops.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return warehouse_for(spark, os.path.join(data_root, "sf0.01")).tables


def test_approx_distinct_within_five_percent(wh):
    exact = {
        r["Specialization"]: r["n"]
        for r in wh["Appointments"].join(wh["Doctors"], "DoctorID").groupBy("Specialization")
        .agg(F.countDistinct("PatientID").alias("n")).collect()
    }
    got = {r["specialty"]: r["approx_patients"] for r in approx_distinct_patients_by_specialty(wh).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_are_actual_charges_near_target_rank(wh):
    inv = wh["Invoices"].join(wh["InsurancePlans"], "InsuranceID").select("PayerName", "TotalCharge").collect()
    by_payer = {}
    for r in inv:
        by_payer.setdefault(r["PayerName"], []).append(r["TotalCharge"])
    for row in invoice_charge_quantiles(wh).collect():
        charges = sorted(by_payer[row["payer"]])
        n = len(charges)
        assert row["invoices"] == n
        for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
            assert v in charges
            lo = sum(1 for c in charges if c < v)
            hi = sum(1 for c in charges if c <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("name", ["facility_care_mix", "patient_timeline", "monthly_facility_revenue", "dashboard_overview"])
def test_plans_have_no_python_udfs(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_care_mix_aggregates_before_joining(spark, data_root):
    df = jobs.facility_care_mix(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Each fact is aggregated by facility first; facilities meet three small tables.
    assert plan.count("Aggregate") >= 3
