"""The physical plans keep the properties the design relies on at scale."""

import os
import re

import pytest

from careops import jobs
from careops.operators import billing, quality
from careops.operators.billing import allocate_line_items, match_bills
from careops.operators.clinical import conform_procedures
from careops.operators.keys import first_per_key, positions_in_group


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_never_gather_a_group_in_one_partition(spark):
    df = spark.range(0, 5000).selectExpr("id % 3 AS g", "id % 17 AS d", "'09:00' AS t", "id AS o")
    plan = _plan(positions_in_group(df, ["g"], ["d", "t"], ["o"]))
    assert "SinglePartition" not in plan


def test_first_row_per_key_combines_map_side(spark):
    df = spark.range(0, 5000).selectExpr("id AS src_ord", "id % 7 AS k", "cast(id AS string) AS v")
    plan = _plan(first_per_key(df, "k", "src_ord", ["v"]))
    assert "SinglePartition" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


@pytest.mark.parametrize(
    "name",
    ["monthly_facility_revenue", "facility_care_mix", "department_load", "top_billing_specialties",
     "raw_doctor_billing", "raw_procedure_date_billing", "patient_summary", "approx_distinct_patients_by_specialty"],
)
def test_reports_have_no_cartesian_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_charge_lines_are_written_out_after_the_last_shuffle(spark):
    bills = spark.range(100).selectExpr("id AS src_ord", "string(id) AS InvoiceID", "id AS AppointmentID", "id AS TotalCharge")
    done = spark.range(100).selectExpr("id AS ProcedureRecordID", "'Review' AS ProcedureName", "id AS AppointmentID")
    lines = allocate_line_items(bills, done, bills.limit(9), bills.limit(5))
    assert lines.count() == 314
    after, exchange, _ = _plan(lines).partition("Exchange")
    assert exchange and "Facility fee" in after


def test_bills_and_visits_are_dealt_by_patient_once(spark, monkeypatch):
    visits = spark.range(200).selectExpr(
        "id AS AppointmentID", "id % 20 AS PatientID", "date_add(date'2025-01-01', int(id % 7)) AS AppointmentDate", "'09:00' AS AppointmentTime",
        "1L AS FacilityID", "if(id % 5 = 0, 'No Show', 'Completed') AS AppointmentStatus", "0 AS _part", "id AS _ord",
    )
    backfills = spark.sql("SELECT 900L AS AppointmentID, 30L AS PatientID, date'2025-02-01' AS AppointmentDate, 2L AS FacilityID")
    bills = spark.range(300).selectExpr("id AS src_ord", "concat(' B', id) AS invoice_id", "id % 32 AS patient_id", "'Review' AS items", "id AS amount")
    coverage = spark.range(31).selectExpr("id AS PatientID", "id % 3 AS InsuranceID", "true AS IsPrimary")
    matched = match_bills(bills, visits, backfills, coverage)
    assert set(re.findall(r"hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", _plan(matched)))) == {"PatientID"}
    monkeypatch.setattr(billing, "CROWDED", 19)  # some patients are now matched by the positions of their visits
    in_parts = match_bills(bills, visits, backfills, coverage)
    assert "Union" in _plan(in_parts) and sorted(map(str, matched.collect())) == sorted(map(str, in_parts.collect()))
    chosen = {r["PatientID"]: r["AppointmentID"] for r in matched.collect()}
    assert len(chosen) == 32 and chosen[30] == 900 and chosen[31] is None and chosen[0] is None and chosen[7] % 20 == 7


def test_names_of_procedures_are_shuffled_only_to_number_them(spark):
    feed = spark.range(100).selectExpr("id AS src_ord", "id AS procedure_id", "'Review' AS procedure_name", "nullif(id, 7) AS appointment_id")
    kept = conform_procedures(feed, spark.range(90).selectExpr("id AS AppointmentID"))
    assert kept.count() == 89
    assert not re.search(r"hashpartitioning\(appointment_id", _plan(kept))


def test_longer_feeds_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_IN_TASK", 100)
    patients = spark.range(1000).selectExpr("id AS src_ord", "id % 990 AS patient_id")
    doctors = spark.range(20).selectExpr("id AS src_ord", "nullif(id % 10, 3) AS doctor_id")
    visits = spark.range(1000).selectExpr("id AS src_ord", "id AS appointment_id")
    procedures = spark.range(1000).selectExpr("id AS src_ord", "nullif(id + 30, 35) AS appointment_id")
    dropped = quality.dropped_feed_rows(patients, doctors, visits, procedures)
    found = {(r["feed"], r["src_ord"]) for r in dropped.collect()}
    assert found == {
        *(("patient_feed", i) for i in range(990, 1000)), *(("doctor_feed", i) for i in range(10, 20) if i != 13),
        ("procedure_feed", 5), *(("procedure_feed", i) for i in range(994, 1000)),
    }
    assert dropped.count() == len(found)
    shuffles = re.findall(r"hashpartitioning\((\w+)#\d+L?, (\d+)\)", _plan(dropped))
    assert set(shuffles) == {("patient_id", "11"), ("appointment_id", "11")}  # the doctors fit into one task
