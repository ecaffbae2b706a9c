"""A small hand-built extract with the awkward cases, checked end to end.

All names, ids and amounts below are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from careops import jobs
from careops.operators.quality import billing_reconciliation, constraint_audit
from careops.oracle import ORACLE_SQL
from careops.plans.warehouse import build_warehouse
from careops.sources.feeds import CATALOG_SCHEMAS, FEED_SCHEMAS, REQUEST_FIELDS, REQUEST_SCHEMA, read_feeds
from tests.oracle_compare import diff, duck, rows_of_duck, rows_of_spark
from tests.pyhash import H

AS_OF = dt.date(2026, 4, 9)


def _ids_with(prefix, pred, start, count):
    out, i = [], start
    while len(out) < count:
        if pred(H(f"{prefix}{i}", 100)):
            out.append(i)
        i += 1
    return out


@pytest.fixture(scope="module")
def edge_dir(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    cancelled = _ids_with("appt-status:", lambda h: h <= 7, 1000, 2)
    completed = _ids_with("appt-status:", lambda h: h > 14, 2000, 4)
    patients = [
        (0, 200, "\tAnn ", "Lee", " ann@example.org"),
        (1, 100, "Bob", "Ray ", "bob@example.org"),
        (2, 200, "ANN", "LEE", ""),
        (3, 150, None, "Nulls", None),
    ]
    # Patients without visits, so that the 24 future slots (patient at rank
    # 29*o mod n) do not land on the patients the cases below are about.
    patients += [(100 + i, 500 + i, f"Filler{i}", "Person", f"f{i}@example.org") for i in range(60)]
    doctors = [
        (0, 20, "Dr Aster\t", " Cardiology"),
        (1, 10, "Dr Birch", "Oncology"),
        (2, 20, "Dr Aster", "Geriatrics"),
        (3, 7, "Team Seven", "Emergency Medicine"),
    ]
    d = dt.date
    appts = [
        # Two viable visits of patient 100 at the same date and time: file order decides.
        (10, completed[1], d(2024, 5, 1), "2023-12-23T10:30:00.000Z", 100, 20),
        (11, completed[0], d(2024, 5, 1), "10:30:00", 100, 7),
        # Patient 300 (not in the patient feed) only has cancelled visits.
        (12, cancelled[0], d(2023, 1, 5), "09:00:00", 300, 10),
        (13, cancelled[1], d(2023, 2, 5), "09:00:00", 300, 99),
        # A visit exactly on the reporting date.
        (14, completed[2], AS_OF, "08:00:00", 200, 20),
        # Patient 400 appears only on a discarded repeat of a visit id.
        (15, completed[3], d(2022, 3, 3), "11:00:00", 150, 7),
        (16, completed[3], d(2022, 3, 4), "11:00:00", 400, 7),
        (5, 3000, d(2025, 1, 1), "12:00:00", 150, 7),
    ]
    procs = [
        (0, 11, ' "Quoted, name" ', completed[0]),
        (1, None, "Lumbar puncture", completed[2]),
        (2, None, "Lumbar puncture", completed[2]),
        (3, 5, "Orphan", 424242),
        # Visit id 3005 is the fifth schedule slot (largest feed id 3000 + 5).
        (4, 9, "Slot follow-up", 3005),
    ]
    bills = [
        (0, " INV-3 ", 300, " Skin lesion biopsy ", 1000),
        (1, "INV-1", 100, "X", 0),
        (2, "INV-2", 300, "Second", 500),
        (3, "INV-4", 300, "Third", 777),
        (4, "INV-5", 200, "", 12345),
        (5, "INV-6", 999, "Unknown patient", 10),
    ]
    frames = {
        "patient_feed": patients, "doctor_feed": doctors, "appointment_feed": appts,
        "procedure_feed": procs, "billing_feed": bills,
    }
    for name, rows in frames.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    # Made-up intake submissions: a staffed and an unstaffed (specialty,
    # facility) pair, an identical resubmission, late and malformed rows.
    base_req = {
        "first_name": " Ida ", "last_name": "Moss", "facility_id": "1", "specialty": "Cardiology",
        "appointment_date": "2026-04-20", "appointment_time": "09:30", "visit_type": "Chronic Care Review",
        "status": "Scheduled", "insurance_id": "2", "bill_amount": "1200", "medication_id": "3", "lab_flag": "Critical",
    }
    reqs = [
        base_req,
        {**base_req, "specialty": "Neurology", "facility_id": "2", "appointment_date": "2026-03-01", "email": "  "},
        {**base_req, "specialty": "Neurology", "facility_id": "2", "appointment_date": "2026-03-01", "email": "  "},
        {**base_req, "first_name": "\t", "status": None},
        {**base_req, "insurance_id": "abc"},
        {**base_req, "appointment_date": "2026-13-01"},
        {**base_req, "medication_id": "  ", "lab_flag": "  ", "bill_amount": "0", "city": " ", "sex": ""},
        {**base_req, "specialty": "Oncology", "facility_id": "3", "procedure_name": "Chemotherapy session"},
    ]
    stamps = ["2026-04-01 08:10:00", "2026-04-01 08:20:00", "2026-04-01 09:05:00", "2026-04-01 07:59:00",
              "2026-04-01 09:15:00", "2026-04-01 09:16:00", "2026-04-01 06:00:00", "2026-04-01 09:40:00"]
    req_rows = [(i, dt.datetime.fromisoformat(stamps[i]), *[r.get(f) for f in REQUEST_FIELDS]) for i, r in enumerate(reqs)]
    spark.createDataFrame(req_rows, REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "encounter_requests.parquet"))
    for name, schema in CATALOG_SCHEMAS.items():
        src = os.path.join(data_root, "sf0.001", f"{name}.parquet")
        spark.read.schema(schema).parquet(src).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root, cancelled, completed


@pytest.fixture(scope="module")
def edge_wh(spark, edge_dir):
    root, _, _ = edge_dir
    return build_warehouse(read_feeds(spark, root))


def test_edge_warehouse_is_consistent(edge_wh):
    bad = constraint_audit(edge_wh.tables).where(F.col("violations") > 0).collect()
    assert bad == []
    rec = billing_reconciliation(edge_wh["Invoices"], edge_wh["InvoiceLineItems"]).first()
    assert rec["unbalanced_invoices"] == 0 and rec["bad_splits"] == 0 and rec["orphan_lines"] == 0
    assert rec["billed_total"] == rec["line_total"]


def test_edge_dedup_trim_and_placeholders(edge_wh):
    pats = {r["PatientID"]: r for r in edge_wh["Patients"].collect()}
    assert pats[200]["FirstName"] == "Ann" and pats[200]["Email"] == "ann@example.org"
    assert pats[100]["LastName"] == "Ray"
    assert pats[150]["FirstName"] == ""
    assert {300, 400, 999} <= set(pats)
    docs = {r["DoctorID"]: r for r in edge_wh["Doctors"].collect()}
    assert docs[20]["Specialization"] == "Cardiology" and docs[20]["DoctorName"] == "Dr Aster"
    assert 99 in docs


def test_edge_backfill_from_first_bill(edge_wh, edge_dir):
    _, cancelled, _ = edge_dir
    back = edge_wh.stages["backfill_visits"].where(F.col("PatientID") == 300).collect()
    assert len(back) == 1
    visit = back[0]["AppointmentID"]
    matched = {r["InvoiceID"]: r["AppointmentID"] for r in edge_wh.stages["invoice_matching"].collect()}
    assert matched["INV-3"] == matched["INV-2"] == matched["INV-4"] == visit
    procs = edge_wh.stages["backfill_procedures"].where(F.col("AppointmentID") == visit).collect()
    assert [p["ProcedureName"] for p in procs] == ["Skin lesion biopsy"]


def test_edge_slot_procedure_is_kept(spark, edge_wh, edge_dir):
    from careops import jobs

    root, _, _ = edge_dir
    kept = edge_wh.stages["feed_procedures"].where(F.col("AppointmentID") == 3005).count()
    assert kept == 1
    dropped = {(r["feed"], r["src_ord"]) for r in jobs.dropped_feed_rows(spark, root).collect()}
    assert ("procedure_feed", 3) in dropped and ("procedure_feed", 4) not in dropped


def test_edge_reporting_date_visit(edge_wh, edge_dir):
    _, _, completed = edge_dir
    v = edge_wh["Appointments"].where(F.col("AppointmentID") == completed[2]).first()
    assert v["AppointmentStatus"] == "Scheduled"
    inv = edge_wh["Invoices"].where(F.col("AppointmentID") == completed[2]).collect()
    assert all(i["BillingStatus"] == "Pre-bill review" for i in inv)
    rx = edge_wh["Prescriptions"].where(F.col("AppointmentID") == completed[2]).collect()
    assert all(r["PrescriptionStatus"] == "Planned" for r in rx)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_edge_matches_reference_sql(spark, edge_dir, name):
    root, _, _ = edge_dir
    cols, expected = rows_of_duck(duck(root), ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, root)
    assert list(df.columns) == cols
    assert diff(rows_of_spark(df), expected) == ""
