"""Audits of small made-up tables with planted faults."""

import re

import pytest

from careops.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, billing_reconciliation, constraint_audit
from careops.plans.warehouse import SORT_ON_WRITE, AuditFailed, Warehouse, load_published, publish_warehouse


def made_up_tables(spark, rows=None):
    """Each table with its keys only: one row of ones, or the given ``rows``."""
    tables = {}
    for table, key in PRIMARY_KEYS.items():
        columns = [key, *[c for child, c, _ in FOREIGN_KEYS if child == table]]
        columns += [SORT_ON_WRITE[table]] if table in SORT_ON_WRITE else []
        content = (rows or {}).get(table, [(1,) * len(columns)])
        tables[table] = spark.createDataFrame(content, ", ".join(f"{c} long" for c in columns))
    return tables


# Columns of Appointments: AppointmentID, PatientID, DoctorID, FacilityID, AppointmentDate.
FAULTS = {
    "Patients": [(1,), (1,), (None,), (2,)],
    "Appointments": [(1, 1, 1, 1, 1), (2, 2, 99, 1, 1), (3, None, 99, 1, 1)],
}


def test_constraint_audit_counts_each_fault(spark):
    clean = {r["rule"]: r["violations"] for r in constraint_audit(made_up_tables(spark)).collect()}
    assert set(clean.values()) == {0}
    found = {r["rule"]: r["violations"] for r in constraint_audit(made_up_tables(spark, FAULTS)).collect()}
    assert set(found) == set(clean)
    assert {rule: n for rule, n in found.items() if n} == {
        "pk:Patients": 3, "nn:Patients.PatientID": 1, "fk:Appointments.DoctorID": 2, "nn:Appointments.PatientID": 1,
    }


def test_keys_far_apart_below_zero_and_repeated(spark):
    tables = made_up_tables(spark, {"Patients": [(-1,), (1,), (63,), (64,), (64,), (1 << 60,)], "LabResults": [(1, 1, -1, 1, 1), (2, 1, 65, 1, 1)]})
    found = {r["rule"]: r["violations"] for r in constraint_audit(tables).collect()}
    assert {rule: n for rule, n in found.items() if n} == {"pk:Patients": 2, "fk:LabResults.PatientID": 1}


def test_rows_of_sound_tables_are_not_shuffled_for_the_report(spark):
    plan = constraint_audit(made_up_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"rule"}


def test_a_faulty_build_is_not_published(spark, scratch_dir):
    root = f"{scratch_dir}/published"
    publish_warehouse(Warehouse(made_up_tables(spark)), root)
    with pytest.raises(AuditFailed, match="pk:Patients=3"):
        publish_warehouse(Warehouse(made_up_tables(spark, FAULTS)), root)
    assert load_published(spark, root)["Appointments"].count() == 1


def test_billing_reconciliation_counts_each_fault(spark):
    invoices = spark.createDataFrame(
        [(1, 100, 80, 20), (2, 100, 80, 30), (3, 50, -5, 55)],
        "InvoiceID long, TotalCharge long, InsuranceCovered long, PatientResponsibility long",
    )
    lines = spark.createDataFrame([(1, 60), (1, 40), (2, 90), (9, 7)], "InvoiceID long, Amount long")
    assert billing_reconciliation(invoices, lines).first().asDict() == {
        "invoices": 3, "lines": 4, "unbalanced_invoices": 2, "bad_splits": 2, "orphan_lines": 1,
        "billed_total": 250, "line_total": 197,
    }
