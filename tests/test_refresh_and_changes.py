"""The dashboard refresh, the preview of a rebuild, and the import of incomplete extracts."""

import os

import pytest

from careops import jobs
from careops.plans import patients
from careops.sources.feeds import read_raw_csv


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_change_report_adds_up_and_sees_nothing_at_the_same_date(spark, folder):
    before = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, folder).collect()}
    report = {r["table_name"]: r for r in jobs.warehouse_change_report(spark, folder).collect()}
    assert {n: r["removed"] + r["changed"] + r["unchanged"] for n, r in report.items()} == before
    assert report["Appointments"]["changed"] > 0
    for name in ("Facilities", "InsurancePlans", "Medications", "Patients", "PatientCoverage", "Doctors"):
        assert report[name]["added"] + report[name]["removed"] + report[name]["changed"] == 0
    same = jobs.warehouse_change_report(spark, folder, as_of="2026-04-09").collect()
    assert all(r["added"] + r["removed"] + r["changed"] == 0 for r in same)


@pytest.mark.parametrize("row", ["b1,,x,5", "b1,1,x,", "b1,1,x,5.5", "b1,one,x,5"])
def test_an_extract_without_a_whole_id_or_amount_is_refused(spark, scratch_dir, row):
    # Made-up bill with a missing or malformed number.
    with open(os.path.join(scratch_dir, "bills.csv"), "w") as f:
        f.write(f"InvoiceID,PatientID,Items,Amount\n{row}\n")
    with pytest.raises(Exception, match="has no|CAST_INVALID_INPUT"):
        read_raw_csv(spark, scratch_dir, "billing_feed").count()
