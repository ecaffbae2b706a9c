"""Jobs as a user of the dashboard runs them: choices narrow the panels, and a new encounter is found again."""

import os

import pytest

from careops import __main__ as command
from careops import jobs

PANELS = [
    "visit_kpis", "revenue_kpis", "abnormal_lab_count", "leading_facility", "dashboard_overview",
    "revenue_trend", "department_load", "payer_mix", "schedule_view", "lab_alert_feed",
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_patients_by_id_and_text(spark, folder):
    found = jobs.patient_search(spark, folder, text="an").collect()
    ids = [r["id"] for r in found[:2]]
    for job in (jobs.patient_profile, jobs.patient_summary):
        assert {r["id"] for r in job(spark, folder, patient_id=", ".join(map(str, ids))).collect()} == set(ids)


def test_written_tables_are_read_back(spark, folder):
    returned = {
        "dropped_feed_rows": jobs.dropped_feed_rows(spark, folder), "dashboard_slices": jobs.dashboard_slices(spark, folder),
        "rejected_encounters": jobs.encounter_validation(spark, folder).where("not accepted").select("src_ord", "reason"),
    }
    for name, table in returned.items():
        stored = jobs.published_table(spark, folder, name)
        assert sorted(map(str, stored.select(table.columns).collect())) == sorted(map(str, table.collect())) != []


def test_command_line_passes_arguments(spark, folder, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert command.main(["patient_search", folder, out, "--set", "text=an"]) == 0
    assert sorted(rows(spark.read.parquet(out))) == sorted(rows(jobs.patient_search(spark, folder, text="an")))
    assert command.main(["patient_search", folder, out + "2", "--set", "facility=3"]) == 2
