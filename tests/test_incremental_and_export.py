import glob
import os

from pyspark.sql import functions as F
from careops.sources.export import export_csv, export_json, read_report_csv, read_report_json

FEEDS = ["patient_feed", "doctor_feed", "appointment_feed", "procedure_feed", "billing_feed"]


def test_export_round_trip(spark, scratch_dir):
    # Made-up report rows with commas, quotes, accents, empty text and nulls.
    rows = [("Clinic, \"North\"", "2026-01", 10, 2), ("Hôpital Saint-Éloi", "2026-02", 0, None), ("", "2026-03", 5, 5)]
    report = spark.createDataFrame(rows, "FacilityName string, RevenueMonth string, GrossRevenue long, PatientBalance long")
    export_csv(report, os.path.join(scratch_dir, "csv"))
    export_json(report, os.path.join(scratch_dir, "json"))
    back_csv = read_report_csv(spark, os.path.join(scratch_dir, "csv"), report.schema).collect()
    back_json = read_report_json(spark, os.path.join(scratch_dir, "json"), report.schema).collect()
    assert sorted(map(tuple, back_csv), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, back_json), key=str) == sorted(rows, key=str)
    folder = os.path.join(scratch_dir, "json")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert '"PatientBalance":null' in text.replace(" ", "")
