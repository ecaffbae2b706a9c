"""Every query of the engine as a job ``(spark, feeds_path) -> DataFrame``.

``feeds_path`` is a folder holding the five raw feeds, the four catalogs and
the intake submissions as Parquet (``patient_feed.parquet`` ...). Warehouse
reports build (or reuse) the warehouse of that folder at the default
reporting date; raw reports read the feeds directly. Jobs that write
(export, intake, streams) write under the session's checkpoint folder.

Further arguments narrow a job: ``facility_id`` and ``specialty`` choose the slice
of a dashboard query, ``patient_id`` one or more patients (ids with commas between
them), ``text`` what is searched for and ``as_of`` the reporting date. Blank ones
are off.
"""

from __future__ import annotations

import hashlib
import secrets
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops import DEFAULT_AS_OF
from careops.operators import quality
from careops.plans import analytics, care_patterns, dashboard, demand_forecast, follow_up, intake, panels, patients, raw_reports, release, reports
from careops.plans.changes import warehouse_changes
from careops.plans.doctor_network import doctor_referral_rank as rank_doctors
from careops.plans.duplicate_patients import probable_duplicates
from careops.plans.name_index import indexed_names, search_names, write_name_index
from careops.plans.warehouse import build_warehouse, input_fingerprint, table_counts, table_sizes, warehouse_for
from careops.session import checkpoint_root, materialize, scratch_path
from careops.sources.export import export_csv, export_json, read_report_csv, read_report_json
from careops.sources.feeds import import_csv, read_feeds, read_requests, table_path
from careops.streaming.facility_board import start_facility_board
from careops.streaming.intake import publish_epoch, read_epoch, read_request_stream, start_hourly_counts, start_intake_stream
from careops.streaming.repeats import read_repeat_alarms, start_repeat_alarms


def _wh(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF):
    return warehouse_for(spark, path, as_of)


def _t(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF):
    return _wh(spark, path, as_of).tables


def _table_folder(spark: SparkSession, path: str, name: str) -> str:
    return "/".join([checkpoint_root(spark), "careops", "tables", hashlib.sha1(path.encode()).hexdigest()[:16], name])


def _publish(spark: SparkSession, path: str, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the newest version of the table ``name`` of this input and read it back."""
    publish_epoch(rows, _table_folder(spark, path, name), time.time_ns() // 1_000_000)
    return published_table(spark, path, name)


def published_table(spark, path, name="dashboard_slices"):
    """The newest version of a table that a job has written for this input, None if there is none.

    ``name`` is ``dashboard_slices``, ``dropped_feed_rows`` or ``rejected_encounters``.
    """
    return read_epoch(spark, _table_folder(spark, path, name))


def _cohort(spark: SparkSession, patient_id: str):
    """The patients named by a list of ids with commas between them; all patients if it is blank."""
    ids = [(int(i),) for i in str(patient_id).split(",") if i.strip()]
    return spark.createDataFrame(ids, "id long") if ids else None


# --- warehouse tables and build stages -------------------------------------------------

def warehouse_build(spark, path):
    return table_counts(warehouse_for(spark, path, rebuild=True).tables)


def patients_table(spark, path):
    return _t(spark, path)["Patients"]


def patient_coverage_table(spark, path):
    return _t(spark, path)["PatientCoverage"]


def doctors_table(spark, path):
    return _t(spark, path)["Doctors"]


def feed_visits(spark, path):
    return _wh(spark, path).stages["feed_visits"]


def schedule_slots(spark, path):
    return _wh(spark, path).stages["schedule_slots"]


def backfill_visits(spark, path):
    return _wh(spark, path).stages["backfill_visits"]


def invoice_matching(spark, path):
    return _wh(spark, path).stages["invoice_matching"]


def appointments_table(spark, path):
    return _t(spark, path)["Appointments"]


def feed_procedures(spark, path):
    return _wh(spark, path).stages["feed_procedures"]


def backfill_procedures(spark, path):
    return _wh(spark, path).stages["backfill_procedures"]


def procedures_table(spark, path):
    return _t(spark, path)["MedicalProcedures"]


def prescriptions_table(spark, path):
    return _t(spark, path)["Prescriptions"]


def lab_results_table(spark, path):
    return _t(spark, path)["LabResults"]


def invoices_table(spark, path):
    return _t(spark, path)["Invoices"]


def invoice_line_items(spark, path):
    return _t(spark, path)["InvoiceLineItems"]


def warehouse_change_report(spark, path, as_of="2026-05-09"):
    """What a rebuild at the reporting date ``as_of`` would change; the published warehouse stays as it is."""
    return warehouse_changes(_t(spark, path), build_warehouse(read_feeds(spark, path), as_of).tables)


def csv_warehouse_build(spark, path):
    """Build and publish the warehouse from CSV extracts (``patient_feed.csv`` ...) and report the size of each table."""
    imported = scratch_path(spark, "csv-import")
    import_csv(spark, path, imported)
    return table_sizes(warehouse_for(spark, imported, rebuild=True).tables)


# --- audits -----------------------------------------------------------------------------

def constraint_audit(spark, path):
    return quality.constraint_audit(_t(spark, path))


def billing_reconciliation_audit(spark, path):
    t = _t(spark, path)
    return quality.billing_reconciliation(t["Invoices"], t["InvoiceLineItems"])


def raw_feed_profile(spark, path):
    f = read_feeds(spark, path)
    return quality.raw_feed_profile(f.patient_feed, f.doctor_feed, f.appointment_feed, f.procedure_feed, f.billing_feed)


def dropped_feed_rows(spark, path):
    """Feed rows that the warehouse does not carry over, written as a table for whoever corrects the feeds."""
    f = read_feeds(spark, path)
    return _publish(spark, path, "dropped_feed_rows", quality.dropped_feed_rows(f.patient_feed, f.doctor_feed, f.appointment_feed, f.procedure_feed))


# --- standing reports -------------------------------------------------------------------

def monthly_facility_revenue(spark, path):
    return reports.monthly_facility_revenue(_t(spark, path))


def upcoming_by_specialty(spark, path, as_of=DEFAULT_AS_OF, days=14):
    return reports.upcoming_by_specialty(_t(spark, path, as_of), as_of, int(days))


def payer_settlement_rate(spark, path):
    return reports.payer_settlement_rate(_t(spark, path))


def facility_lab_alerts(spark, path):
    return reports.facility_lab_alerts(_t(spark, path))


def medication_utilization(spark, path):
    return reports.medication_utilization(_t(spark, path))


def procedure_family_revenue(spark, path):
    return reports.procedure_family_revenue(_t(spark, path))


def multi_specialty_patients(spark, path):
    return reports.multi_specialty_patients(_t(spark, path))


def top_billing_specialties(spark, path):
    return reports.top_billing_specialties(_t(spark, path))


def facility_care_mix(spark, path):
    return reports.facility_care_mix(_t(spark, path))


def patient_exposure(spark, path):
    return reports.patient_exposure(_t(spark, path))


def revenue_share_of_peak(spark, path):
    return reports.revenue_share_of_peak(_t(spark, path))


def report_export(spark, path):
    """Export the monthly facility revenue report to CSV and JSON and read both back.

    Returns the rows read back from the CSV folder; the JSON copy must hold
    the same rows, otherwise the job fails.
    """
    report = reports.monthly_facility_revenue(_t(spark, path))
    schema = report.schema
    base = scratch_path(spark, "export", "monthly_facility_revenue")
    export_csv(report, f"{base}/csv")
    export_json(report, f"{base}/json")
    from_csv = read_report_csv(spark, f"{base}/csv", schema)
    from_json = read_report_json(spark, f"{base}/json", schema)
    diff = from_csv.exceptAll(from_json).count() + from_json.exceptAll(from_csv).count()
    if diff:
        raise RuntimeError(f"CSV and JSON exports differ in {diff} rows")
    return from_csv


# --- dashboard --------------------------------------------------------------------------

def visit_kpis(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.visit_kpis(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty), as_of)


def revenue_kpis(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.revenue_kpis(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def abnormal_lab_count(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.abnormal_lab_count(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def leading_facility(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.leading_facility(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def dashboard_overview(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.dashboard_overview(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty), as_of)


def revenue_trend(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.revenue_trend(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def department_load(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.department_load(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def payer_mix(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.payer_mix(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def schedule_view(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.schedule_view(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty), as_of)


def lab_alert_feed(spark, path, facility_id="", specialty="", as_of=DEFAULT_AS_OF):
    return dashboard.lab_alert_feed(_t(spark, path, as_of), dashboard.Slice(facility_id, specialty))


def dimension_options(spark, path):
    f = read_feeds(spark, path)
    return dashboard.dimension_options({"Facilities": f.facility_dim.select(
        F.col("facility_id").alias("FacilityID"), F.col("facility_name").alias("FacilityName"),
        F.col("facility_type").alias("FacilityType"), F.col("city").alias("City"),
        F.col("state_code").alias("StateCode"))})


def specialty_options(spark, path):
    return dashboard.specialty_options(_t(spark, path))


def specialties_by_facility(spark, path):
    return dashboard.specialties_by_facility(_t(spark, path))


def visit_kpis_by_slice(spark, path):
    return dashboard.visit_kpis_by_slice(_t(spark, path))


def approx_distinct_patients_by_specialty(spark, path):
    return analytics.approx_distinct_patients_by_specialty(_t(spark, path))


def invoice_charge_quantiles(spark, path):
    return analytics.invoice_charge_quantiles(_t(spark, path))


def dashboard_slices(spark, path):
    """All slices of the dashboard overview, written as a table for the dashboard to read."""
    return _publish(spark, path, "dashboard_slices", panels.dashboard_slices(_t(spark, path)))


def dashboard_refresh(
    spark, path, facility_id="5", specialty="Emergency Medicine", patient_id="", text="bel", as_of=DEFAULT_AS_OF
):
    """All dashboard panels for one user's choices; blank filters are off."""
    tables = warehouse_for(spark, path, as_of).tables
    return panels.dashboard_refresh(tables, dashboard.Slice(facility_id, specialty), patient_id, text, as_of)


# --- follow-up --------------------------------------------------------------------------

def payer_aging(spark, path, as_of=DEFAULT_AS_OF):
    return follow_up.payer_aging(_t(spark, path, as_of), as_of)


def readmission_within_30_days(spark, path):
    return follow_up.readmissions(_t(spark, path))


def open_lab_alerts(spark, path, as_of=DEFAULT_AS_OF):
    return follow_up.open_lab_alerts(_t(spark, path, as_of), as_of)


def no_show_followup(spark, path, as_of=DEFAULT_AS_OF):
    return follow_up.no_show_followup(_t(spark, path, as_of), as_of)


def overlapping_prescriptions(spark, path):
    return follow_up.overlapping_prescriptions(_t(spark, path))


def peak_active_prescriptions(spark, path):
    return follow_up.peak_active_prescriptions(_t(spark, path))


def double_bookings(spark, path):
    """Clashes among coming visits, those that the intake has added included."""
    return follow_up.double_bookings(_with_intake(spark, path))


def probable_duplicate_patients(spark, path):
    """Patients entered more than once, those that the intake has added included."""
    return probable_duplicates(_with_intake(spark, path)["Patients"])


# --- patterns of care and planning ---------------------------------------------------------

def care_episodes(spark, path, gap=care_patterns.EPISODE_GAP):
    return care_patterns.care_episodes(_t(spark, path), int(gap))


def doctor_continuity(spark, path):
    return care_patterns.doctor_continuity(_t(spark, path))


def doctor_referral_rank(spark, path):
    return rank_doctors(_t(spark, path))


def time_to_next_visit(spark, path, as_of=DEFAULT_AS_OF):
    return care_patterns.time_to_next_visit(_t(spark, path, as_of), as_of)


def common_care_paths(spark, path, least_share=care_patterns.PATH_SHARE):
    return care_patterns.common_care_paths(_t(spark, path), float(least_share))


def visit_demand_forecast(spark, path, as_of=DEFAULT_AS_OF):
    return demand_forecast.visit_demand_forecast(_t(spark, path, as_of), as_of)


def deidentified_release(spark, path, folder="", secret=""):
    """Publish a research copy under ``folder`` and return the crosswalk from old to new patient keys.

    Without a ``secret`` a new one is drawn and forgotten, so that only the
    crosswalk leads back. A given one makes later releases use the same keys. It is
    part of the job's plan: keep event logs as safe as the crosswalk.
    """
    tables, secret = _t(spark, path), secret or secrets.token_hex(32)
    published = release.publish_release(tables, folder or scratch_path(spark, "release"), secret)
    return materialize(release.crosswalk(tables["Patients"], published, secret), "release_crosswalk")


# --- patient views ----------------------------------------------------------------------

def featured_patients(spark, path):
    return patients.featured_patients(_t(spark, path))


def patient_search(spark, path, text="mar"):
    return patients.search_patients(_t(spark, path), text)


def _name_index(spark, path):
    """The folder of the name index of the published warehouse, written by the first job that needs it."""
    wh = _wh(spark, path)
    folder = f"{wh.folder}/_name_index"
    if indexed_names(spark, folder) is None:
        write_name_index(wh["Patients"], folder)
    return folder


def patient_search_index(spark, path):
    """Write the name index, unless the published warehouse has one, and return its names."""
    return indexed_names(spark, _name_index(spark, path))


def misspelt_patient_search(spark, path, text="marai"):
    """Patients with a first, last or full name within two edits of ``text``, nearest first, read from the name index."""
    return search_names(spark, _name_index(spark, path), text)


def patient_profile(spark, path, patient_id="", as_of=DEFAULT_AS_OF):
    return patients.patient_profile(_t(spark, path, as_of), _cohort(spark, patient_id))


def patient_timeline(spark, path, patient_id="", as_of=DEFAULT_AS_OF):
    return patients.patient_timeline(_t(spark, path, as_of), _cohort(spark, patient_id))


def patient_summary(spark, path, patient_id="", as_of=DEFAULT_AS_OF):
    return patients.patient_summary(_t(spark, path, as_of), _cohort(spark, patient_id))


def patient_journey(spark, path, patient_id="", as_of=DEFAULT_AS_OF):
    return patients.patient_journey(_t(spark, path, as_of), _cohort(spark, patient_id))


# --- raw-feed reports -------------------------------------------------------------------

def raw_patient_appointments(spark, path):
    return raw_reports.patient_appointments(read_feeds(spark, path))


def raw_daily_appointments(spark, path):
    return raw_reports.daily_appointments(read_feeds(spark, path))


def raw_most_active_doctors(spark, path):
    return raw_reports.most_active_doctors(read_feeds(spark, path))


def raw_billing_per_patient(spark, path):
    return raw_reports.billing_per_patient(read_feeds(spark, path))


def raw_common_procedures(spark, path):
    return raw_reports.common_procedures(read_feeds(spark, path))


def raw_upcoming_appointments(spark, path):
    return raw_reports.upcoming_appointments(read_feeds(spark, path))


def raw_multi_doctor_patients(spark, path):
    return raw_reports.multi_doctor_patients(read_feeds(spark, path))


def raw_doctor_billing(spark, path):
    return raw_reports.doctor_billing(read_feeds(spark, path))


def raw_procedure_date_billing(spark, path):
    return raw_reports.procedure_date_billing(read_feeds(spark, path))


def raw_report_highlights(spark, path):
    return raw_reports.report_highlights(read_feeds(spark, path))


def raw_feed_totals(spark, path):
    return raw_reports.feed_totals(read_feeds(spark, path))


# --- encounter intake -------------------------------------------------------------------

_INTAKE_RUNS: dict[tuple, tuple] = {}


def _intake(spark, path):
    """Apply the submissions under ``path`` to its warehouse once per session."""
    key = (id(spark), input_fingerprint(spark, path))
    if key not in _INTAKE_RUNS:
        base = _t(spark, path)
        requests = read_requests(spark, path)
        log_root = scratch_path(spark, "intake")
        result = intake.plan_intake(base, requests, DEFAULT_AS_OF, work_dir=f"{log_root}/_work/batch=0")
        intake.commit_intake(result, requests, log_root, 0)
        receipts = intake.receipts_of(spark, log_root)
        _INTAKE_RUNS[key] = (result, receipts, log_root)
    return _INTAKE_RUNS[key]


def _with_intake(spark, path):
    """The warehouse once all submissions have been applied."""
    _, _, log_root = _intake(spark, path)
    return intake.current_tables(_t(spark, path), log_root)


def encounter_validation(spark, path):
    """The verdict on every submission; rejected ones are also written as a table, with their reason and all that was sent."""
    f, requests = read_feeds(spark, path), read_requests(spark, path)
    judged = materialize(intake.validate_encounters(requests, f.plan_dim, f.facility_dim, f.medication_dim), "encounter_validation")
    _publish(spark, path, "rejected_encounters", judged.where("not accepted").drop("accepted").join(requests, "src_ord"))
    return judged


def intake_doctor_resolution(spark, path):
    return _intake(spark, path)[0].doctors


def intake_new_patients(spark, path):
    return _intake(spark, path)[0].patients


def intake_visits_and_procedures(spark, path):
    return _intake(spark, path)[0].visits


def intake_prescriptions(spark, path):
    return _intake(spark, path)[0].prescriptions


def intake_labs(spark, path):
    return _intake(spark, path)[0].labs


def intake_invoices(spark, path):
    return _intake(spark, path)[0].invoices.drop("ProcedureRecordID", "_proc_name")


def encounter_intake_batch(spark, path):
    return _intake(spark, path)[1]


def resubmitted_encounters(spark, path):
    return intake.resubmitted_encounters(read_requests(spark, path), _intake(spark, path)[0])


def _request_stream(spark, path, inbox, files_per_batch):
    return read_request_stream(spark, inbox or table_path(path, "encounter_requests"), int(files_per_batch))


def encounter_intake_stream(spark, path, inbox=None, files_per_batch=1):
    """Apply the submissions (in ``inbox``, if given) as a stream and return all receipts."""
    run = scratch_path(spark, "intake-stream")
    stream = _request_stream(spark, path, inbox, files_per_batch)
    start_intake_stream(stream, _t(spark, path), f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return intake.receipts_of(spark, f"{run}/log")


def intake_hourly_counts_stream(spark, path, inbox=None, files_per_batch=1):
    """Run the hourly intake monitor over the submissions and return its table."""
    f = read_feeds(spark, path)
    run = scratch_path(spark, "intake-hourly")
    stream = _request_stream(spark, path, inbox, files_per_batch)
    start_hourly_counts(stream, f.plan_dim, f.facility_dim, f.medication_dim, f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return read_epoch(spark, f"{run}/counts")


def live_facility_board(spark, path, inbox=None, files_per_batch=1):
    """Apply the submissions as a stream, keep the facility board current, and return it as it stands at the end."""
    run = scratch_path(spark, "facility-board")
    stream = _request_stream(spark, path, inbox, files_per_batch)
    start_facility_board(stream, _t(spark, path), f"{run}/log", f"{run}/board", f"{run}/checkpoint").awaitTermination()
    return read_epoch(spark, f"{run}/board")


def repeat_submission_alarm(spark, path, inbox=None, files_per_batch=1):
    """Watch the submissions for requests sent twice within ten minutes and return all alarms."""
    run = scratch_path(spark, "repeat-alarm")
    stream = _request_stream(spark, path, inbox, files_per_batch)
    start_repeat_alarms(stream, f"{run}/alarms", f"{run}/checkpoint").awaitTermination()
    return read_repeat_alarms(spark, f"{run}/alarms")
