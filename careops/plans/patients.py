"""Patient views: featured list, search, profile, timeline, summary, journey.

Profile, timeline and summary take a table of patient ids (a cohort), so one
job serves any number of patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.numeric import one_decimal
from careops.functions.text import full_name, like_pattern

Tables = dict[str, DataFrame]


def _billed(wh: Tables) -> DataFrame:
    return wh["Invoices"].groupBy("PatientID").agg(F.sum("TotalCharge").alias("_billed"))


def featured_patients(wh: Tables, k: int = 8) -> DataFrame:
    """Highest-billed patients; unbilled patients count as 0."""
    p = wh["Patients"].select("PatientID", full_name("FirstName", "LastName").alias("name"))
    out = p.join(_billed(wh), "PatientID", "left").select(
        F.col("PatientID").alias("id"), "name", F.coalesce("_billed", F.lit(0)).cast("long").alias("billed")
    )
    return out.orderBy(F.desc("billed"), "name", "id").limit(k)


def search_patients(wh: Tables, text: str = "mar", k: int = 10) -> DataFrame:
    """Patients whose name or email contains ``text`` (``%`` and ``_`` are wildcards).

    Rank: exact name, exact email, name prefix, other; then newest id. Blank
    text returns the top of the featured list instead.
    """
    t = text.strip().lower()
    if not t:
        top = featured_patients(wh, k)
        emails = wh["Patients"].select(F.col("PatientID").alias("id"), F.col("Email").alias("email"))
        return top.join(emails, "id", "left").orderBy(F.desc("billed"), "name", "id").select("id", "name", "email")
    name = full_name("FirstName", "LastName")
    lname = F.lower(name)
    lemail = F.lower(F.col("Email"))
    pattern = like_pattern(t)
    hits = wh["Patients"].where(lname.like(pattern) | lemail.like(pattern))
    rank = (
        F.when(lname == F.lit(t), 0)
        .when(lemail == F.lit(t), 1)
        .when(F.startswith(lname, F.lit(t)), 2)
        .otherwise(3)
    )
    return (
        hits.select(F.col("PatientID").alias("id"), name.alias("name"), F.col("Email").alias("email"), rank.alias("_r"))
        .orderBy("_r", F.desc("id"))
        .limit(k)
        .select("id", "name", "email")
    )


def _cohort(wh: Tables, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return wh["Patients"].select(F.col("PatientID").alias("id"))
    return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()


def patient_profile(wh: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Demographics and primary coverage of each known patient in ``ids``."""
    cohort = _cohort(wh, ids)
    p = wh["Patients"].join(cohort, wh["Patients"]["PatientID"] == cohort["id"], "left_semi")
    cov = wh["PatientCoverage"].where(F.col("IsPrimary")).select("PatientID", "InsuranceID", "MemberNumber")
    plans = F.broadcast(wh["InsurancePlans"].select("InsuranceID", "PayerName", "PlanName"))
    cov = cov.join(plans, "InsuranceID", "left")
    out = p.join(cov, "PatientID", "left")
    return out.select(
        F.col("PatientID").alias("id"), full_name("FirstName", "LastName").alias("name"),
        F.col("Email").alias("email"), F.col("DateOfBirth").alias("dateOfBirth"), F.col("Sex").alias("sex"),
        F.col("City").alias("city"), F.col("StateCode").alias("state"), F.col("PayerName").alias("payer"),
        F.col("PlanName").alias("planName"), F.col("MemberNumber").alias("memberNumber"),
    )


def timeline_events(wh: Tables, ids: DataFrame | None = None) -> DataFrame:
    """All events of the cohort's patients: visits, procedures, labs, drugs, invoices."""
    appts = wh["Appointments"]
    if ids is not None:
        appts = appts.join(_cohort(wh, ids), appts["PatientID"] == F.col("id"), "left_semi")
    docs = wh["Doctors"].select("DoctorID", "DoctorName", "Specialization")
    fac = F.broadcast(wh["Facilities"].select("FacilityID", "FacilityName"))
    visits = appts.join(docs, "DoctorID", "left").join(fac, "FacilityID", "left").select(
        F.col("PatientID").alias("id"), F.col("AppointmentDate").alias("eventDate"),
        F.lit("Appointment").alias("eventType"),
        F.concat(F.col("Specialization"), F.lit(" visit with Dr. "), F.col("DoctorName")).alias("title"),
        F.concat(F.col("VisitType"), F.lit(" at "), F.col("FacilityName")).alias("detail"),
        F.col("AppointmentStatus").alias("status"),
    )
    procs = wh["MedicalProcedures"].join(appts.select("AppointmentID", "PatientID", "AppointmentDate"), "AppointmentID").select(
        F.col("PatientID").alias("id"), F.col("AppointmentDate").alias("eventDate"),
        F.lit("Procedure").alias("eventType"), F.col("ProcedureName").alias("title"),
        F.concat(F.col("ProcedureFamily"), F.lit(" pathway")).alias("detail"), F.col("AcuityLevel").alias("status"),
    )
    labs_src = wh["LabResults"]
    rx_src = wh["Prescriptions"]
    inv_src = wh["Invoices"]
    if ids is not None:
        cohort = _cohort(wh, ids)
        labs_src = labs_src.join(cohort, labs_src["PatientID"] == cohort["id"], "left_semi")
        rx_src = rx_src.join(cohort, rx_src["PatientID"] == cohort["id"], "left_semi")
        inv_src = inv_src.join(cohort, inv_src["PatientID"] == cohort["id"], "left_semi")
    labs = labs_src.select(
        F.col("PatientID").alias("id"), F.to_date("CollectedAt").alias("eventDate"), F.lit("Lab").alias("eventType"),
        F.col("TestName").alias("title"),
        F.concat(one_decimal(F.col("ResultValue")), F.lit(" "), F.col("Unit")).alias("detail"),
        F.col("ResultFlag").alias("status"),
    )
    meds = F.broadcast(wh["Medications"].select("MedicationID", "MedicationName"))
    rx = rx_src.join(meds, "MedicationID", "left").select(
        F.col("PatientID").alias("id"), F.col("StartDate").alias("eventDate"), F.lit("Medication").alias("eventType"),
        F.col("MedicationName").alias("title"),
        F.concat(F.col("Dosage"), F.lit(" • "), F.col("Frequency")).alias("detail"),
        F.col("PrescriptionStatus").alias("status"),
    )
    inv = inv_src.select(
        F.col("PatientID").alias("id"), F.col("IssuedAt").alias("eventDate"), F.lit("Billing").alias("eventType"),
        F.concat(F.lit("Invoice "), F.substring("InvoiceID", 1, 8)).alias("title"),
        F.concat(F.lit("$"), F.format_string("%,d", F.col("TotalCharge")), F.lit(" total charge")).alias("detail"),
        F.col("BillingStatus").alias("status"),
    )
    return visits.unionByName(procs).unionByName(labs).unionByName(rx).unionByName(inv)


def patient_timeline(wh: Tables, ids: DataFrame | None = None, k: int = 18) -> DataFrame:
    """Per patient, the ``k`` latest events (date descending, then type, title, detail, status)."""
    return ranked_timeline(wh, ids, k).drop("_rn")


def ranked_timeline(wh: Tables, ids: DataFrame | None = None, k: int = 18) -> DataFrame:
    """Per patient, the ``k`` latest events with their rank ``_rn``.

    ``row_number() <= k`` per patient is planned with a group limit before the
    shuffle, so a patient with a very long history sends at most ``k`` rows
    per input partition.
    """
    ev = timeline_events(wh, ids)
    w = Window.partitionBy("id").orderBy(
        F.desc("eventDate"), "eventType", "title", "detail", "status"
    )
    return ev.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select(
        "id", "eventDate", "eventType", "title", "detail", "status", "_rn"
    )


def patient_summary(wh: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Visit, procedure, lab and prescription counts and total billed per patient id."""
    cohort = _cohort(wh, ids)

    def facts(table: str) -> DataFrame:
        rows = wh[table]
        return rows if ids is None else rows.join(cohort, rows["PatientID"] == cohort["id"], "left_semi")

    appts = facts("Appointments").select("AppointmentID", "PatientID")
    visits = appts.groupBy("PatientID").agg(F.count(F.lit(1)).alias("appointments"))
    procs = wh["MedicalProcedures"].select("AppointmentID").join(appts, "AppointmentID").groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("procedures")
    )
    labs = facts("LabResults").groupBy("PatientID").agg(F.count(F.lit(1)).alias("labs"))
    meds = facts("Prescriptions").groupBy("PatientID").agg(F.count(F.lit(1)).alias("medications"))
    billed = facts("Invoices").groupBy("PatientID").agg(F.sum("TotalCharge").alias("billed"))
    out = cohort
    for part in [visits, procs, labs, meds, billed]:
        out = out.join(part.withColumnRenamed("PatientID", "id"), "id", "left")
    cols = ["appointments", "procedures", "labs", "medications", "billed"]
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def patient_journey(wh: Tables, ids: DataFrame | None = None, k: int = 18) -> DataFrame:
    """Profile, summary and ordered timeline nested into one row per patient.

    Without ``ids`` every patient gets a row.
    """
    profile = patient_profile(wh, ids)
    summary = patient_summary(wh, ids)
    events = ranked_timeline(wh, ids, k)
    timeline = events.groupBy("id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_rn", "eventDate", "eventType", "title", "detail", "status"))),
            lambda e: e.dropFields("_rn"),
        ).alias("timeline")
    )
    nested_summary = summary.select("id", F.struct(*[c for c in summary.columns if c != "id"]).alias("summary"))
    nested_profile = profile.select("id", F.struct(*[c for c in profile.columns]).alias("patient"))
    return nested_profile.join(nested_summary, "id", "left").join(timeline, "id", "left").select(
        "patient", "summary", F.coalesce("timeline", F.array()).alias("timeline")
    )

