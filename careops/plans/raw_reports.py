"""Reports over the raw feeds as received (no dedup, no trimming).

Repeated ids fan out joins by design: a visit whose patient appears twice in
the patient feed is listed twice. Where a report credits a patient's whole
bill total to each of their visits, bills are summed per patient first, so the
join carries one number per patient rather than every bill row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops import DEFAULT_AS_OF
from careops.functions.text import full_name
from careops.sources.feeds import Feeds


def patient_appointments(feeds: Feeds, patient_id: int | None = None) -> DataFrame:
    """Raw visits with the doctor of each (one row per visit row x doctor row)."""
    a = feeds.appointment_feed
    if patient_id is not None:
        a = a.where(F.col("patient_id") == F.lit(patient_id))
    d = feeds.doctor_feed.select("doctor_id", "doctor_name", "specialization")
    return a.join(d, "doctor_id").select(
        F.col("patient_id").alias("PatientID"), F.col("appointment_id").alias("AppointmentID"),
        F.col("visit_date").alias("Date"), F.col("visit_time").alias("Time"),
        F.col("doctor_name").alias("DoctorName"), F.col("specialization").alias("Specialization"),
    )


def daily_appointments(feeds: Feeds) -> DataFrame:
    """Raw visit rows per date, ascending, no gap filling."""
    return (
        feeds.appointment_feed.groupBy(F.col("visit_date").alias("Date"))
        .agg(F.count(F.lit(1)).cast("long").alias("TotalAppointments"))
        .orderBy("Date")
    )


def most_active_doctors(feeds: Feeds, k: int = 5) -> DataFrame:
    """Doctors with the most raw visit rows (joined rows, so repeated doctor rows count)."""
    per_doc = feeds.appointment_feed.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"))
    d = feeds.doctor_feed.select("doctor_id", "doctor_name", "specialization")
    per = per_doc.join(d, "doctor_id").groupBy("doctor_id", "doctor_name", "specialization").agg(
        F.sum("_n").cast("long").alias("TotalAppointments")
    )
    top = per.orderBy(F.desc("TotalAppointments"), "doctor_name", "specialization", "doctor_id").limit(k)
    return top.select(
        F.col("doctor_name").alias("DoctorName"), F.col("specialization").alias("Specialization"), "TotalAppointments"
    )


def _bills_per_patient(feeds: Feeds) -> DataFrame:
    return feeds.billing_feed.groupBy("patient_id").agg(F.sum("amount").alias("_b"))


def billing_per_patient(feeds: Feeds) -> DataFrame:
    """Raw billed total per patient name; repeated patient rows count again."""
    p = feeds.patient_feed.select("patient_id", full_name("first_name", "last_name").alias("PatientName"))
    per = _bills_per_patient(feeds).join(p, "patient_id").groupBy("PatientName").agg(
        F.sum("_b").cast("long").alias("TotalBilled")
    )
    return per.orderBy(F.desc("TotalBilled"), "PatientName")


def common_procedures(feeds: Feeds, k: int = 10) -> DataFrame:
    """Most frequent raw procedure names (untrimmed, case-sensitive)."""
    per = feeds.procedure_feed.groupBy(F.col("procedure_name").alias("ProcedureName")).agg(
        F.count(F.lit(1)).cast("long").alias("TimesPerformed")
    )
    return per.orderBy(F.desc("TimesPerformed"), "ProcedureName").limit(k)


def upcoming_appointments(feeds: Feeds, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw visits on or after ``as_of`` with every matching patient and doctor row."""
    a = feeds.appointment_feed.where(F.col("visit_date") >= F.lit(str(as_of)).cast("date"))
    p = feeds.patient_feed.select("patient_id", full_name("first_name", "last_name").alias("PatientName"))
    d = feeds.doctor_feed.select("doctor_id", F.col("doctor_name").alias("DoctorName"))
    out = a.join(p, "patient_id").join(d, "doctor_id")
    return out.select(
        F.col("appointment_id").alias("AppointmentID"), F.col("visit_date").alias("Date"),
        F.col("visit_time").alias("Time"), "PatientName", "DoctorName",
    ).orderBy("Date", "AppointmentID", "PatientName", "DoctorName")


def multi_doctor_patients(feeds: Feeds) -> DataFrame:
    """(patient id, name) groups seen by more than one distinct doctor."""
    pairs = feeds.appointment_feed.select("patient_id", "doctor_id").distinct()
    per = pairs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("DoctorCount")).where(F.col("DoctorCount") > 1)
    names = feeds.patient_feed.select("patient_id", full_name("first_name", "last_name").alias("PatientName")).distinct()
    out = per.join(names, "patient_id").select(
        F.col("patient_id").alias("PatientID"), "PatientName", F.col("DoctorCount").cast("long")
    )
    return out.orderBy("PatientID", "PatientName")


def doctor_billing(feeds: Feeds) -> DataFrame:
    """Each patient's whole bill total credited to the doctor of each of their visit rows."""
    visits = feeds.appointment_feed.groupBy("patient_id", "doctor_id").agg(F.count(F.lit(1)).alias("_v"))
    credited = visits.join(_bills_per_patient(feeds), "patient_id").select(
        "doctor_id", (F.col("_v") * F.col("_b")).alias("_c")
    ).groupBy("doctor_id").agg(F.sum("_c").alias("_c"))
    d = feeds.doctor_feed.select("doctor_id", F.col("doctor_name").alias("DoctorName"))
    out = credited.join(d, "doctor_id").groupBy("DoctorName").agg(F.sum("_c").cast("long").alias("TotalRevenue"))
    return out.orderBy(F.desc("TotalRevenue"), "DoctorName")


def procedure_date_billing(feeds: Feeds) -> DataFrame:
    """Each patient's whole bill total credited to every procedure of their visits."""
    visits = feeds.appointment_feed.select("appointment_id", "patient_id", "visit_date")
    billed_visits = visits.join(_bills_per_patient(feeds), "patient_id").groupBy("appointment_id", "visit_date").agg(
        F.sum("_b").alias("_b")
    )
    procs = feeds.procedure_feed.groupBy("appointment_id", "procedure_name").agg(F.count(F.lit(1)).alias("_p"))
    out = procs.join(billed_visits, "appointment_id").groupBy(
        F.col("procedure_name").alias("ProcedureName"), F.col("visit_date").alias("Date")
    ).agg(F.sum(F.col("_p") * F.col("_b")).cast("long").alias("TotalCharged"))
    return out.orderBy(F.desc("TotalCharged"), "ProcedureName", "Date")


def report_highlights(feeds: Feeds) -> DataFrame:
    """Top doctor, top procedure and busiest day (earliest on a tie)."""
    doc = most_active_doctors(feeds, 1).select(
        F.lit("doctor").alias("kind"), F.col("DoctorName").alias("label"), F.col("TotalAppointments").alias("total")
    )
    proc = common_procedures(feeds, 1).select(
        F.lit("procedure").alias("kind"), F.col("ProcedureName").alias("label"), F.col("TimesPerformed").alias("total")
    )
    day = (
        daily_appointments(feeds).orderBy(F.desc("TotalAppointments"), "Date").limit(1)
        .select(F.lit("day").alias("kind"), F.date_format("Date", "yyyy-MM-dd").alias("label"),
                F.col("TotalAppointments").alias("total"))
    )
    return doc.unionByName(proc).unionByName(day)


def feed_totals(feeds: Feeds) -> DataFrame:
    """Patient rows, visit rows and billed sum of the raw feeds."""
    p = feeds.patient_feed.agg(F.count(F.lit(1)).cast("long").alias("patients"))
    a = feeds.appointment_feed.agg(F.count(F.lit(1)).cast("long").alias("appointments"))
    b = feeds.billing_feed.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("totalBilling"))
    return p.crossJoin(a).crossJoin(b)
