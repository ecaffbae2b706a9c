"""Visits: conformed feed visits, future schedule slots and back-filled billing visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.hashing import hash_bucket, hash_key
from careops.functions.rules import CHANNEL_DEFAULT, encounter_channel, visit_type
from careops.functions.text import strip_ws
from careops.operators.keys import assign_dense_ids, first_per_key, rank_column

APPOINTMENT_COLUMNS = [
    "AppointmentID", "AppointmentDate", "AppointmentTime", "PatientID", "DoctorID",
    "FacilityID", "VisitType", "AppointmentStatus", "EncounterChannel",
]

# Visit statuses that cannot carry a bill.
NOT_VIABLE = ["Cancelled", "No Show"]


def _as_of(as_of: str | dt.date):
    return F.lit(str(as_of)).cast("date")


def clock_time(visit_time) -> F.Column:
    """HH:MM of a visit time written either as HH:MM:SS or as an ISO stamp.

    The clock time is the 5 characters after the first 'T', or the first 5
    characters when there is no 'T'.
    """
    t = F.col(visit_time) if isinstance(visit_time, str) else visit_time
    return F.substring(t, F.instr(t, "T") + 1, 5)


def visit_status(appointment_id, visit_date, as_of) -> F.Column:
    """Scheduled from the reporting date on; earlier visits by hash:
    0-7 Cancelled, 8-14 No Show, else Completed."""
    h = hash_bucket(hash_key("appt-status:", appointment_id), 100)
    return (
        F.when(visit_date >= _as_of(as_of), F.lit("Scheduled"))
        .when(h <= 7, F.lit("Cancelled"))
        .when(h <= 14, F.lit("No Show"))
        .otherwise(F.lit("Completed"))
    )


def conform_visits(appointment_feed: DataFrame, doctors: DataFrame, as_of) -> DataFrame:
    """Feed visits: the first row per appointment id, classified by the doctor's specialty.

    Output: warehouse columns plus ``_part`` = 0, ``_ord`` = first src_ord
    (insertion order) and ``_spec`` (the doctor's specialty), so later stages
    need not join visits to doctors again.
    """
    first = first_per_key(
        appointment_feed, "appointment_id", "src_ord", ["visit_date", "visit_time", "patient_id", "doctor_id"]
    )
    docs = doctors.select("DoctorID", "FacilityID", "Specialization")
    v = first.join(docs, first["doctor_id"] == docs["DoctorID"], "inner")
    aid = F.col("appointment_id")
    return v.select(
        aid.alias("AppointmentID"),
        F.col("visit_date").alias("AppointmentDate"),
        clock_time("visit_time").alias("AppointmentTime"),
        F.col("patient_id").alias("PatientID"),
        F.col("DoctorID"),
        F.col("FacilityID"),
        visit_type("Specialization").alias("VisitType"),
        visit_status(aid, F.col("visit_date"), as_of).alias("AppointmentStatus"),
        encounter_channel("Specialization").alias("EncounterChannel"),
        F.lit(0).alias("_part"),
        F.col("src_ord").alias("_ord"),
        F.col("Specialization").alias("_spec"),
    )


def _nth_ids(ids: DataFrame, id_col: str) -> DataFrame:
    """(pos, id) for the ids in ascending order, 0-based."""
    return rank_column(ids.select(F.col(id_col).alias("_id")), "_id", "_pos").select("_pos", F.col("_id").alias(id_col))


def schedule_slots(
    spark_range: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    max_feed_id: int,
    as_of,
    n_patients: int,
    n_doctors: int,
) -> DataFrame:
    """Future schedule slots ``o`` (the rows of ``spark_range``, column ``o``).

    Patient = item (29*o mod n) of the ascending patient ids, doctor = item
    (31*o mod m) of the ascending doctor ids; dated o days after the reporting
    date at 8 + (o mod 9) o'clock, on the half hour for odd o.
    """
    o = F.col("o")
    slots = spark_range.select(
        o,
        F.pmod(F.lit(29) * o, F.lit(n_patients)).alias("_ppos"),
        F.pmod(F.lit(31) * o, F.lit(n_doctors)).alias("_dpos"),
    )
    pats = _nth_ids(patients, "PatientID").withColumnRenamed("_pos", "_ppos")
    docs = _nth_ids(doctors, "DoctorID").withColumnRenamed("_pos", "_dpos")
    s = slots.join(pats, "_ppos").join(docs, "_dpos")
    s = s.join(doctors.select("DoctorID", "FacilityID", "Specialization"), "DoctorID")
    return s.select(
        (F.lit(max_feed_id) + o).cast("long").alias("AppointmentID"),
        F.date_add(_as_of(as_of), o.cast("int")).alias("AppointmentDate"),
        F.format_string("%02d:%s", F.lit(8) + F.pmod(o, F.lit(9)),
                        F.when(F.pmod(o, F.lit(2)) == 1, F.lit("30")).otherwise(F.lit("00"))).alias("AppointmentTime"),
        "PatientID",
        "DoctorID",
        "FacilityID",
        visit_type("Specialization").alias("VisitType"),
        F.when(o < 4, F.lit("Confirmed")).otherwise(F.lit("Scheduled")).alias("AppointmentStatus"),
        F.lit(CHANNEL_DEFAULT).alias("EncounterChannel"),
        F.lit(1).alias("_part"),
        o.cast("long").alias("_ord"),
        F.col("Specialization").alias("_spec"),
    )


def backfill_visits(
    billing_feed: DataFrame,
    visits: DataFrame,
    doctors: DataFrame,
    first_new_id: int,
    as_of,
    n_doctors: int,
) -> DataFrame:
    """One past visit per billed patient with no viable visit.

    ``visits`` are the feed visits and slots. The patient's first bill (lowest
    src_ord) defines the visit: its trimmed invoice id seeds the date (90 to 769
    days before the reporting date) and time; the doctor is item
    ``H('doctor:'+patient, m)`` of the ascending doctor ids. Ids count from
    ``first_new_id`` in order of that first bill. Output keeps ``_first_bill_ord``.
    """
    viable = visits.where(~F.col("AppointmentStatus").isin(NOT_VIABLE)).select("PatientID").distinct()
    first_bill = first_per_key(billing_feed, "patient_id", "src_ord", ["invoice_id"])
    need = first_bill.join(viable, first_bill["patient_id"] == viable["PatientID"], "left_anti")
    inv = strip_ws(F.col("invoice_id"))
    p = F.col("patient_id")
    need = need.select(
        p.alias("PatientID"),
        F.col("src_ord").alias("_first_bill_ord"),
        inv.alias("_inv"),
        hash_bucket(hash_key("doctor:", p), n_doctors).alias("_dpos"),
    )
    docs = _nth_ids(doctors, "DoctorID").withColumnRenamed("_pos", "_dpos")
    need = need.join(docs, "_dpos").join(doctors.select("DoctorID", "FacilityID", "Specialization"), "DoctorID")
    invc = F.col("_inv")
    days_back = F.lit(90) + hash_bucket(F.concat(F.lit("retro:"), invc), 680)
    out = need.select(
        "_first_bill_ord",
        F.date_sub(_as_of(as_of), days_back.cast("int")).alias("AppointmentDate"),
        F.format_string(
            "%02d:%s",
            F.lit(9) + hash_bucket(F.concat(F.lit("time:"), invc), 8),
            F.when(hash_bucket(invc, 2) == 1, F.lit("30")).otherwise(F.lit("00")),
        ).alias("AppointmentTime"),
        "PatientID",
        "DoctorID",
        "FacilityID",
        visit_type("Specialization").alias("VisitType"),
        F.lit("Completed").alias("AppointmentStatus"),
        F.lit(CHANNEL_DEFAULT).alias("EncounterChannel"),
    )
    out = assign_dense_ids(out, "_first_bill_ord", "AppointmentID", start=first_new_id)
    return out.select(*APPOINTMENT_COLUMNS, "_first_bill_ord")
