"""Procedures, prescriptions and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.hashing import hash_bucket, hash_key, pick
from careops.functions.numeric import round2
from careops.functions.rules import DOSAGES, FREQUENCIES, acuity_level, drug_pool, lab_panel, procedure_family
from careops.functions.text import strip_ws
from careops.operators.keys import assign_dense_ids
from careops.session import materialize

PROCEDURE_COLUMNS = [
    "ProcedureRecordID", "SourceProcedureID", "ProcedureName", "AppointmentID",
    "ProcedureFamily", "AcuityLevel",
]
PRESCRIPTION_COLUMNS = [
    "PrescriptionID", "AppointmentID", "PatientID", "DoctorID", "MedicationID", "Dosage",
    "Frequency", "DurationDays", "StartDate", "EndDate", "PrescriptionStatus",
]
LAB_COLUMNS = [
    "LabResultID", "AppointmentID", "PatientID", "FacilityID", "TestName", "Category",
    "ResultValue", "Unit", "ReferenceRange", "ResultFlag", "CollectedAt", "ResultStatus",
]


def classify_procedure(df: DataFrame, name_col: str = "ProcedureName") -> DataFrame:
    return df.withColumn("ProcedureFamily", procedure_family(name_col)).withColumn(
        "AcuityLevel", acuity_level(name_col)
    )


def conform_procedures(procedure_feed: DataFrame, visit_ids: DataFrame) -> DataFrame:
    """Feed procedures whose visit exists (``visit_ids.AppointmentID``), numbered by src_ord.

    Exact repeated rows are kept: the procedure id is a code, not a row key.
    """
    # Few procedures lack their visit. Looking for their ids first leaves the other columns where they are.
    visits = visit_ids.select(F.col("AppointmentID").alias("appointment_id"))
    unknown = procedure_feed.select("appointment_id").distinct().join(visits, "appointment_id", "left_anti")
    known = procedure_feed.where("appointment_id is not null").join(materialize(unknown, "unknown_visits"), "appointment_id", "left_anti")
    p = known.select(
        "src_ord",
        F.col("procedure_id").alias("SourceProcedureID"),
        F.coalesce(strip_ws(F.col("procedure_name")), F.lit("")).alias("ProcedureName"),
        F.col("appointment_id").alias("AppointmentID"),
    )
    p = assign_dense_ids(p, "src_ord", "ProcedureRecordID", start=1)
    return classify_procedure(p).select(*PROCEDURE_COLUMNS)


def backfill_procedures(matched_bills: DataFrame, procedures: DataFrame, first_new_id: int) -> DataFrame:
    """A procedure for every billed visit without one, named after its first bill's items.

    ``matched_bills`` has ``src_ord``, ``AppointmentID`` and ``items``. Ids count
    from ``first_new_id`` in order of the first bill.
    """
    from careops.operators.keys import first_per_key

    first = first_per_key(matched_bills, "AppointmentID", "src_ord", ["items"])
    need = first.join(procedures.select("AppointmentID"), "AppointmentID", "left_anti")
    p = need.select(
        F.col("src_ord").alias("_first_bill_ord"),
        F.lit(None).cast("long").alias("SourceProcedureID"),
        F.coalesce(strip_ws(F.col("items")), F.lit("")).alias("ProcedureName"),
        "AppointmentID",
    )
    p = assign_dense_ids(p, "_first_bill_ord", "ProcedureRecordID", start=first_new_id)
    return classify_procedure(p).select(*PROCEDURE_COLUMNS)


def _visit_order(visits: DataFrame, feed_count: int) -> DataFrame:
    """Number visits in insertion order: feed visits by first src_ord, then slots by o."""
    feed = assign_dense_ids(visits.where(F.col("_part") == 0), "_ord", "_seq", start=1)
    slots = assign_dense_ids(visits.where(F.col("_part") == 1), "_ord", "_seq", start=feed_count + 1)
    return feed.unionByName(slots)


def derive_prescriptions(visits: DataFrame, as_of) -> DataFrame:
    """Synthetic prescriptions for a hash-chosen 63% of feed visits and slots.

    ``visits`` carry ``_part`` (0 feed, 1 slot), ``_ord`` and ``_spec``. Kept: Completed,
    Confirmed or Scheduled visits with ``H('rx:'+id,100) <= 62``. The drug is
    drawn from the specialty's pool; dose, frequency and duration are hashed.
    """
    aid = F.col("AppointmentID")
    chosen = visits.where(
        F.col("AppointmentStatus").isin("Completed", "Confirmed", "Scheduled")
        & (hash_bucket(hash_key("rx:", aid), 100) <= 62)
    )
    pool = drug_pool("_spec")
    drug = pool[hash_bucket(hash_key("med:", aid), F.size(pool)).cast("int")].cast("long")
    chosen = materialize(
        chosen.select("_part", "_ord", "AppointmentID", "PatientID", "DoctorID", drug.alias("MedicationID"), F.col("AppointmentDate").alias("StartDate")),
        "prescribed",
    )
    n_feed = chosen.where(F.col("_part") == 0).count()
    # What follows from the visit alone is added after the numbering, so that it is not shuffled.
    duration = F.lit(7) + hash_bucket(hash_key("duration:", aid), 24)
    as_of_d = F.lit(str(as_of)).cast("date")
    rx = _visit_order(chosen, n_feed).select(
        F.col("_seq").alias("PrescriptionID"), "AppointmentID", "PatientID", "DoctorID", "MedicationID",
        pick(DOSAGES, hash_bucket(hash_key("dosage:", aid), len(DOSAGES))).alias("Dosage"),
        pick(FREQUENCIES, hash_bucket(hash_key("freq:", aid), len(FREQUENCIES))).alias("Frequency"),
        duration.cast("long").alias("DurationDays"),
        "StartDate",
        F.date_add("StartDate", duration.cast("int")).alias("EndDate"),
    )
    rx = rx.withColumn(
        "PrescriptionStatus",
        F.when(F.col("StartDate") >= as_of_d, F.lit("Planned"))
        .when(F.col("EndDate") >= as_of_d, F.lit("Active"))
        .otherwise(F.lit("Completed")),
    )
    return rx.select(*PRESCRIPTION_COLUMNS)


def derive_lab_results(visits: DataFrame, lab_tests: DataFrame, as_of) -> DataFrame:
    """Synthetic lab results for a hash-chosen 59% of completed past feed visits.

    The test comes from the specialty's panel (one of two positions), the flag
    from a hash (8% Critical, 20% Attention), and the value is placed inside,
    below or above the test's reference range accordingly, then rounded to two
    decimals.
    """
    aid = F.col("AppointmentID")
    as_of_d = F.lit(str(as_of)).cast("date")
    chosen = visits.where(
        (F.col("_part") == 0)
        & (F.col("AppointmentStatus") == "Completed")
        & (F.col("AppointmentDate") <= as_of_d)
        & (hash_bucket(hash_key("lab:", aid), 100) <= 58)
    )
    chosen = chosen.select(
        "_ord", "AppointmentID", "PatientID", "FacilityID", "AppointmentDate", "AppointmentTime",
        lab_panel("_spec").alias("panel"),
        hash_bucket(hash_key("lab-template:", aid), 2).alias("position"),
    )
    tests = lab_tests.select("panel", "position", "test_name", "category", "unit", "low", "high")
    t = chosen.join(F.broadcast(tests), ["panel", "position"], "inner")
    h_flag = hash_bucket(hash_key("lab-flag:", aid), 100)
    flag = F.when(h_flag <= 7, F.lit("Critical")).when(h_flag <= 27, F.lit("Attention")).otherwise(F.lit("Normal"))
    test_key = F.concat(aid.cast("string"), F.lit(":"), F.col("test_name"))
    u = hash_bucket(F.concat(F.lit("value:"), test_key), 1000) / F.lit(1000.0)
    low, high = F.col("low"), F.col("high")
    span = F.when(high == low, F.greatest(high, F.lit(1.0))).otherwise(high - low)
    toward_low = hash_bucket(F.concat(F.lit("direction:"), test_key), 2) == 0
    value = (
        F.when(F.col("ResultFlag") == "Normal", low + span * (F.lit(0.2) + F.col("_u") * F.lit(0.6)))
        .when((F.col("ResultFlag") == "Attention") & F.col("_low_side"), low - span * (F.lit(0.1) + F.col("_u") * F.lit(0.25)))
        .when(F.col("ResultFlag") == "Attention", high + span * (F.lit(0.1) + F.col("_u") * F.lit(0.35)))
        .otherwise(high + span * (F.lit(0.45) + F.col("_u") * F.lit(0.6)))
    )
    labs = t.select("*", flag.alias("ResultFlag"), u.alias("_u"), toward_low.alias("_low_side"))
    labs = labs.select(
        "_ord", "AppointmentID", "PatientID", "FacilityID",
        F.col("test_name").alias("TestName"),
        F.col("category").alias("Category"),
        round2(value).alias("ResultValue"),
        F.col("unit").alias("Unit"),
        F.concat(low.cast("string"), F.lit("-"), high.cast("string"), F.lit(" "), F.col("unit")).alias("ReferenceRange"),
        "ResultFlag",
        F.to_timestamp_ntz(
            F.concat(F.date_format("AppointmentDate", "yyyy-MM-dd"), F.lit(" "), F.col("AppointmentTime")),
            F.lit("yyyy-MM-dd HH:mm"),
        ).alias("CollectedAt"),
        F.lit("Final").alias("ResultStatus"),
    )
    labs = assign_dense_ids(labs, "_ord", "LabResultID", start=1)
    return labs.select(*LAB_COLUMNS)
