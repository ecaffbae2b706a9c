"""Patients, their coverage, and doctors.

Feed rows are deduplicated first-row-wins in file order. Ids referenced by
visits or bills but missing from the feed get a reproducible placeholder so
every foreign key of the warehouse resolves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.hashing import hash_bucket, hash_key, hashed_date, pick
from careops.functions.rules import CITIES, FIRST_NAMES, LAST_NAMES, SEXES, facility_for_doctor
from careops.functions.text import strip_ws
from careops.operators.keys import assign_dense_ids, first_per_key

PATIENT_COLUMNS = ["PatientID", "FirstName", "LastName", "Email", "DateOfBirth", "Sex", "City", "StateCode"]
COVERAGE_COLUMNS = [
    "CoverageID", "PatientID", "InsuranceID", "MemberNumber", "GroupNumber",
    "EffectiveDate", "CoverageStatus", "IsPrimary",
]
DOCTOR_COLUMNS = ["DoctorID", "DoctorName", "Specialization", "DoctorContact", "FacilityID"]


def _text(c: str):
    """Feed text with edge whitespace removed; an absent value reads as ''."""
    return F.coalesce(strip_ws(F.col(c)), F.lit(""))


def missing_ids(parent_ids: DataFrame, *referencing: DataFrame) -> DataFrame:
    """Distinct non-null ids referenced by any of ``referencing`` but absent from ``parent_ids``.

    All inputs have a single column ``id``. Referencing rows are read before any
    dedup, so an id used only by a discarded repeat still counts.
    """
    refs = None
    for r in referencing:
        refs = r if refs is None else refs.unionByName(r)
    refs = refs.where(F.col("id").isNotNull()).distinct()
    return refs.join(parent_ids, on="id", how="left_anti")


def _demographics(df: DataFrame) -> DataFrame:
    pid = F.col("PatientID")
    return df.select(
        "*",
        pick(CITIES, hash_bucket(hash_key("city:", pid), len(CITIES))).alias("City"),
        F.lit("CA").alias("StateCode"),
        pick(SEXES, hash_bucket(hash_key("sex:", pid), len(SEXES))).alias("Sex"),
        hashed_date(hash_key("dob:", pid), 1946, 2008).alias("DateOfBirth"),
    )


def conform_patients(patient_feed: DataFrame, appointment_feed: DataFrame, billing_feed: DataFrame) -> DataFrame:
    """Patients: first feed row per id plus placeholders, with synthetic demographics.

    Output has the warehouse columns plus ``_is_feed`` and ``_first_ord`` (the
    first feed row's ``src_ord``, null for placeholders) for key assignment.
    """
    first = first_per_key(patient_feed, "patient_id", "src_ord", ["first_name", "last_name", "email"])
    feed = first.select(
        F.col("patient_id").alias("PatientID"),
        _text("first_name").alias("FirstName"),
        _text("last_name").alias("LastName"),
        _text("email").alias("Email"),
        F.lit(True).alias("_is_feed"),
        F.col("src_ord").alias("_first_ord"),
    )
    missing = missing_ids(
        patient_feed.select(F.col("patient_id").alias("id")),
        appointment_feed.select(F.col("patient_id").alias("id")),
        billing_feed.select(F.col("patient_id").alias("id")),
    )
    pid = F.col("id")
    first_name = pick(FIRST_NAMES, hash_bucket(hash_key("first:", pid), len(FIRST_NAMES)))
    last_name = pick(LAST_NAMES, hash_bucket(hash_key("last:", pid), len(LAST_NAMES)))
    placeholders = missing.select(
        pid.alias("PatientID"),
        first_name.alias("FirstName"),
        last_name.alias("LastName"),
        F.lower(F.concat(first_name, F.lit("."), last_name, pid.cast("string"), F.lit("@demo.local"))).alias("Email"),
        F.lit(False).alias("_is_feed"),
        F.lit(None).cast("long").alias("_first_ord"),
    )
    both = _demographics(feed.unionByName(placeholders))
    return both.select(*PATIENT_COLUMNS, "_is_feed", "_first_ord")


def assign_coverage(patients: DataFrame, plans: DataFrame) -> DataFrame:
    """One primary coverage row per patient.

    ``patients`` is the output of :func:`conform_patients`; ``plans`` is the
    plan catalog (``plan_id`` ...). The plan is the catalog entry at hashed
    position ``H('insurance:'+id, #plans)`` in plan_id order. CoverageIDs count
    from 1 over feed patients in first-row order, then placeholders by id.
    """
    plan_pos = plans.select(
        F.col("plan_id"), (F.row_number().over(Window.orderBy("plan_id")) - 1).alias("_plan_pos")
    )
    n_plans = plans.count()
    pid = F.col("PatientID")
    base = patients.select(
        "PatientID", "_is_feed", "_first_ord",
        hash_bucket(hash_key("insurance:", pid), n_plans).alias("_plan_pos"),
        F.format_string("MBR-%06d", pid).alias("MemberNumber"),
        F.concat(F.lit("GRP-"), (F.lit(1000) + hash_bucket(hash_key("group:", pid), 8000)).cast("string")).alias("GroupNumber"),
        hashed_date(hash_key("coverage:", pid), 2018, 2024).alias("EffectiveDate"),
        F.when(~F.col("_is_feed"), F.lit("Active"))
        .when(hash_bucket(hash_key("coverage-status:", pid), 10) == 0, F.lit("Pending Verification"))
        .otherwise(F.lit("Active")).alias("CoverageStatus"),
        F.lit(True).alias("IsPrimary"),
    )
    base = base.join(F.broadcast(plan_pos), on="_plan_pos", how="left").withColumnRenamed("plan_id", "InsuranceID")
    feed = base.where("_is_feed")
    n_feed = feed.count()
    feed = assign_dense_ids(feed, "_first_ord", "CoverageID", start=1)
    extra = assign_dense_ids(base.where(~F.col("_is_feed")), "PatientID", "CoverageID", start=n_feed + 1)
    return feed.unionByName(extra).select(*COVERAGE_COLUMNS)


def conform_doctors(doctor_feed: DataFrame, appointment_feed: DataFrame) -> DataFrame:
    """Doctors: first feed row per id plus placeholders, routed to a facility.

    A placeholder's specialty is item ``H('specialty:'+id, n)`` of the n sorted
    distinct trimmed specialties of every feed row. That vocabulary is small
    and does not grow with the data, so it is ranked in one window.
    """
    first = first_per_key(doctor_feed, "doctor_id", "src_ord", ["doctor_name", "specialization"])
    feed = first.select(
        F.col("doctor_id").alias("DoctorID"),
        _text("doctor_name").alias("DoctorName"),
        _text("specialization").alias("Specialization"),
    )
    missing = missing_ids(
        doctor_feed.select(F.col("doctor_id").alias("id")),
        appointment_feed.select(F.col("doctor_id").alias("id")),
    )
    vocab = doctor_feed.select(_text("specialization").alias("Specialization")).distinct()
    vocab = vocab.select(
        "Specialization", (F.row_number().over(Window.orderBy("Specialization")) - 1).alias("_spec_pos")
    )
    n_vocab = vocab.count()
    did = F.col("id")
    first_name = pick(FIRST_NAMES, hash_bucket(hash_key("first:", did), len(FIRST_NAMES)))
    last_name = pick(LAST_NAMES, hash_bucket(hash_key("last:", did), len(LAST_NAMES)))
    placeholders = missing.select(
        did.alias("DoctorID"),
        F.concat(first_name, F.lit(" "), last_name).alias("DoctorName"),
        hash_bucket(hash_key("specialty:", did), max(n_vocab, 1)).alias("_spec_pos"),
    )
    placeholders = placeholders.join(vocab, on="_spec_pos", how="left").drop("_spec_pos")
    both = feed.unionByName(placeholders)
    d = F.col("DoctorID")
    return both.select(
        "DoctorID",
        "DoctorName",
        "Specialization",
        F.format_string("(415) 55%d-%04d", F.pmod(d, F.lit(10)), d).alias("DoctorContact"),
        facility_for_doctor(F.col("Specialization"), d).alias("FacilityID"),
    )
