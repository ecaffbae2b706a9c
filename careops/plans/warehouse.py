"""The warehouse build: five raw feeds and four catalogs to twelve tables.

Stages run in dependency order (patients, doctors, visits, slots, back-filled
visits, bill matching, procedures, prescriptions, labs, invoices, lines). Each
stage that later stages read more than once is written to the checkpoint
folder, so every plan stays a few joins deep and a lost executor re-reads a
finished stage instead of replaying the whole build.

Publishing writes all twelve tables to a fresh version folder, audits them,
and only then appends the version to the manifest; readers always take the
latest manifest entry, so they switch to a new build only once it is complete
and clean.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import uuid
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops import DEFAULT_AS_OF
from careops.operators.billing import INVOICE_COLUMNS, allocate_line_items, build_invoices, match_bills
from careops.operators.clinical import (
    PROCEDURE_COLUMNS,
    backfill_procedures,
    conform_procedures,
    derive_lab_results,
    derive_prescriptions,
)
from careops.operators.people import PATIENT_COLUMNS, assign_coverage, conform_doctors, conform_patients
from careops.operators.quality import constraint_audit
from careops.operators.visits import APPOINTMENT_COLUMNS, backfill_visits, conform_visits, schedule_slots
from careops.session import COMPRESSION, checkpoint_root, materialize, read_if_written
from careops.sources.feeds import CATALOG_SCHEMAS, FEED_SCHEMAS, Feeds, read_feeds

TABLE_NAMES = [
    "Facilities", "Patients", "Doctors", "InsurancePlans", "PatientCoverage", "Appointments",
    "MedicalProcedures", "Medications", "Prescriptions", "LabResults", "Invoices", "InvoiceLineItems",
]

SLOT_COUNT = 24


def catalog_tables(feeds: Feeds) -> dict[str, DataFrame]:
    """The three catalog tables, renamed to warehouse columns."""
    f = feeds.facility_dim.select(
        F.col("facility_id").alias("FacilityID"), F.col("facility_name").alias("FacilityName"),
        F.col("facility_type").alias("FacilityType"), F.col("city").alias("City"),
        F.col("state_code").alias("StateCode"), F.col("region").alias("Region"),
        F.col("bed_capacity").alias("BedCapacity"),
    )
    p = feeds.plan_dim.select(
        F.col("plan_id").alias("InsuranceID"), F.col("payer_name").alias("PayerName"),
        F.col("plan_name").alias("PlanName"), F.col("plan_type").alias("PlanType"),
        F.col("coverage_rate").alias("CoverageRate"),
    )
    m = feeds.medication_dim.select(
        F.col("medication_id").alias("MedicationID"), F.col("medication_name").alias("MedicationName"),
        F.col("category").alias("Category"), F.col("form").alias("Form"), F.col("unit_cost").alias("UnitCost"),
    )
    return {"Facilities": f, "InsurancePlans": p, "Medications": m}


@dataclass
class Warehouse:
    """The twelve warehouse tables plus the build's intermediate stages; ``folder`` is where they were published, if they were."""

    tables: dict[str, DataFrame]
    stages: dict[str, DataFrame] = field(default_factory=dict)
    as_of: str = DEFAULT_AS_OF
    written: dict[str, str] = field(default_factory=dict)
    folder: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_warehouse(
    feeds: Feeds,
    as_of: str | dt.date = DEFAULT_AS_OF,
    stage_root: str | None = None,
    table_root: str | None = None,
) -> Warehouse:
    """Run every stage of the build and return the warehouse (stages materialised).

    With ``table_root`` (the version folder a publish will use), stages that
    already have a final table's exact shape are written there directly, so
    publishing does not copy them again.
    """
    spark = feeds.patient_feed.sparkSession
    root = stage_root or "/".join([checkpoint_root(spark), "careops", "build", uuid.uuid4().hex])
    written: dict[str, str] = {}

    def stage(df: DataFrame, name: str, table: str | None = None) -> DataFrame:
        if table and table_root:
            path = f"{table_root}/{table}"
            if table in SORT_ON_WRITE:
                df = df.sortWithinPartitions(SORT_ON_WRITE[table])
            written[table] = path
            return materialize(df, name, path)
        return materialize(df, name, f"{root}/{name}")

    as_of = str(as_of)
    patients = stage(conform_patients(feeds.patient_feed, feeds.appointment_feed, feeds.billing_feed), "patients")
    coverage = stage(assign_coverage(patients, feeds.plan_dim), "coverage", "PatientCoverage")
    doctors = stage(conform_doctors(feeds.doctor_feed, feeds.appointment_feed), "doctors", "Doctors")
    feed_visits = stage(conform_visits(feeds.appointment_feed, doctors, as_of), "feed_visits")

    stats = feed_visits.agg(F.max("AppointmentID").alias("max_id")).first()
    max_feed_id = int(stats["max_id"] or 0)
    n_patients = patients.count()
    n_doctors = doctors.count()
    o_range = spark.range(1, SLOT_COUNT + 1).select(F.col("id").alias("o"))
    slots = stage(
        schedule_slots(o_range, patients, doctors, max_feed_id, as_of, n_patients, n_doctors), "schedule_slots"
    )
    visits = feed_visits.unionByName(slots)
    backfills = stage(
        backfill_visits(feeds.billing_feed, visits, doctors, max_feed_id + SLOT_COUNT + 1, as_of, n_doctors),
        "backfill_visits",
    )
    matched = stage(match_bills(feeds.billing_feed, visits, backfills, coverage), "invoice_matching")
    feed_procs = stage(conform_procedures(feeds.procedure_feed, visits.select("AppointmentID")), "feed_procedures")
    n_feed_procs = feed_procs.count()
    back_procs = stage(backfill_procedures(matched, feed_procs, n_feed_procs + 1), "backfill_procedures")

    appointments = visits.select(*APPOINTMENT_COLUMNS).unionByName(backfills.select(*APPOINTMENT_COLUMNS))
    procedures = feed_procs.unionByName(back_procs).select(*PROCEDURE_COLUMNS)
    rx = stage(derive_prescriptions(visits, as_of), "prescriptions", "Prescriptions")
    labs = stage(derive_lab_results(feed_visits, feeds.lab_test_dim, as_of), "lab_results", "LabResults")
    invoices = stage(build_invoices(matched, feeds.plan_dim, as_of), "invoices")
    lines = stage(allocate_line_items(invoices, procedures, labs, rx), "invoice_line_items", "InvoiceLineItems")

    tables = {
        **catalog_tables(feeds),
        "Patients": patients.select(*PATIENT_COLUMNS),
        "PatientCoverage": coverage,
        "Doctors": doctors,
        "Appointments": appointments,
        "MedicalProcedures": procedures,
        "Prescriptions": rx,
        "LabResults": labs,
        "Invoices": invoices.select(*INVOICE_COLUMNS),
        "InvoiceLineItems": lines,
    }
    stages = {
        "feed_visits": feed_visits.select(*APPOINTMENT_COLUMNS),
        "schedule_slots": slots.select(*APPOINTMENT_COLUMNS),
        "backfill_visits": backfills.select(*APPOINTMENT_COLUMNS),
        "invoice_matching": matched.select("InvoiceID", "AppointmentID"),
        "feed_procedures": feed_procs,
        "backfill_procedures": back_procs,
        "invoices_with_order": invoices,
    }
    return Warehouse(tables=tables, stages=stages, as_of=as_of, written=written)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for the twelve tables, as one small union of counts."""
    out = None
    for name in TABLE_NAMES:
        row = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        out = row if out is None else out.unionByName(row)
    return out


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, text_length): rows and characters in all string columns of the twelve tables."""
    out = None
    for name in TABLE_NAMES:
        texts = [F.coalesce(F.length(c), F.lit(0)).cast("long") for c, kind in tables[name].dtypes if kind == "string"]
        length = sum(texts, F.lit(0).cast("long"))
        row = tables[name].agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(length), F.lit(0)).alias("text_length"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "text_length")
        out = row if out is None else out.unionByName(row)
    return out


class AuditFailed(RuntimeError):
    """Raised when a build breaks a warehouse constraint; nothing is published."""


MANIFEST = "_manifest"

# Facts are written sorted by their date inside each file, so Parquet row-group
# statistics let date filters (upcoming visits, a month of invoices) skip data.
SORT_ON_WRITE = {
    "Appointments": "AppointmentDate",
    "Invoices": "IssuedAt",
    "LabResults": "CollectedAt",
    "Prescriptions": "StartDate",
}


def new_version() -> str:
    """A fresh version id; ids sort in creation order."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_warehouse(wh: Warehouse, root: str, version: str | None = None, audit: bool = True) -> Warehouse:
    """Write all twelve tables as a new version under ``root`` and publish it.

    The tables go to ``root/v=<version>/<Table>``; the constraint audit runs
    on the written copies; only if every count is 0 is the version appended to
    ``root/_manifest``. Readers (:func:`load_published`) pick the newest
    manifest entry, so they never see a partial or failing build.
    """
    spark = next(iter(wh.tables.values())).sparkSession
    version = version or new_version()
    base = f"{root.rstrip('/')}/v={version}"
    for name in TABLE_NAMES:
        if wh.written.get(name) == f"{base}/{name}":
            continue  # the build already wrote this table here
        df = wh.tables[name]
        if name in SORT_ON_WRITE:
            df = df.sortWithinPartitions(SORT_ON_WRITE[name])
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(f"{base}/{name}")
    written = {name: spark.read.parquet(f"{base}/{name}") for name in TABLE_NAMES}
    if audit:
        bad = constraint_audit(written).where(F.col("violations") > 0).collect()
        if bad:
            raise AuditFailed("; ".join(f"{r['rule']}={r['violations']}" for r in bad))
    entry = spark.createDataFrame([(version, wh.as_of, int(time.time()))], "version string, as_of string, published_at long")
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}")
    return Warehouse(tables=written, stages=wh.stages, as_of=wh.as_of, folder=base)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None."""
    m = read_if_written(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if m is None:
        return None
    row = m.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def load_published(spark: SparkSession, root: str, version: str | None = None) -> Warehouse:
    """Read the twelve tables of the newest (or a given) published version."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    base = f"{root.rstrip('/')}/v={version}"
    tables = {name: spark.read.parquet(f"{base}/{name}") for name in TABLE_NAMES}
    return Warehouse(tables=tables, folder=base)


@cache
def _code_digest() -> str:
    """Digest of this library's source, so a changed library never reuses an old build."""
    h = hashlib.sha1()
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in sorted(os.walk(pkg)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode() + f.read())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the place, size and time of each feed and catalog under ``path``, in any store that Spark reads.

    It asks once for each table and never for the files of a table, so its cost
    does not grow with the input. A table that is a folder carries the time of its
    last change only in local and HDFS folders; elsewhere, and after a change
    deep inside a folder, rebuild the warehouse to take in new rows.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dated_folders = store.getUri().getScheme() in ("file", "hdfs")
    found = [str(store.makeQualified(folder))]
    for name in (*FEED_SCHEMAS, *CATALOG_SCHEMAS, "encounter_requests"):
        table = hadoop.Path(folder, f"{name}.parquet")
        if store.exists(table):
            status = store.getFileStatus(table)
            found.append(f"{name}:{status.getLen()}:{status.getModificationTime() if status.isFile() or dated_folders else ''}")
    return hashlib.sha1("\n".join(found).encode()).hexdigest()


def _fingerprint(spark: SparkSession, path: str, as_of: str) -> str:
    return hashlib.sha1(f"{input_fingerprint(spark, path)}|{as_of}|{_code_digest()}".encode()).hexdigest()[:16]


_SESSION_BUILDS: dict[tuple, Warehouse] = {}
STAGE_NAMES = [
    "feed_visits", "schedule_slots", "backfill_visits", "invoice_matching",
    "feed_procedures", "backfill_procedures", "invoices",
]


def warehouse_for(spark: SparkSession, feeds_path: str, as_of: str = DEFAULT_AS_OF, rebuild: bool = False) -> Warehouse:
    """The warehouse built from the feeds under ``feeds_path``, built once per input, or anew with ``rebuild``.

    Reports call this: the first caller builds and publishes; later callers in
    the session (or any session sharing the checkpoint folder) reuse the
    newest published version for the same input, reporting date and library
    code. Each build writes its stages inside its own version folder, so two
    sessions building at once never write to the same place.
    """
    digest = _fingerprint(spark, feeds_path, str(as_of))
    key = (id(spark), digest)
    if key in _SESSION_BUILDS and not rebuild:
        return _SESSION_BUILDS[key]
    root = "/".join([checkpoint_root(spark), "careops", "warehouse", digest, "published"])
    version = None if rebuild else latest_version(spark, root)
    if version is not None:
        wh = load_published(spark, root, version)
        stage_root = f"{root}/v={version}/_stages"
        wh.stages = _stage_views({name: spark.read.parquet(f"{stage_root}/{name}") for name in STAGE_NAMES})
        wh.as_of = str(as_of)
    else:
        version = new_version()
        built = build_warehouse(
            read_feeds(spark, feeds_path), as_of,
            stage_root=f"{root}/v={version}/_stages", table_root=f"{root}/v={version}",
        )
        wh = publish_warehouse(built, root, version=version)
    _SESSION_BUILDS[key] = wh
    return wh


def _stage_views(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "feed_visits": raw["feed_visits"].select(*APPOINTMENT_COLUMNS),
        "schedule_slots": raw["schedule_slots"].select(*APPOINTMENT_COLUMNS),
        "backfill_visits": raw["backfill_visits"].select(*APPOINTMENT_COLUMNS),
        "invoice_matching": raw["invoice_matching"].select("InvoiceID", "AppointmentID"),
        "feed_procedures": raw["feed_procedures"],
        "backfill_procedures": raw["backfill_procedures"],
        "invoices_with_order": raw["invoices"],
    }
