"""Raw feeds and catalogs, read with explicit schemas.

A feed keeps the extract's line order in ``src_ord`` (unique per feed); every
"first row" rule and every generated key follows it, never the physical file
order Spark happens to see.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from careops.session import materialize


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, StructType] = {
    "patient_feed": _schema(
        ("src_ord", LongType()), ("patient_id", LongType()), ("first_name", StringType()),
        ("last_name", StringType()), ("email", StringType()),
    ),
    "doctor_feed": _schema(
        ("src_ord", LongType()), ("doctor_id", LongType()), ("doctor_name", StringType()),
        ("specialization", StringType()),
    ),
    "appointment_feed": _schema(
        ("src_ord", LongType()), ("appointment_id", LongType()), ("visit_date", DateType()),
        ("visit_time", StringType()), ("patient_id", LongType()), ("doctor_id", LongType()),
    ),
    "procedure_feed": _schema(
        ("src_ord", LongType()), ("procedure_id", LongType()), ("procedure_name", StringType()),
        ("appointment_id", LongType()),
    ),
    "billing_feed": _schema(
        ("src_ord", LongType()), ("invoice_id", StringType()), ("patient_id", LongType()),
        ("items", StringType()), ("amount", LongType()),
    ),
}

REQUEST_FIELDS = [
    "first_name", "last_name", "facility_id", "specialty", "appointment_date",
    "appointment_time", "visit_type", "status", "insurance_id", "email", "date_of_birth",
    "sex", "city", "state_code", "procedure_name", "bill_amount", "medication_id",
    "lab_flag", "lab_test_name",
]

REQUEST_SCHEMA = _schema(
    ("src_ord", LongType()), ("submitted_at", TimestampNTZType()),
    *[(f, StringType()) for f in REQUEST_FIELDS],
)

CATALOG_SCHEMAS: dict[str, StructType] = {
    "facility_dim": _schema(
        ("facility_id", LongType()), ("facility_name", StringType()), ("facility_type", StringType()),
        ("city", StringType()), ("state_code", StringType()), ("region", StringType()),
        ("bed_capacity", LongType()),
    ),
    "plan_dim": _schema(
        ("plan_id", LongType()), ("payer_name", StringType()), ("plan_name", StringType()),
        ("plan_type", StringType()), ("coverage_rate", DoubleType()),
    ),
    "medication_dim": _schema(
        ("medication_id", LongType()), ("medication_name", StringType()), ("category", StringType()),
        ("form", StringType()), ("unit_cost", LongType()),
    ),
    "lab_test_dim": _schema(
        ("test_name", StringType()), ("panel", StringType()), ("position", LongType()),
        ("category", StringType()), ("unit", StringType()), ("low", DoubleType()),
        ("high", DoubleType()),
    ),
}


@dataclass
class Feeds:
    """The five raw feeds and four catalogs a warehouse build reads."""

    patient_feed: DataFrame
    doctor_feed: DataFrame
    appointment_feed: DataFrame
    procedure_feed: DataFrame
    billing_feed: DataFrame
    facility_dim: DataFrame
    plan_dim: DataFrame
    medication_dim: DataFrame
    lab_test_dim: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **frames: DataFrame) -> "Feeds":
        d = self.as_dict()
        d.update(frames)
        return Feeds(**d)


def table_path(root: str, name: str) -> str:
    path = os.path.join(root, f"{name}.parquet")
    return path if "://" in root or os.path.exists(path) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (or ``{root}/{name}``) with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """Read the five feeds and four catalogs stored as Parquet under ``root``."""
    frames = {n: read_table(spark, root, n, s) for n, s in {**FEED_SCHEMAS, **CATALOG_SCHEMAS}.items()}
    return Feeds(**frames)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the encounter intake submissions stored under ``root``."""
    return read_table(spark, root, "encounter_requests", REQUEST_SCHEMA)


# Header names used by the CSV extracts, per feed column.
EXTRACT_HEADERS: dict[str, dict[str, str]] = {
    "patient_feed": {"patient_id": "PatientID", "first_name": "firstname", "last_name": "lastname", "email": "email"},
    "doctor_feed": {"doctor_id": "DoctorID", "doctor_name": "DoctorName", "specialization": "Specialization"},
    "appointment_feed": {
        "appointment_id": "AppointmentID", "visit_date": "Date", "visit_time": "Time",
        "patient_id": "PatientID", "doctor_id": "DoctorID",
    },
    "procedure_feed": {"procedure_id": "ProcedureID", "procedure_name": "ProcedureName", "appointment_id": "AppointmentID"},
    "billing_feed": {"invoice_id": "InvoiceID", "patient_id": "PatientID", "items": "Items", "amount": "Amount"},
}


def read_raw_csv(
    spark: SparkSession, path: str, feed: str, headers: dict[str, str] | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a headered, quoted CSV extract as one of the five feeds.

    Columns are found by the extract's header names (``headers``, default
    :data:`EXTRACT_HEADERS`), falling back to the feed column name.

    Fields are read as text (doubled quotes unescaped, empty text kept as ''),
    cast to the feed schema by name, and numbered in file order: ``src_ord``
    follows the file name and the row's place in the file. The parsed rows are
    written once under the checkpoint folder. A row whose date, amount or id (but
    for the procedure code) is missing or malformed stops the import.

    A quoted field may hold line breaks, so one task reads a whole file; split
    large extracts into several files. With ``line_breaks=False`` no field may
    hold one, and Spark splits large files itself.
    """
    schema = FEED_SCHEMAS[feed]
    wanted = [f for f in schema.fields if f.name != "src_ord"]
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .csv(path)
    )
    names = headers or EXTRACT_HEADERS[feed]
    present = {c.lower() for c in raw.columns}
    cols = []
    for f in wanted:
        header = names.get(f.name, f.name)
        c = F.col(f"`{header if header.lower() in present else f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        elif f.name == "procedure_id":
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
        else:
            value = F.to_date(F.trim(c), "yyyy-MM-dd") if isinstance(f.dataType, DateType) else F.trim(c).cast(f.dataType)
            missing = F.raise_error(F.lit(f"{feed}: a row has no {header}")).cast(f.dataType)
            cols.append(F.coalesce(value, missing).alias(f.name))
    ordered = raw.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # A file split is read in order by one task, which numbers its rows without gaps.
    rows = materialize(ordered, feed)
    split = ["_file", "_block"]
    splits = rows.groupBy(*split).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select(*split, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = rows.join(starts, split).withColumn("src_ord", F.col("_mono") + F.col("_shift"))
    return numbered.select("src_ord", *[f.name for f in wanted])


def import_csv(spark: SparkSession, source: str, target: str) -> None:
    """Write the CSV extracts under ``source`` as the Parquet tables under ``target`` that all jobs read.

    ``source`` holds a file or folder per feed (``patient_feed.csv`` ...) and per
    catalog (``facility_dim.csv`` ..., with the catalog's own column names).
    """
    for name in FEED_SCHEMAS:
        read_raw_csv(spark, f"{source}/{name}.csv", name).write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    for name, schema in CATALOG_SCHEMAS.items():
        catalog = spark.read.schema(schema).options(header=True, enforceSchema=False, escape='"', mode="FAILFAST")
        catalog.csv(f"{source}/{name}.csv").write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
