"""Data-quality audits: warehouse constraints, billing invariants, raw feed profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.text import strip_ws

# Primary key (first column) of every warehouse table.
PRIMARY_KEYS = {
    "Facilities": "FacilityID",
    "Patients": "PatientID",
    "Doctors": "DoctorID",
    "InsurancePlans": "InsuranceID",
    "PatientCoverage": "CoverageID",
    "Appointments": "AppointmentID",
    "MedicalProcedures": "ProcedureRecordID",
    "Medications": "MedicationID",
    "Prescriptions": "PrescriptionID",
    "LabResults": "LabResultID",
    "Invoices": "InvoiceID",
    "InvoiceLineItems": "LineItemID",
}

# The twenty foreign-key links: (child table, column, parent table).
FOREIGN_KEYS = [
    ("Doctors", "FacilityID", "Facilities"),
    ("PatientCoverage", "PatientID", "Patients"),
    ("PatientCoverage", "InsuranceID", "InsurancePlans"),
    ("Appointments", "PatientID", "Patients"),
    ("Appointments", "DoctorID", "Doctors"),
    ("Appointments", "FacilityID", "Facilities"),
    ("MedicalProcedures", "AppointmentID", "Appointments"),
    ("Prescriptions", "AppointmentID", "Appointments"),
    ("Prescriptions", "PatientID", "Patients"),
    ("Prescriptions", "DoctorID", "Doctors"),
    ("Prescriptions", "MedicationID", "Medications"),
    ("LabResults", "AppointmentID", "Appointments"),
    ("LabResults", "PatientID", "Patients"),
    ("LabResults", "FacilityID", "Facilities"),
    ("Invoices", "AppointmentID", "Appointments"),
    ("Invoices", "PatientID", "Patients"),
    ("Invoices", "InsuranceID", "InsurancePlans"),
    ("Invoices", "FacilityID", "Facilities"),
    ("InvoiceLineItems", "InvoiceID", "Invoices"),
    ("InvoiceLineItems", "ProcedureRecordID", "MedicalProcedures"),
]

# Columns allowed to be null.
NULLABLE = {
    ("Doctors", "DoctorContact"),
    ("MedicalProcedures", "SourceProcedureID"),
    ("Invoices", "PaidAt"),
    ("InvoiceLineItems", "ProcedureRecordID"),
}

#: Feed rows that one task sorts when rows are compared by their id; larger feeds are dealt to more tasks.
ROWS_IN_TASK = 500_000


def _runs(keys: DataFrame, own: int) -> DataFrame:
    """The column ``_k`` as runs of 64 consecutive whole numbers with a bit for each, or one by one if it holds text.

    Keys that lie together, as numbered ones do, leave a task as one row for each
    run. ``own`` is 1 for the keys of the table itself and 0 for references to them.
    """
    whole = keys.schema["_k"].dataType.typeName() in ("byte", "short", "integer", "long")
    k = F.col("_k").cast("long") if whole else F.col("_k")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), k.bitwiseAND(F.lit(63)).cast("int")) if whole else F.lit(1).cast("long")
    none = F.lit(0).cast("long")
    return keys.where(F.col("_k").isNotNull()).select(
        (F.shiftright(k, 6) if whole else k).alias("_run"), (bit if own else none).alias("_own"),
        (none if own else bit).alias("_ref"), F.lit(own).cast("long").alias("_n"),
    )


def _references(tables: dict[str, DataFrame], parent: str) -> list[tuple[str, DataFrame]]:
    """(rule, referring keys ``_k``) of each foreign key to ``parent``, in the type of its key."""
    kind = tables[parent].schema[PRIMARY_KEYS[parent]].dataType
    return [
        (f"fk:{child}.{col}", tables[child].where(F.col(col).isNotNull()).select(F.col(col).cast(kind).alias("_k")))
        for child, col, to in FOREIGN_KEYS if to == parent
    ]


def _tables_in_doubt(tables: dict[str, DataFrame]) -> dict[str, tuple[bool, bool]]:
    """For each table whether any of its keys repeats, and whether any reference to it finds no key."""
    found = []
    for t, pk in PRIMARY_KEYS.items():
        runs = _runs(tables[t].select(F.col(pk).alias("_k")), 1)
        for _, refs in _references(tables, t):
            runs = runs.unionByName(_runs(refs, 0))
        runs = runs.groupBy("_run").agg(F.bit_or("_own").alias("_own"), F.bit_or("_ref").alias("_ref"), F.sum("_n").alias("_n"))
        found.append(runs.agg(
            F.count_if(F.col("_n") > F.bit_count("_own")).alias("repeats"),
            F.count_if(F.col("_ref").bitwiseAND(F.bitwise_not("_own")) != 0).alias("orphans"),
        ).select(F.lit(t).alias("name"), "repeats", "orphans"))
    return {r["name"]: (r["repeats"] > 0, r["orphans"] > 0) for r in reduce(DataFrame.unionByName, found).collect()}


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule (``pk:T``, ``fk:T.C``, ``nn:T.C``) with its violation count.

    A first job looks at keys alone and finds the tables with any repeated key or
    dangling reference; only for those are the rows at fault counted by key. Nulls
    are counted where the rows lie. References are counted per foreign key and value
    first, so a doctor with a tenth of all visits is one row of the left-anti join
    that checks all foreign keys of a parent.
    """
    spark = next(iter(tables.values())).sparkSession
    doubt = _tables_in_doubt(tables)
    parts: list[DataFrame] = []
    for t, pk in PRIMARY_KEYS.items():
        df, (repeats, orphans) = tables[t], doubt[t]
        nn_cols = [c for c in df.columns if (t, c) not in NULLABLE]
        rules = {f"pk:{t}": F.count_if(F.col(pk).isNull())} | {f"nn:{t}.{c}": F.count_if(F.col(c).isNull()) for c in nn_cols}
        summary = df.agg(*[count.alias(f"_v{i}") for i, count in enumerate(rules.values())])
        pairs = ", ".join(f"'{rule}', `_v{i}`" for i, rule in enumerate(rules))
        parts.append(summary.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)"))
        if repeats:
            per_key = df.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            parts.append(per_key.agg(F.sum("_n").alias("violations")).select(F.lit(f"pk:{t}").alias("rule"), "violations"))
        refs = _references(tables, t)
        if refs:
            parts.append(spark.createDataFrame([(rule, 0) for rule, _ in refs], "rule string, violations long"))
        if orphans:
            keys = df.select(F.col(pk).alias("_k")).distinct()
            counted = reduce(DataFrame.unionByName, [r.select(F.lit(rule).alias("rule"), "_k") for rule, r in refs])
            counted = counted.groupBy("rule", "_k").agg(F.count(F.lit(1)).alias("_n"))
            parts.append(counted.join(keys, "_k", "left_anti").groupBy("rule").agg(F.sum("_n").alias("violations")))
    return reduce(DataFrame.unionByName, parts).groupBy("rule").agg(F.sum("violations").cast("long").alias("violations"))


def billing_reconciliation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of billing invariants: balanced lines, valid splits, no orphan lines."""
    per_inv = lines.groupBy("InvoiceID").agg(F.sum("Amount").alias("_line_sum"))
    inv = invoices.select("InvoiceID", "TotalCharge", "InsuranceCovered", "PatientResponsibility")
    joined = inv.join(per_inv, "InvoiceID", "left")
    inv_stats = joined.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("_line_sum").isNull() | (F.col("_line_sum") != F.col("TotalCharge"))).alias("unbalanced_invoices"),
        F.count_if(
            ((F.col("InsuranceCovered") + F.col("PatientResponsibility")) != F.col("TotalCharge"))
            | (F.col("InsuranceCovered") < 0)
            | (F.col("PatientResponsibility") < 0)
        ).alias("bad_splits"),
        F.coalesce(F.sum("TotalCharge"), F.lit(0)).alias("billed_total"),
    )
    orphan = lines.join(inv.select("InvoiceID"), "InvoiceID", "left_anti").agg(F.count(F.lit(1)).alias("orphan_lines"))
    line_stats = lines.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("Amount"), F.lit(0)).alias("line_total"))
    row = inv_stats.crossJoin(line_stats).crossJoin(orphan)
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in
          ["invoices", "lines", "unbalanced_invoices", "bad_splits", "orphan_lines", "billed_total", "line_total"]]
    )


def _repeat_stats(df: DataFrame, key) -> DataFrame:
    """rows, distinct non-null keys and rows whose key appeared on an earlier row.

    A key seen c times contributes c - 1 repeated rows, so no ordering is needed.
    """
    per_key = df.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    k = per_key.agg(F.count(F.lit(1)).alias("key_values"), F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_key_rows"))
    n = df.agg(F.count(F.lit(1)).alias("rows"))
    return n.crossJoin(k)


def raw_feed_profile(patient_feed, doctor_feed, appointment_feed, procedure_feed, billing_feed) -> DataFrame:
    """Row counts, repeated keys and orphan references of the five raw feeds."""
    pids = patient_feed.select(F.col("patient_id").alias("_pid")).distinct()
    dids = doctor_feed.select(F.col("doctor_id").alias("_did")).distinct()
    aids = appointment_feed.select(F.col("appointment_id").alias("_aid")).distinct()
    appt_orphans = (
        appointment_feed.select("src_ord", "patient_id", "doctor_id")
        .join(pids, F.col("patient_id") == F.col("_pid"), "left")
        .join(dids, F.col("doctor_id") == F.col("_did"), "left")
        .agg(F.count_if(F.col("_pid").isNull() | F.col("_did").isNull()).alias("orphan_rows"))
    )
    proc_orphans = procedure_feed.join(
        aids, procedure_feed["appointment_id"] == aids["_aid"], "left_anti"
    ).agg(F.count(F.lit(1)).alias("orphan_rows"))
    bill_orphans = billing_feed.join(
        pids, billing_feed["patient_id"] == pids["_pid"], "left_anti"
    ).agg(F.count(F.lit(1)).alias("orphan_rows"))
    zero = patient_feed.sparkSession.range(1).select(F.lit(0).cast("long").alias("orphan_rows"))
    specs = [
        ("patient_feed", patient_feed, F.col("patient_id"), zero),
        ("doctor_feed", doctor_feed, F.col("doctor_id"), zero),
        ("appointment_feed", appointment_feed, F.col("appointment_id"), appt_orphans),
        ("procedure_feed", procedure_feed, F.col("procedure_id"), proc_orphans),
        ("billing_feed", billing_feed, strip_ws(F.col("invoice_id")), bill_orphans),
    ]
    out = None
    for name, df, key, orphans in specs:
        row = _repeat_stats(df, key).crossJoin(orphans).select(
            F.lit(name).alias("feed"),
            *[F.col(c).cast("long").alias(c) for c in ["rows", "key_values", "repeated_key_rows", "orphan_rows"]],
        )
        out = row if out is None else out.unionByName(row)
    return out


def _dealt(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` with equal keys together, in as many partitions as ``count`` rows need."""
    return rows.repartition(1 + count // ROWS_IN_TASK, key)


def dropped_feed_rows(patient_feed, doctor_feed, appointment_feed, procedure_feed, slot_count: int = 24) -> DataFrame:
    """Feed rows the warehouse does not carry over, with the reason.

    'repeated_id': a later row of an id already seen (first row wins).
    'unknown_visit': a procedure row whose appointment id is neither in the
    appointment feed nor one of the ``slot_count`` schedule-slot ids that the
    build numbers after the largest feed id (procedures of those slots are
    carried over).

    A task needs the same memory however long the feeds are.
    """
    out = None
    for name, df, key in [
        ("patient_feed", patient_feed, "patient_id"),
        ("doctor_feed", doctor_feed, "doctor_id"),
        ("appointment_feed", appointment_feed, "appointment_id"),
    ]:
        rows = _dealt(df.select(key, "src_ord").where(F.col(key).isNotNull()), key, df.count())
        first = F.min("src_ord").over(Window.partitionBy(key).orderBy("src_ord"))
        rep = rows.withColumn("_first", first).where(F.col("src_ord") != F.col("_first"))
        rep = rep.select(F.lit(name).alias("feed"), "src_ord", F.lit("repeated_id").alias("reason"))
        out = rep if out is None else out.unionByName(rep)
    top, visits = appointment_feed.agg(F.max("appointment_id"), F.count("*")).first()
    top, count = top or 0, max(visits, procedure_feed.count())
    slot_ids = F.col("appointment_id").between(F.lit(top + 1), F.lit(top + slot_count))
    known = _dealt(appointment_feed.select("appointment_id"), "appointment_id", count)
    unknown = (
        _dealt(procedure_feed.select("appointment_id", "src_ord").where(~slot_ids | F.col("appointment_id").isNull()), "appointment_id", count)
        .join(known, "appointment_id", "left_anti")
        .select(F.lit("procedure_feed").alias("feed"), "src_ord", F.lit("unknown_visit").alias("reason"))
    )
    return out.unionByName(unknown)
