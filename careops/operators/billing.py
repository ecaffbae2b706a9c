"""Bill matching, invoices and invoice line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.hashing import hash_bucket
from careops.functions.numeric import round_half_even
from careops.functions.text import strip_ws
from careops.operators.keys import assign_dense_ids, positions_in_group
from careops.operators.visits import NOT_VIABLE
from careops.session import materialize

INVOICE_COLUMNS = [
    "InvoiceID", "AppointmentID", "PatientID", "InsuranceID", "FacilityID", "BillingStatus",
    "TotalCharge", "InsuranceCovered", "PatientResponsibility", "IssuedAt", "PaidAt",
]
LINE_COLUMNS = ["LineItemID", "InvoiceID", "ProcedureRecordID", "ChargeCategory", "ChargeDescription", "Amount"]

BILL_COLUMNS = ["src_ord", "InvoiceID", "PatientID", "items", "amount"]
VISIT_OF_BILL = ["AppointmentID", "AppointmentDate", "FacilityID"]

# Professional-fee weight as the exact double the allocation rule produces for
# each combination of optional lines (none, lab only, prescription only, both).
PROFESSIONAL_WEIGHT = {
    (False, False): 0.43999999999999995,
    (True, False): 0.32999999999999996,
    (False, True): 0.35,
    (True, True): 0.24,
}
FACILITY_WEIGHT = 0.18
PROCEDURE_WEIGHT = 0.38
DIAGNOSTICS_WEIGHT = 0.11
PHARMACY_WEIGHT = 0.09


#: Visits and bills of one patient that are still matched in one task.
CROWDED = 1 << 16


def _match_by_patient(visits: DataFrame, bills: DataFrame) -> DataFrame:
    """Bills with the visit at their hashed position, found by two passes over each patient's visits and bills.

    The first pass numbers the visits and tells each bill how many there are; the
    second brings each bill right behind its visit. Both need the rows dealt by
    patient, so every row is shuffled once.
    """
    rows = visits.withColumn("_is_bill", F.lit(False)).unionByName(bills.withColumn("_is_bill", F.lit(True)), allowMissingColumns=True)
    of_patient = Window.partitionBy("PatientID")
    in_order = of_patient.orderBy("_is_bill", "AppointmentDate", "AppointmentTime", "_part", "_ord")
    seen = F.count("AppointmentID").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = F.when(F.col("_seen") > 0, hash_bucket(F.concat(F.lit("invoice:"), F.col("InvoiceID")), F.col("_seen")))
    rows = rows.withColumn("_seen", seen).withColumn("_pos", F.when(F.col("_is_bill"), chosen).otherwise(F.col("_seen") - 1))
    behind = of_patient.orderBy("_pos", "_is_bill").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    visit = F.when(~F.col("_is_bill"), F.struct(*VISIT_OF_BILL))
    return rows.withColumn("_v", F.last(visit, ignorenulls=True).over(behind)).where("_is_bill").select(
        *BILL_COLUMNS, *[F.col(f"_v.{c}").alias(c) for c in VISIT_OF_BILL]
    )


def _match_by_position(visits: DataFrame, bills: DataFrame) -> DataFrame:
    """The same for patients with so many visits or bills that one task should not hold them all."""
    ranked = positions_in_group(visits, ["PatientID"], ["AppointmentDate", "AppointmentTime"], ["_part", "_ord"], "pos", None)
    sizes = visits.groupBy("PatientID").agg(F.count(F.lit(1)).alias("_n"))
    chosen = F.when(F.col("_n").isNotNull(), hash_bucket(F.concat(F.lit("invoice:"), F.col("InvoiceID")), F.col("_n")))
    placed = bills.join(sizes, "PatientID", "left").withColumn("pos", chosen)
    return placed.join(ranked, ["PatientID", "pos"], "left").select(*BILL_COLUMNS, *VISIT_OF_BILL)


def match_bills(billing_feed: DataFrame, visits: DataFrame, backfills: DataFrame, coverage: DataFrame) -> DataFrame:
    """Link every bill to one visit of its patient and to the patient's plan.

    Viable visits (not Cancelled or No Show) of feed visits and slots are put in
    order per patient by date, time, then insertion order; a bill takes the
    visit at position ``H('invoice:'+trimmed id, n)`` of its patient's n viable
    visits. Patients without one take their back-filled visit.

    Output: one row per bill with ``src_ord``, ``InvoiceID``, ``PatientID``,
    ``items``, ``amount``, the visit's ``AppointmentID``, ``AppointmentDate`` and
    ``FacilityID``, and the ``InsuranceID`` of the primary coverage.
    """
    viable = visits.where(~F.col("AppointmentStatus").isin(NOT_VIABLE)).select("PatientID", *VISIT_OF_BILL, "AppointmentTime", "_part", "_ord")
    # A patient has either viable visits or a back-filled one, which is then the only one to choose from.
    viable = viable.unionByName(backfills.select("PatientID", *VISIT_OF_BILL), allowMissingColumns=True).where("PatientID is not null")
    bills = billing_feed.select(
        "src_ord",
        strip_ws(F.col("invoice_id")).alias("InvoiceID"),
        F.col("patient_id").alias("PatientID"),
        "items",
        "amount",
    )
    rows_of = viable.select("PatientID").unionByName(bills.select("PatientID")).groupBy("PatientID").count()
    crowded = [(r["PatientID"],) for r in rows_of.where((F.col("count") > CROWDED) & F.col("PatientID").isNotNull()).collect()]
    if crowded:
        ids = F.broadcast(viable.sparkSession.createDataFrame(crowded, "PatientID long"))
        matched = _match_by_patient(viable.join(ids, "PatientID", "left_anti"), bills.join(ids, "PatientID", "left_anti"))
        matched = matched.unionByName(_match_by_position(viable.join(ids, "PatientID", "left_semi"), bills.join(ids, "PatientID", "left_semi")))
    else:
        matched = _match_by_patient(viable, bills)
    plan = coverage.where(F.col("IsPrimary")).select("PatientID", "InsuranceID")
    return matched.join(plan, "PatientID", "left").select(*BILL_COLUMNS, *VISIT_OF_BILL, "InsuranceID")


def build_invoices(matched: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Invoices: plan split, lifecycle status and dates.

    ``matched`` is the output of :func:`match_bills`.
    Covered = charge x plan rate rounded half to even; the patient owes the rest.
    Status is Pre-bill review for visits from the reporting date on, otherwise
    hashed (62% Settled, 16% Pending payer, 12% Patient balance, 10% Under
    review). Issued two days after the visit; Settled invoices are paid 10-39
    days after issue. Output keeps ``src_ord``.
    """
    as_of_d = F.lit(str(as_of)).cast("date")
    rates = plans.select(F.col("plan_id").alias("InsuranceID"), F.col("coverage_rate").alias("_rate"))
    inv = matched.where("AppointmentID is not null").withColumnRenamed("AppointmentDate", "_vdate")
    inv = inv.join(F.broadcast(rates), "InsuranceID", "left")
    iid = F.col("InvoiceID")
    h_status = hash_bucket(F.concat(F.lit("status:"), iid), 100)
    status = (
        F.when(F.col("_vdate") >= as_of_d, F.lit("Pre-bill review"))
        .when(h_status <= 61, F.lit("Settled"))
        .when(h_status <= 77, F.lit("Pending payer"))
        .when(h_status <= 89, F.lit("Patient balance"))
        .otherwise(F.lit("Under review"))
    )
    covered = round_half_even(F.col("amount").cast("double") * F.col("_rate"))
    issued = F.date_add("_vdate", 2)
    out = inv.select(
        "src_ord", "InvoiceID", "AppointmentID", "PatientID", "InsuranceID", "FacilityID",
        status.alias("BillingStatus"),
        F.col("amount").alias("TotalCharge"),
        covered.alias("InsuranceCovered"),
        issued.alias("IssuedAt"),
    )
    paid_after = F.lit(10) + hash_bucket(F.concat(F.lit("paid:"), iid), 30)
    return out.select(
        "*",
        (F.col("TotalCharge") - F.col("InsuranceCovered")).alias("PatientResponsibility"),
        F.when(F.col("BillingStatus") == "Settled", F.date_add("IssuedAt", paid_after.cast("int"))).alias("PaidAt"),
    ).select("src_ord", *INVOICE_COLUMNS)


def allocate_line_items(
    invoices: DataFrame, procedures: DataFrame, labs: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Split each invoice into 3-5 charge lines that sum exactly to its total.

    Lines: Facility fee, Physician services, the visit's first procedure, then a
    Diagnostic review if the visit has a lab result and Medication management
    if it has a prescription. Each amount is total x weight truncated; the last
    present line takes the remainder. ``invoices`` must keep ``src_ord``.
    """
    first_proc = procedures.groupBy("AppointmentID").agg(
        F.min_by(F.struct("ProcedureRecordID", "ProcedureName"), F.col("ProcedureRecordID")).alias("_p")
    ).select("AppointmentID", F.col("_p.ProcedureRecordID").alias("_proc_id"), F.col("_p.ProcedureName").alias("_proc_name"))
    has_lab = labs.select("AppointmentID").distinct().withColumn("_lab", F.lit(True))
    has_rx = prescriptions.select("AppointmentID").distinct().withColumn("_rx", F.lit(True))
    inv = (
        invoices.select("src_ord", "InvoiceID", "AppointmentID", "TotalCharge")
        .join(first_proc, "AppointmentID", "left")
        .join(has_lab, "AppointmentID", "left")
        .join(has_rx, "AppointmentID", "left")
        .withColumn("_lab", F.coalesce("_lab", F.lit(False)))
        .withColumn("_rx", F.coalesce("_rx", F.lit(False)))
        .withColumn("_n_lines", F.lit(3) + F.col("_lab").cast("int") + F.col("_rx").cast("int"))
    )
    # Bills are numbered before their lines are written out, which would make the shuffled rows several times as wide.
    numbered = assign_dense_ids(materialize(inv.drop("AppointmentID"), "charges"), "src_ord", "_first_line", start=1, weight_col="_n_lines")
    total = F.col("TotalCharge")
    lab, rx = F.col("_lab"), F.col("_rx")

    def part(weight) -> F.Column:
        return (total.cast("double") * weight).cast("long")

    prof_w = (
        F.when(lab & rx, F.lit(PROFESSIONAL_WEIGHT[(True, True)]))
        .when(lab, F.lit(PROFESSIONAL_WEIGHT[(True, False)]))
        .when(rx, F.lit(PROFESSIONAL_WEIGHT[(False, True)]))
        .otherwise(F.lit(PROFESSIONAL_WEIGHT[(False, False)]))
    )
    fac = part(F.lit(FACILITY_WEIGHT))
    prof = part(prof_w)
    proc = F.when(~lab & ~rx, total - fac - prof).otherwise(part(F.lit(PROCEDURE_WEIGHT)))
    diag = F.when(rx, part(F.lit(DIAGNOSTICS_WEIGHT))).otherwise(total - fac - prof - proc)
    pharm = total - fac - prof - proc - F.when(lab, diag).otherwise(F.lit(0))
    null_id = F.lit(None).cast("long")

    def line(present, cat, desc, proc_id, amount):
        return F.struct(
            present.alias("present"), F.lit(cat).alias("ChargeCategory"), desc.alias("ChargeDescription"),
            proc_id.alias("ProcedureRecordID"), amount.cast("long").alias("Amount"),
        )

    lines = F.array(
        line(F.lit(True), "Facility", F.lit("Facility fee"), null_id, fac),
        line(F.lit(True), "Professional", F.lit("Physician services"), null_id, prof),
        line(F.lit(True), "Procedure", F.col("_proc_name"), F.col("_proc_id"), proc),
        line(lab, "Diagnostics", F.lit("Diagnostic review"), null_id, diag),
        line(rx, "Pharmacy", F.lit("Medication management"), null_id, pharm),
    )
    present = F.filter(lines, lambda x: x["present"])
    exploded = numbered.select("InvoiceID", "_first_line", F.posexplode(present).alias("_i", "_l"))
    return exploded.select(
        (F.col("_first_line") + F.col("_i")).cast("long").alias("LineItemID"),
        "InvoiceID",
        F.col("_l.ProcedureRecordID").alias("ProcedureRecordID"),
        F.col("_l.ChargeCategory").alias("ChargeCategory"),
        F.col("_l.ChargeDescription").alias("ChargeDescription"),
        F.col("_l.Amount").alias("Amount"),
    )
