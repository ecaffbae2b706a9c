"""Approximate aggregates for large-scale views.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile
summaries) that Spark builds per partition and merges, so a payer or specialty
holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


def approx_distinct_patients_by_specialty(wh: Tables, lg_config_k: int = 14) -> DataFrame:
    """Exact visit count and estimated distinct patients per doctor specialty.

    Each doctor's visits are summarised into a HyperLogLog sketch (built
    per partition and merged), the small per-doctor table meets the doctor
    list, and sketches are unioned per specialty. ``lg_config_k`` = 14 gives
    about 0.8% relative error, well inside 5%.
    """
    per_doc = wh["Appointments"].groupBy("DoctorID").agg(
        F.count(F.lit(1)).alias("_n"),
        F.hll_sketch_agg("PatientID", lg_config_k).alias("_sketch"),
    )
    docs = wh["Doctors"].select("DoctorID", "Specialization")
    per_spec = per_doc.join(docs, "DoctorID").groupBy("Specialization").agg(
        F.sum("_n").cast("long").alias("visits"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).cast("double").alias("approx_patients"),
    )
    return per_spec.select(F.col("Specialization").alias("specialty"), "visits", "approx_patients").orderBy("specialty")


def invoice_charge_quantiles(wh: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per payer name.

    ``percentile_approx`` returns actual charges whose rank is within
    n / ``accuracy`` of the target rank.
    """
    plans = F.broadcast(wh["InsurancePlans"].select("InsuranceID", F.col("PayerName").alias("payer")))
    inv = wh["Invoices"].select("InsuranceID", "TotalCharge").join(plans, "InsuranceID")
    q = inv.groupBy("payer").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.percentile_approx("TotalCharge", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "payer", "invoices",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    ).orderBy("payer")
