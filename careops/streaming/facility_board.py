"""A board of counters per facility that follows the intake stream.

After each micro-batch the board is the one before it plus the counters of the
rows that the micro-batch added, so the warehouse is counted only once, at the
start. A micro-batch that is replayed starts from the same earlier board.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careops import DEFAULT_AS_OF
from careops.plans.intake import apply_intake_batch, batch_rows
from careops.streaming.intake import publish_epoch, read_epoch

Tables = dict[str, DataFrame]

COUNTERS = ["totalAppointments", "scheduledVisits", "completedVisits", "grossRevenue", "abnormalLabs"]


def facility_counters(rows: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Counters of the visits, invoices and lab results in ``rows``; a facility has up to one row per table."""
    upcoming = F.col("AppointmentDate") >= F.lit(str(as_of)).cast("date")
    wanted = {
        "Appointments": {
            "totalAppointments": F.count(F.lit(1)), "scheduledVisits": F.count_if(upcoming),
            "completedVisits": F.count_if(F.col("AppointmentStatus") == "Completed"),
        },
        "Invoices": {"grossRevenue": F.sum("TotalCharge")},
        "LabResults": {"abnormalLabs": F.count_if(F.col("ResultFlag").isin("Attention", "Critical"))},
    }
    parts = []
    for name, counters in wanted.items():
        if name in rows:
            columns = [counters.get(c, F.max(F.lit(0))).cast("long").alias(c) for c in COUNTERS]
            parts.append(rows[name].groupBy(F.col("FacilityID").alias("facility_id")).agg(*columns))
    return reduce(DataFrame.unionByName, parts)


def facility_board(facilities: DataFrame, counters: DataFrame) -> DataFrame:
    """One row per facility with its summed counters, 0 where there is nothing to count."""
    sums = counters.groupBy("facility_id").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    names = facilities.select(F.col("FacilityID").alias("facility_id"), F.col("FacilityName").alias("facility"))
    return names.join(sums, "facility_id", "left").select("facility_id", "facility", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTERS])


def start_facility_board(
    stream: DataFrame, base: Tables, log_root: str, output: str, checkpoint: str,
    as_of: str = DEFAULT_AS_OF, available_now: bool = True,
) -> StreamingQuery:
    """Apply every micro-batch of requests to the warehouse and then bring the board under ``output`` up to date."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, epoch = batch.sparkSession, int(batch_id)
        apply_intake_batch(base, batch, log_root, epoch, as_of)
        before = read_epoch(spark, output, before=epoch)
        known = facility_counters(base, as_of) if before is None else before.select("facility_id", *COUNTERS)
        added = facility_counters(batch_rows(spark, log_root, epoch), as_of)
        publish_epoch(facility_board(base["Facilities"], known.unionByName(added)), output, epoch)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
