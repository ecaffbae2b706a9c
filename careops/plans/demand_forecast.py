"""Forecast of completed visits per facility and week, with a trial on the last half year.

The forecast is the mean of a number of recent weeks. How many, each facility's
own history decides: of several choices, that which would have forecast the half
year before best. Visits are counted per week first, so all else is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops import DEFAULT_AS_OF

Tables = dict[str, DataFrame]

#: Weeks forecast at once, and numbers of recent weeks to choose from.
HORIZON = 26
MEMORIES = (13, 26, 52, 104)


def _mean(end: int, memory: int) -> Column:
    """Mean weekly visits over the ``memory`` weeks up to week ``end``, or over as many as there have been."""
    weeks = F.greatest(F.lit(1), F.least(F.lit(memory), F.lit(end + 1) - F.col("first")))
    return F.sum(F.when(F.col("week").between(end - memory + 1, end), F.col("visits")).otherwise(0)) / F.any_value(weeks)


def visit_demand_forecast(wh: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Expected and actual completed visits of each facility for the weeks -25 to 26; week 1 starts at ``as_of``.

    Weeks after 0 are forecast from all weeks up to 0, the trial weeks -25 to 0 in
    the same way from the weeks up to -26. ``visits`` is null for weeks to come.
    """
    start = F.lit(str(as_of)).cast("date")
    done = wh["Appointments"].where((F.col("AppointmentStatus") == "Completed") & (F.col("AppointmentDate") < start))
    week = (F.floor(F.datediff("AppointmentDate", start) / 7) + 1).cast("long")
    counted = done.groupBy("FacilityID", week.alias("week")).agg(F.count(F.lit(1)).alias("visits"))
    first = counted.groupBy("FacilityID").agg(F.min("week").alias("first"))
    oldest = -2 * HORIZON - max(MEMORIES)
    places = wh["Facilities"].select("FacilityID", "FacilityName").join(first, "FacilityID", "left").withColumn("first", F.coalesce("first", F.lit(0)))
    weeks = places.withColumn("week", F.explode(F.sequence(F.lit(oldest), F.lit(HORIZON)).cast("array<long>"))).join(counted, ["FacilityID", "week"], "left")
    weeks = weeks.withColumn("visits", F.when(F.col("week") <= 0, F.coalesce("visits", F.lit(0))))

    ends = (-2 * HORIZON, -HORIZON, 0)
    means = weeks.groupBy("FacilityID").agg(*(_mean(end, m).alias(f"m{-end}_{m}") for end in ends for m in MEMORIES))
    judged = weeks.join(means, "FacilityID")
    for end in ends[1:]:  # how far each choice was off in the half year up to the week from which forecasts start
        within = F.col("week").between(end - HORIZON + 1, end)
        off = {m: F.sum(F.when(within, F.abs(F.col("visits") - F.col(f"m{HORIZON - end}_{m}")))) for m in MEMORIES}
        best = judged.groupBy("FacilityID").agg(F.least(*(F.struct(off[m].alias("off"), F.lit(-m).alias("memory")) for m in MEMORIES)).alias("best"))
        chosen = F.coalesce(*(F.when(F.col("best.memory") == -m, F.col(f"m{-end}_{m}")) for m in MEMORIES))
        judged = judged.join(best, "FacilityID").withColumn(f"from{-end}", chosen).drop("best")
    return judged.where(F.col("week") > -HORIZON).select(
        F.col("FacilityID").alias("facility_id"), "week", F.col("FacilityName").alias("facility"),
        F.date_add(start, (F.col("week").cast("int") - 1) * 7).alias("weekStart"), "visits",
        F.when(F.col("week") > 0, F.col("from0")).otherwise(F.col(f"from{HORIZON}")).alias("forecast"),
    )
