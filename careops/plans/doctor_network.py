"""Which doctors hold the care of shared patients together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.session import materialize

Tables = dict[str, DataFrame]

#: Share of a doctor's score that comes from colleagues; the rest is the same for all.
PASSED_ON = 0.85
#: Scores are final once they change by less than this on average.
SETTLED = 1e-6


def doctor_referral_rank(wh: Tables, passed_on: float = PASSED_ON, settled: float = SETTLED) -> DataFrame:
    """A score per doctor that is high if high-scoring colleagues see the same patients; the mean is 1.

    Each doctor gives their score to their patients by completed visits, and each
    patient gives it on to their *other* doctors by visits. That is a walk over the
    graph of doctors who share patients, but pairs of doctors are never formed: what
    a patient gives on is the patient's sum less the doctor's own part. A pass
    costs the number of different (doctor, patient) pairs, however many doctors a
    patient has. Doctors who share no patient are not listed.
    """
    seen = wh["Appointments"].where("AppointmentStatus = 'Completed' and DoctorID is not null and PatientID is not null")
    seen = materialize(seen.groupBy("DoctorID", "PatientID").agg(F.count(F.lit(1)).alias("n")), "doctor_patients")
    totals = seen.groupBy("PatientID").agg(F.sum("n").alias("all"))
    shared = seen.join(totals, "PatientID").where("all > n").select("DoctorID", "PatientID", "n", (F.col("all") - F.col("n")).alias("elsewhere"))
    shared = materialize(shared, "shared_patients")
    doctors = materialize(
        shared.groupBy("DoctorID").agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("sharedPatients"), F.lit(1.0).alias("score")), "doctor_scores"
    )
    given = F.col("score") * F.col("n") / F.col("visits") / F.col("elsewhere")
    from_others = F.col("n") * (F.sum("given").over(Window.partitionBy("PatientID")) - F.col("given"))
    change = 1.0
    while change >= settled:
        parts = shared.join(doctors, "DoctorID").withColumn("given", given).select("DoctorID", from_others.alias("got"))
        got = parts.groupBy("DoctorID").agg((1 - passed_on + passed_on * F.sum("got")).alias("next"))
        step = materialize(doctors.join(got, "DoctorID"), "doctor_scores")
        change = step.agg(F.avg(F.abs(F.col("next") - F.col("score")))).first()[0] or 0.0
        doctors = step.select("DoctorID", "visits", "sharedPatients", F.col("next").alias("score"))
    names = wh["Doctors"].select("DoctorID", F.col("DoctorName").alias("doctor"), F.col("Specialization").alias("specialty"))
    return doctors.join(names, "DoctorID", "left").select(F.col("DoctorID").alias("doctorId"), "doctor", "specialty", "sharedPatients", "visits", "score")
