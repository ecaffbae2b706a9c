import os

import pytest
from pyspark.sql import functions as F

from careops.plans.patients import patient_journey, patient_summary, patient_timeline
from careops.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return warehouse_for(spark, os.path.join(data_root, "sf0.001")).tables


def test_journey_nests_the_cohort_views(spark, wh):
    ids = spark.createDataFrame([(100619,), (424242424,)], "id long")
    journeys = patient_journey(wh, ids).collect()
    known = {r["id"] for r in wh["Patients"].join(ids, wh["Patients"]["PatientID"] == ids["id"]).select("id").collect()}
    assert {j["patient"]["id"] for j in journeys} == known
    for j in journeys:
        pid = j["patient"]["id"]
        flat = [tuple(r)[1:] for r in patient_timeline(wh, ids).where(F.col("id") == pid).collect()]
        nested = [tuple(e) for e in j["timeline"]]
        assert nested == sorted(flat, key=lambda e: (-e[0].toordinal(), e[1], e[2], e[3], e[4]))
        assert tuple(j["summary"]) == tuple(patient_summary(wh, ids).where(F.col("id") == pid).first())[1:]


def test_journey_without_ids_covers_every_patient(wh):
    assert patient_journey(wh).count() == wh["Patients"].count()


def test_summary_of_a_cohort_reads_only_its_facts(spark, wh):
    everyone = {r["id"]: r for r in patient_summary(wh).collect()}
    chosen = sorted(everyone)[::40]
    cohort = patient_summary(wh, spark.createDataFrame([(i,) for i in chosen], "id long"))
    assert {r["id"]: r for r in cohort.collect()} == {i: everyone[i] for i in chosen}
    plan = cohort._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") >= 5


def test_unknown_ids_summarise_to_zeros(spark, wh):
    ids = spark.createDataFrame([(424242424,)], "id long")
    assert tuple(patient_summary(wh, ids).first()) == (424242424, 0, 0, 0, 0, 0)
