"""Episodes, paths, returns, clashes and forecasts on small made-up tables, against plain Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from careops import jobs
from careops.plans.demand_forecast import visit_demand_forecast

VISITS = "AppointmentID long, PatientID long, DoctorID long, FacilityID long, AppointmentDate date, AppointmentTime string, AppointmentStatus string"
DAY = dt.date(2026, 1, 1)


def small_warehouse(spark, visits, specialties, invoices=()):
    """``visits``: (patient, doctor, day, status); ``specialties``: one for each doctor."""
    rows = [(i, p, d, 1, DAY + dt.timedelta(days=day), "09:00", status) for i, (p, d, day, status) in enumerate(visits)]
    return {
        "Appointments": spark.createDataFrame(rows, VISITS),
        "Doctors": spark.createDataFrame([(i, f"Dr {i}", s) for i, s in enumerate(specialties)], "DoctorID long, DoctorName string, Specialization string"),
        "Facilities": spark.createDataFrame([(1, "North"), (2, "Idle")], "FacilityID long, FacilityName string"),
        "Patients": spark.createDataFrame([(p, f"P{p}", "Test") for p in {v[0] for v in visits}], "PatientID long, FirstName string, LastName string"),
        "Invoices": spark.createDataFrame(list(invoices), "AppointmentID long, TotalCharge long"),
    }


def follows(path, visits):
    left = iter(visits)
    return all(step in left for step in path)


def test_forecast_of_steady_growing_and_idle_facilities(spark, data_root):
    visits = [(1, 0, day, "Completed") for day in range(-700, 98) for _ in range(2)]
    rows = {(r.facility_id, r.week): r for r in visit_demand_forecast(small_warehouse(spark, visits, ["A"])).collect()}
    assert len(rows) == 2 * 52 and {week for _, week in rows} == set(range(-25, 27))
    assert all(rows[1, week].forecast == 14 and rows[2, week].forecast == 0 for week in range(-25, 27))
    assert rows[1, 0].visits == 14 and rows[2, 0].visits == 0 and rows[1, 1].visits is None
    assert rows[1, 1].weekStart == dt.date(2026, 4, 9) and rows[1, -25].weekStart == dt.date(2025, 10, 9)


def test_forecast_beats_the_half_year_before(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.visit_demand_forecast(spark, folder).collect()
    trial = {(r.facility_id, r.weekStart): r for r in rows if r.week <= 0}
    done = jobs.appointments_table(spark, folder).where("AppointmentStatus = 'Completed'").select("FacilityID", "AppointmentDate").collect()
    before = dict.fromkeys(trial, 0)
    for r in done:
        for start in {s for _, s in trial}:
            if 0 <= (r.AppointmentDate - start).days + 182 < 7:
                before[r.FacilityID, start] += 1
    assert sum(abs(r.forecast - r.visits) for r in trial.values()) <= sum(abs(before[k] - r.visits) for k, r in trial.items())
