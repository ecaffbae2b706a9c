"""Doctor scores against the same walk over all pairs of doctors, on made-up visits."""

import random

import numpy as np
import pytest

from careops.plans.doctor_network import doctor_referral_rank

VISITS = "PatientID long, DoctorID long, AppointmentStatus string"


def ranked(spark, visits, doctors=12):
    names = [(i, f"Dr {i}", "A") for i in range(doctors)]
    wh = {"Appointments": spark.createDataFrame(visits, VISITS), "Doctors": spark.createDataFrame(names, "DoctorID long, DoctorName string, Specialization string")}
    return {r.doctorId: r for r in doctor_referral_rank(wh).collect()}


def test_equals_the_walk_over_pairs_of_doctors(spark):
    draw = random.Random(5)
    done = [(draw.randrange(25), min(draw.randrange(12), draw.randrange(12)), "Completed") for _ in range(140)]
    done += [(99, 11, "Completed"), (None, 3, "Completed"), (7, None, "Completed")]
    counts = np.zeros((100, 12))
    for patient, doctor, _ in done:
        if patient is not None and doctor is not None:
            counts[patient, doctor] += 1
    step = np.zeros((12, 12))
    for own in counts:
        for a in range(12):
            for b in range(12):
                if a != b and own[a] and own[b]:
                    step[a, b] += own[a] * own[b] / (own.sum() - own[a])
    listed = step.sum(axis=1) > 0
    step = step[listed][:, listed]
    step /= step.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(len(step)) - 0.85 * step.T, np.full(len(step), 0.15))
    found = ranked(spark, done + [(1, 2, "Cancelled")] * 50)
    assert sorted(found) == list(np.flatnonzero(listed))
    assert [found[i].score for i in sorted(found)] == pytest.approx(list(expected), abs=1e-4)


def test_doctors_without_shared_patients_are_not_listed(spark):
    assert ranked(spark, [(1, 0, "Completed"), (1, 0, "Completed"), (2, 1, "Completed"), (2, 3, "No Show")]) == {}
    pair = ranked(spark, [(1, 0, "Completed"), (1, 5, "Completed"), (1, 5, "Completed"), (2, 5, "Completed")])
    assert {i: (r.sharedPatients, r.visits, round(r.score, 4)) for i, r in pair.items()} == {0: (1, 1, 1.0), 5: (1, 2, 1.0)}
