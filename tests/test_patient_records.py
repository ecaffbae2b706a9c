"""Patients entered twice, and the research release. All people are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from careops.operators.quality import constraint_audit
from careops.plans.duplicate_patients import probable_duplicates

PEOPLE = "PatientID long, FirstName string, LastName string, Email string, DateOfBirth date"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def groups(people):
    """Patient to (lowest id, size) of their group, by comparing all pairs."""
    def match(a, b):
        if not (a[1] and a[2] and b[1] and b[2]) or edits(f"{a[1]} {a[2]}".lower(), f"{b[1]} {b[2]}".lower()) > 2:
            return False
        born = a[4] is not None and a[4] == b[4] != dt.date(1989, 1, 15)
        return born or bool(a[3]) and bool(b[3]) and a[3].lower() == b[3].lower() and not a[3].lower().endswith("@demo.local")

    left, found = {p[0]: p for p in people}, {}
    while left:
        todo = [left.pop(min(left))]
        group = []
        while todo:
            group.append(one := todo.pop())
            near = [i for i, p in left.items() if match(one, p)]
            todo += [left.pop(i) for i in near]
        if len(group) > 1:
            found |= {p[0]: (min(q[0] for q in group), len(group)) for p in group}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_duplicates_equal_comparing_all_pairs(spark, seed):
    draw = random.Random(seed)
    people, births = [], [dt.date(1989, 1, 15), dt.date(1970, 2, 3), dt.date(1980, 4, 5), None]
    for i in range(250):
        first, last = draw.choice(["Ann", "Zoë", "Jo", "Al", "Maria", "É", ""]), draw.choice(["Li", "Lindqvist", "Müller", "O", "Smith", None])
        name = [first, last]
        for _ in range(draw.randrange(4)):
            k = draw.randrange(2)
            if name[k]:
                at = draw.randrange(len(name[k]) + 1)
                name[k] = name[k][:at] + draw.choice(["", "x", "É"]) + name[k][at + draw.randrange(2) :]
        email = draw.choice([None, "", "same@example.org", "SAME@example.org", "a.b@demo.local", f"{i}@example.org", f"{i // 9}@example.org"])
        people.append((i, draw.choice([str, str.upper])(name[0]), name[1], email, draw.choice(births)))
    rows = probable_duplicates(spark.createDataFrame(people, PEOPLE)).collect()
    assert {r.patientId: (r.groupId, r.patients) for r in rows} == groups(people)
    assert all(people[r.patientId] == (r.patientId, r.firstName, r.lastName, r.email, r.dateOfBirth) for r in rows)
