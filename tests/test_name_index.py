"""Search by misspelt names against measuring every name. All people are made up for the tests."""

import random

import pytest

from careops import jobs
from careops.plans.name_index import indexed_names, search_names, write_name_index
from tests.test_patient_records import edits

PEOPLE = "PatientID long, FirstName string, LastName string, Email string"


def names_of(person):
    first, last = ((part.strip().lower() if part is not None else None) for part in person[1:3])
    return {n for n in (first, last, None if None in (first, last) else f"{first} {last}".strip()) if n}


@pytest.fixture(scope="module")
def people():
    draw = random.Random(11)
    firsts, lasts = ["Ann", "Zoë", "Jo", "Maria", "Mario", " Mara", "", None, "Bartholomew"], ["Li", "Lindqvist", "Müller", "Smith", "Smithe", None, ""]
    found = []
    for i in range(300):
        first, last = draw.choice(firsts), draw.choice(lasts)
        if first and draw.random() < 0.5:
            at = draw.randrange(len(first))
            first = first[:at] + draw.choice(["", "x", "ry"]) + first[at + draw.randrange(2) :]
        found.append((i, first, last, f"{i}@example.org"))
    return found


def test_finds_the_same_as_measuring_every_name(spark, people, scratch_dir):
    folder = f"{scratch_dir}/index"
    write_name_index(spark.createDataFrame(people, PEOPLE), folder)
    assert {r.name: r.patients for r in indexed_names(spark, folder).collect()} == {
        n: sum(n in names_of(p) for p in people) for n in set().union(*map(names_of, people))
    }
    for text in ("maria", "JO", "lindkvst", "ann lee", "bartolomew smth", "x", "smith", "nobody at all", " ", "it's", "%"):
        wanted = text.strip().lower()
        near = [min((edits(n, wanted), n) for n in names_of(p)) + (p[0],) for p in people if names_of(p)] if wanted else []
        expected = sorted(hit for hit in near if hit[0] <= 2)
        for k in (3, 1000):
            assert [(r.edits, r.matched, r.id) for r in search_names(spark, folder, text, k).collect()] == expected[:k], text


def test_index_of_nobody(spark, scratch_dir):
    write_name_index(spark.createDataFrame([(1, None, None, None)], PEOPLE), f"{scratch_dir}/index")
    assert indexed_names(spark, f"{scratch_dir}/index").count() == search_names(spark, f"{scratch_dir}/index", "ann").count() == 0


def test_search_of_a_warehouse(spark, data_root):
    folder = f"{data_root}/sf0.001"
    person = jobs.patients_table(spark, folder).where("length(LastName) > 4").orderBy("PatientID").first()
    text = f"{person.FirstName} {person.LastName[:2]}{person.LastName[3:]}"
    assert person.PatientID in {r.id for r in jobs.misspelt_patient_search(spark, folder, text).collect()}
    assert jobs.patient_search_index(spark, folder).where("patients < 1").count() == 0
