import random

from pyspark.sql import functions as F

from careops.functions.hashing import hash_bucket, stable_hash
from careops.functions.numeric import one_decimal, pct_one_decimal, round2, round_half_even
from careops.functions.rules import acuity_level, facility_for_doctor, procedure_family
from careops.functions.text import strip_ws
from tests.pyhash import H


def test_hash_vectors(spark):
    df = spark.createDataFrame([("k:0",), ("k:1",), ("k:2",)], "k string")
    got = [r[0] for r in df.select(stable_hash(F.col("k"))).collect()]
    # The last value overflows a 32-bit signed integer; it must stay positive.
    assert got == [1948089711, 845378923, 3938508268]


def test_hash_bucket_matches_python(spark):
    keys = [f"rx:{i}" for i in range(300)] + ["invoice: pädded ", "", "dob:42:year"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(hash_bucket(F.col("k"), 97)).collect()]
    assert got == [H(k, 97) for k in keys]


def test_procedure_classifier_cases(spark):
    cases = [
        ("Allergy testing", "Diagnostics", "Routine"),
        ("Coronary artery bypass surgery", "Surgical", "High"),
        ("Surgical oncology", "Clinical Services", "Routine"),
        ("Immunizations", "Preventive", "Routine"),
        ("Pacemaker implantation", "Surgical", "Routine"),
        ("X-rays, CT scans, MRI scans", "Diagnostics", "Routine"),
        ("Intensive care management", "Therapeutic", "High"),
        ("Immunotherapy (allergy shots)", "Therapeutic", "Routine"),
        ("General anesthesia for surgeries", "Clinical Services", "Routine"),
        ("Dialysis", "Therapeutic", "Moderate"),
        ("Colonoscopy", "Clinical Services", "Routine"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "n string")
    got = df.select("n", procedure_family("n"), acuity_level("n")).collect()
    assert [tuple(r) for r in got] == cases


def test_facility_routing(spark):
    rows = [("Oncologist", 10, 3), ("Pediatrics", 11, 2), ("Dermatology", 4, 4), ("Radiology", 5, 6),
            ("Emergency Medicine", 8, 1), ("General Surgery", 9, 5), ("Cardiology", 9, 5), ("Cardiology", 10, 1)]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "s string, id long")
    got = [r[0] for r in df.select(facility_for_doctor("s", "id")).collect()]
    assert got == [r[2] for r in rows]


def test_round_half_even_coverage(spark):
    df = spark.createDataFrame([(6, 0.75), (10, 0.75), (9800, 0.82)], "a long, r double")
    got = [r[0] for r in df.select(round_half_even(F.col("a") * F.col("r"))).collect()]
    assert got == [4, 8, 8036]


def test_two_and_one_decimal_match_python(spark):
    rnd = random.Random(7)
    vals = [rnd.uniform(-50, 300) for _ in range(2000)] + [2.675, 0.125, 0.25, 0.35, -0.01, -0.004, 1234.565]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(round2(F.col("x")).alias("r2"), one_decimal(F.col("x")).alias("r1")).collect()
    for v, r in zip(vals, got):
        assert r["r2"] == round(v, 2) + 0.0
        assert r["r1"] == f"{v:.1f}"


def test_pct_one_decimal_brute_force(spark):
    pairs = [(s, n) for n in range(1, 60) for s in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(pct_one_decimal(F.col("s"), F.col("n"))).collect()]
    assert got == [((2000 * s + n) // (2 * n)) / 10 for s, n in pairs]


def test_strip_unicode_whitespace(spark):
    # Made-up padded values: tab, no-break space, ideographic space, separators.
    vals = ["\tAnna  ", "　Bo ", "\x1c x \x1f", "  ", "plain"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(strip_ws("v")).collect()]
    assert got == [v.strip() for v in vals]
