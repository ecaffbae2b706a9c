"""Keyword classifiers and fixed value lists of the warehouse rules.

Each classifier tests substrings of a lower-cased specialty or procedure name
in order; the first matching rule wins. The lists below are the values the
warehouse must reproduce exactly, in their natural order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names and family names for placeholder people, picked by hash position.
FIRST_NAMES = ["Avery", "Jordan", "Morgan", "Casey", "Taylor", "Skyler", "Quinn", "Reese"]
LAST_NAMES = ["Rowe", "Bennett", "Hart", "Sloan", "Ellis", "Monroe", "Parker", "Shaw"]

# Patient home cities (all in CA), picked by hash position.
CITIES = [
    "San Francisco", "Oakland", "San Jose", "Berkeley",
    "Palo Alto", "Walnut Creek", "Daly City", "Fremont",
]
SEXES = ["Female", "Male", "Non-binary"]

# Prescription regimen choices, picked by hash position.
DOSAGES = ["5 mg", "10 mg", "20 mg", "40 mg"]
FREQUENCIES = ["Daily", "Twice daily", "Every 8 hours", "As needed"]

# Specialty keywords -> visit type; default "Specialty Consultation".
VISIT_TYPE_RULES = [
    (("surgery", "onc"), "Procedure Follow-up"),
    (("emergency",), "Acute Evaluation"),
    (("pedi",), "Wellness Visit"),
    (("cardio", "neuro", "neph"), "Chronic Care Review"),
]
VISIT_TYPE_DEFAULT = "Specialty Consultation"

# Specialty keywords -> encounter channel; default "Outpatient".
CHANNEL_RULES = [
    (("emergency",), "Emergency"),
    (("surgery", "onc"), "Inpatient"),
]
CHANNEL_DEFAULT = "Outpatient"

# Procedure-name keywords -> procedure family; default "Clinical Services".
PROCEDURE_FAMILY_RULES = [
    (("surgery", "biopsy", "transplant", "implant", "angioplasty", "cochlear"), "Surgical"),
    (("x-rays", "scan", "endoscopy", "puncture", "monitoring", "testing"), "Diagnostics"),
    (("therapy", "care", "management", "chemotherapy", "dialysis"), "Therapeutic"),
    (("immunization", "check-up", "allergy"), "Preventive"),
]
PROCEDURE_FAMILY_DEFAULT = "Clinical Services"

# Procedure-name keywords -> acuity level; default "Routine".
ACUITY_RULES = [
    (("trauma", "transplant", "bypass", "intensive care", "resuscitation"), "High"),
    (("surgery", "chemotherapy", "dialysis", "angioplasty"), "Moderate"),
]
ACUITY_DEFAULT = "Routine"

# Specialty keywords -> candidate medication ids; default (5, 12, 6).
DRUG_POOL_RULES = [
    (("cardio",), (1, 2, 3)),
    (("onc",), (4, 5)),
    (("infectious", "pedi"), (6, 7)),
    (("neuro", "psych"), (8, 11)),
    (("endo", "intern"), (9, 10)),
]
DRUG_POOL_DEFAULT = (5, 12, 6)

# Specialty keywords -> lab panel; default "default".
LAB_PANEL_RULES = [
    (("cardio",), "cardiology"),
    (("onc",), "oncology"),
    (("pulmo", "infectious"), "respiratory"),
    (("neph",), "renal"),
    (("gyne", "obst", "pedi"), "women"),
]
LAB_PANEL_DEFAULT = "default"


def _lower(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def _any_contains(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        term = text.contains(w)
        cond = term if cond is None else (cond | term)
    return cond


def first_match(text: Column | str, rules, default) -> Column:
    """Ordered keyword rules as one CASE expression over the lower-cased text."""
    low = _lower(text)
    expr = None
    for words, value in rules:
        lit = F.array(*[F.lit(v) for v in value]) if isinstance(value, tuple) else F.lit(value)
        cond = _any_contains(low, words)
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    dflt = F.array(*[F.lit(v) for v in default]) if isinstance(default, tuple) else F.lit(default)
    return expr.otherwise(dflt)


def visit_type(specialty: Column | str) -> Column:
    return first_match(specialty, VISIT_TYPE_RULES, VISIT_TYPE_DEFAULT)


def encounter_channel(specialty: Column | str) -> Column:
    return first_match(specialty, CHANNEL_RULES, CHANNEL_DEFAULT)


def procedure_family(name: Column | str) -> Column:
    return first_match(name, PROCEDURE_FAMILY_RULES, PROCEDURE_FAMILY_DEFAULT)


def acuity_level(name: Column | str) -> Column:
    return first_match(name, ACUITY_RULES, ACUITY_DEFAULT)


def drug_pool(specialty: Column | str) -> Column:
    """Array of candidate medication ids for a specialty."""
    return first_match(specialty, DRUG_POOL_RULES, DRUG_POOL_DEFAULT)


def lab_panel(specialty: Column | str) -> Column:
    return first_match(specialty, LAB_PANEL_RULES, LAB_PANEL_DEFAULT)


def facility_for_doctor(specialty: Column | str, doctor_id: Column | str) -> Column:
    """Route a doctor to a care site by specialty keywords.

    oncology -> 3; pediatrics, gynecology, obstetrics -> 2; ophthalmology,
    dermatology, allergy -> 4; infectious disease, radiology -> 6; emergency and
    surgery -> 1 for an even id, else 5; anything else -> 5 when the id is a
    multiple of 3, else 1.
    """
    low = _lower(specialty)
    did = F.col(doctor_id) if isinstance(doctor_id, str) else doctor_id
    return (
        F.when(_any_contains(low, ["onc"]), F.lit(3))
        .when(_any_contains(low, ["pedi", "gyne", "obst"]), F.lit(2))
        .when(_any_contains(low, ["ophthalm", "dermat", "allerg"]), F.lit(4))
        .when(_any_contains(low, ["infectious", "radiology"]), F.lit(6))
        .when(_any_contains(low, ["emergency", "surgery"]),
              F.when(F.pmod(did, F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(5)))
        .when(F.pmod(did, F.lit(3)) == 0, F.lit(5))
        .otherwise(F.lit(1))
        .cast("long")
    )
