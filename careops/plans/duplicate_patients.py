"""Patients who were probably entered more than once, spelling differences included.

Two records belong together if their names are at most two edits apart and they
share a birth date or an e-mail address. Records with the same name and the same
such value are first reduced to one. The others are compared through pieces of
their names: if a name is cut into three pieces, two edits leave one of them
whole, so similar names share a piece at nearly the same place. Only names with a
common piece and a common birth date or address are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.operators.components import connected_components
from careops.plans.intake import DEFAULT_BIRTH_DATE
from careops.session import materialize

#: Edits between two spellings of a name.
EDITS = 2
#: Values that were filled in where nothing was known, so they tell nothing about a person.
FILLED_BIRTH_DATE, FILLED_EMAIL_END = DEFAULT_BIRTH_DATE, "@demo.local"


def _cut(length: Column, piece: int) -> Column:
    """Where piece 0, 1 or 2 of a name of so many characters starts, counted from 0."""
    return F.floor(length * piece / (EDITS + 1)).cast("int")


def _piece(name: Column, length: Column, piece: int, at: Column) -> Column:
    """A key for the text at place ``at`` that has the size of a piece of a name of ``length`` characters."""
    return F.struct(length.alias("length"), F.lit(piece).alias("piece"), F.substring(name, at + 1, _cut(length, piece + 1) - _cut(length, piece)).alias("text"))


def own_pieces(name: Column) -> Column:
    """The three pieces of a name."""
    size = F.length(name)
    return F.array(*(_piece(name, size, k, _cut(size, k)) for k in range(EDITS + 1)))


def wanted_pieces(name: Column, longer: int = 0) -> Column:
    """Pieces that a name of equal length, up to two characters shorter or up to ``longer`` longer, must have one of to be within two edits.

    With k pieces before it changed, a piece has moved by at most k places; as many
    of the remaining edits can follow it, which bounds its place from the end too.
    """
    size, found = F.length(name), []
    for shorter in range(-longer, EDITS + 1):
        length = size - shorter
        for k in range(EDITS + 1):
            low, high = max(-k, shorter - (EDITS - k)), min(k, shorter + (EDITS - k))
            for move in range(low, high + 1):
                at = _cut(length, k) + move
                found.append(F.when((length > 0) & (at >= 0), _piece(name, length, k, at)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def probable_duplicates(patients: DataFrame) -> DataFrame:
    """One row per patient who matches another, directly or through others; ``groupId`` is the lowest id of the group.

    Case does not matter, accents do. Patients without a first or last name match nobody.
    """
    name = F.lower(F.concat("FirstName", F.lit(" "), "LastName"))
    email = F.lower("Email")
    facts = F.array_compact(F.array(
        F.when(F.col("DateOfBirth") != F.lit(FILLED_BIRTH_DATE).cast("date"), F.concat(F.lit("born "), F.col("DateOfBirth").cast("string"))),
        F.when((email != "") & ~email.endswith(FILLED_EMAIL_END), F.concat(F.lit("mail "), email)),
    ))
    told = patients.where("FirstName != '' and LastName != ''").select("PatientID", name.alias("name"), F.explode(facts).alias("fact"))
    told = materialize(told, "patient_facts")
    # One record stands for all with the same name and fact.
    known = materialize(told.groupBy("fact", "name").agg(F.min("PatientID").alias("id")), "patient_names")
    equal = told.join(known, ["fact", "name"]).where("PatientID != id").select(F.col("PatientID").alias("a"), F.col("id").alias("b"))
    shared = known.join(known.groupBy("fact").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fact"), "fact", "left_semi")
    held = shared.select("fact", F.col("name").alias("other"), F.col("id").alias("b"), F.explode(own_pieces(F.col("name"))).alias("piece"))
    asked = shared.select("fact", "name", F.col("id").alias("a"), F.explode(wanted_pieces(F.col("name"))).alias("piece"))
    near = asked.join(held, ["fact", "piece"]).where("a != b").where(F.levenshtein("name", "other", EDITS) >= 0).select("a", "b")
    groups = materialize(connected_components(equal.union(near)), "patient_groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("patients"))
    return groups.join(sizes, "component").join(patients, F.col("node") == F.col("PatientID")).select(
        F.col("PatientID").alias("patientId"), F.col("component").alias("groupId"), "patients", F.col("FirstName").alias("firstName"),
        F.col("LastName").alias("lastName"), F.col("Email").alias("email"), F.col("DateOfBirth").alias("dateOfBirth"),
    )
