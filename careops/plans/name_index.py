"""A written index that finds patients by a misspelt name without reading all patients.

The index has two tables. ``terms`` lists every first, last and full name under
its three pieces, and ``people`` lists the patients of each name. Both are sorted
by what is looked up, so that a search skips all files and row groups but a few.
A name within two edits of the text shares one of its pieces with it, so none
is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.functions.text import full_name, strip_ws
from careops.plans.duplicate_patients import EDITS, own_pieces, wanted_pieces
from careops.session import materialize
from careops.streaming.intake import publish_epoch, read_epoch

#: A patient is listed under a first, a last and a full name.
NAMES_PER_PATIENT = 3


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def write_name_index(patients: DataFrame, folder: str) -> None:
    """Write the index of ``patients`` under ``folder``. Patients without any name are not in it."""
    first, last = (F.lower(strip_ws(c)) for c in ("FirstName", "LastName"))
    names = F.array_distinct(F.array_compact(F.array(first, last, F.trim(full_name(first, last)))))
    listed = patients.select(
        F.explode(names).alias("term"), F.col("PatientID").alias("id"), full_name("FirstName", "LastName").alias("name"), F.col("Email").alias("email")
    ).where("term != ''")
    # The id splits a name that very many patients have.
    publish_epoch(listed.repartitionByRange("term", "id").sortWithinPartitions("term", "id"), f"{folder}/people", 0)
    counted = materialize(read_epoch(listed.sparkSession, f"{folder}/people").groupBy("term").agg(F.count(F.lit(1)).alias("patients")), "name_terms")
    terms = counted.select(F.explode(own_pieces(F.col("term"))).alias("piece"), "term", "patients").select("piece.*", "term", "patients")
    publish_epoch(terms.repartitionByRange("text", "length", "term").sortWithinPartitions("text", "length"), f"{folder}/terms", 0)


def indexed_names(spark: SparkSession, folder: str) -> DataFrame | None:
    """Every name in the index with its number of patients; None if there is no index under ``folder``."""
    terms = read_epoch(spark, f"{folder}/terms")
    return None if terms is None else terms.where("piece = 0").select(F.col("term").alias("name"), "patients")


def search_names(spark: SparkSession, folder: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` patients whose first, last or full name is nearest to ``text``, at most two edits away.

    Order: edits, name found, id. Case does not matter. A blank text finds nobody.
    """
    text = text.strip().lower()
    terms, people = read_epoch(spark, f"{folder}/terms"), read_epoch(spark, f"{folder}/people")
    edits = F.levenshtein("term", F.lit(text), EDITS)
    pieces = spark.range(1).select(wanted_pieces(F.lit(text), longer=EDITS)).first()[0] if text else []
    # Single comparisons rather than a list: Parquet skips by a long list's first and last value only.
    held = [(F.col("text") == p["text"]) & (F.col("length") == p["length"]) & (F.col("piece") == p["piece"]) for p in pieces]
    near = terms.where(_any(held)).select("term", edits.alias("edits")).where("edits >= 0").distinct()
    # Every name has a patient and no patient has more than three names, so so many names, and rows, hold k patients.
    enough = k * NAMES_PER_PATIENT
    names = [r["term"] for r in near.orderBy("edits", "term").limit(enough).collect()]
    rows = people.where(_any([F.col("term") == n for n in names])).withColumn("edits", edits).orderBy("edits", "term", "id").limit(enough)
    best = rows.groupBy("id").agg(F.min_by(F.struct("name", "email", "term", "edits"), F.struct("edits", "term")).alias("best"))
    return best.select("id", "best.name", "best.email", F.col("best.term").alias("matched"), F.col("best.edits").cast("long").alias("edits")).orderBy("edits", "matched", "id").limit(k)
