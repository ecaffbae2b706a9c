"""Connected components of a graph whose links are rows of a DataFrame.

Large-star and small-star steps alternate until every node points at the
smallest node of its component. A step is a minimum per node, combined before
the shuffle, and a join back, so a node with very many links is never gathered
in one task: adaptive execution splits its side of the join. Each round is
written to the shared folder, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (u, v): the rows with the smallest v of their u in column m."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u")


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with u > v."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
    small = _to_smallest(large)
    return small.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that have a link, each with the smallest node that links reach from it.

    ``links`` has two integer columns of any name; direction, repeats and loops
    do not matter, and links with a null end are ignored. Returns (node,
    component); a node without a link to another node is not listed.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in links.columns)
    state = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    before = state.select(mark).first()[0]
    while before[0]:
        state = materialize(_round(state), "links")
        after = state.select(mark).first()[0]
        if after == before:
            break
        before = after
    return state.select(F.explode(F.array("u", "v")).alias("node"), F.col("v").alias("component")).distinct()
