"""Near-duplicate embeddings by random-hyperplane hashing.

A vector's signature in one table is the side of each of a few random
hyperplanes it lies on; vectors at a small angle often share a signature. The
number of tables follows from the angle of the threshold, so that a pair just at
the threshold is met with the wanted probability at every input size.

Vectors that share a signature are compared exactly, as blocks of a matrix
product. A pair counts only in the first table in which it meets, so links are
counted without listing pairs, and each block returns only enough links to
connect what it found. A signature with very many vectors is cut into blocks
that are paired in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators.components import connected_components
from careops.session import materialize

#: Vectors that share a signature on average, and the most of them in one block.
BUCKET = 256
BLOCK = 2048
RECALL = 0.998
#: Up to so many rows a list of crowded signatures is sent to every task; a longer one is joined by a shuffle.
BROADCAST_ROWS = 200_000


def tables_needed(threshold: float, bits: int, recall: float = RECALL) -> int:
    """Tables after which a pair at the threshold has met with probability ``recall``."""
    met = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def _unit(v: list[float]) -> np.ndarray:
    """The vector at length 1, in double precision."""
    v = np.asarray(v, float)
    v = v / np.abs(v).max()  # so that squares neither overflow nor vanish
    return v / np.sqrt(v @ v)


def _signatures(vectors: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """A row of table signatures for each vector; vectors of one length share hyperplanes."""
    out = np.empty((len(vectors), tables), np.int64)
    sizes = np.array([len(v) for v in vectors])
    powers = 1 << np.arange(bits, dtype=np.int64)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        planes = np.random.default_rng(int(size)).normal(size=(size, tables * bits))
        sides = np.stack([vectors[i] for i in own]) @ planes > 0
        out[own] = sides.reshape(len(own), tables, bits) @ powers
    return out


def _compare(key: tuple, rows: pa.Table, threshold: float) -> pa.Table:
    """Links within a block, or between two blocks, of the vectors with one signature.

    Returns per vector: the linked copies it meets here first, and a smaller vector it is connected with.
    """
    table, low, high = key[0].as_py(), key[3].as_py(), key[4].as_py()
    order = np.argsort(rows.column("rep").to_numpy(), kind="stable")
    ids, copies, block = (rows.column(c).to_numpy()[order] for c in ("rep", "copies", "block"))
    unit = np.array([_unit(v) for v in rows.column("v").to_pylist()])[order]
    marks = np.array(rows.column("before").to_pylist(), np.int32).reshape(len(ids), table)[order]
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    ones, others = (np.flatnonzero(block == b) for b in (low, high))
    waiting = []
    for start in range(0, len(ones), 512):
        part = ones[start : start + 512]
        near = unit[part] @ unit[others].T >= threshold
        near &= part[:, None] != others[None, :]
        at, to = np.nonzero(near)
        at, to = part[at], others[to]
        first = np.ones(len(at), bool)
        for k in range(table):
            first &= marks[at, k] != marks[to, k]
        np.add.at(links, at[first], copies[to[first]])
        if low != high:
            np.add.at(links, to[first], copies[at[first]])
        waiting.append(np.stack([at, to]))
    pairs = np.concatenate(waiting, axis=1) if waiting else np.zeros((2, 0), int)
    while pairs.shape[1]:  # lower both ends to the smaller parent until nothing moves
        least = np.minimum(parent[pairs[0]], parent[pairs[1]])
        before = parent.copy()
        np.minimum.at(parent, pairs[0], least)
        np.minimum.at(parent, pairs[1], least)
        parent = parent[parent]
        if (parent == before).all():
            break
    found = (links > 0) | (parent != np.arange(len(ids)))
    return pa.table({"rep": ids[found], "links": links[found], "joined": ids[parent[found]]})


def link_vectors(df: DataFrame, threshold: float = 0.95, ids: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and components of all vectors whose cosine, in double precision, is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, or hold a null or non-finite component, and rows with a null
    id, link with nothing; so do vectors of different lengths. Rows that repeat
    an id count as one vector.
    """
    number = F.col(f"`{ids}`").cast("long")
    values = F.col(f"`{vector}`").cast("array<double>")
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(number.isNotNull() & ~F.exists(values, wrong) & F.exists(values, lambda x: x != 0), F.lit(False))
    # Single-precision input travels as such; every calculation is in double.
    kind = "float" if df.select(F.col(f"`{vector}`")).dtypes[0][1] == "array<float>" else "double"
    narrow = df.select(number.alias("vec_id"), F.when(usable, values.cast(f"array<{kind}>")).alias("v")).withColumns({"h1": F.when(F.col("v").isNotNull(), F.xxhash64("v")), "h2": F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(1), "v"))})
    classes = materialize(
        narrow.where("v is not null").groupBy("h1", "h2", "vec_id").agg(F.any_value("v").alias("v")).groupBy("h1", "h2").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("v").alias("v")),
        "vectors",
    )
    bits = min(30, max(2, round(math.log2(max(1, classes.count() / BUCKET)))))
    n_tables = tables_needed(threshold, bits)

    def sign(batches):
        for batch in batches:
            marks = _signatures([_unit(v) for v in batch.column("v").to_pylist()], bits, n_tables).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(marks), pa.list_(pa.int32()))], ["rep", "copies", "v", "marks"])

    signed = materialize(classes.select("rep", "copies", "v").mapInArrow(sign, f"rep long, copies long, v array<{kind}>, marks array<int>"), "signatures")
    placed = signed.select("*", F.size("v").alias("size"), F.posexplode("marks").alias("table", "mark"))
    crowded = materialize(placed.groupBy("table", "mark", "size").count().where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"), "crowded")
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        placed.join(crowded, ["table", "mark", "size"], "left")
        .withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("rep"), blocks).cast("int")})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("table", "mark", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep", "copies", "block", "v", F.slice("marks", F.lit(1), F.col("table")).alias("before"))
    )
    met = materialize(dealt.groupBy("table", "mark", "size", "low", "high").applyInArrow(lambda key, rows: _compare(key, rows, threshold), "rep long, links long, joined long"), "met")
    counts = met.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(met.select("rep", "joined"))
    known = classes.select("h1", "h2", "rep", "copies").join(counts, "rep", "left").join(parts.withColumnRenamed("node", "rep"), "rep", "left")
    return narrow.drop("v").join(known, ["h1", "h2"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "rep", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and survivor flag of every row of ``embeddings``, whatever its label."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
