"""Exact search for the vectors with the highest inner products, by segment statistics.

A vector is cut into segments, and each is summed up by its mean and standard
deviation. For two vectors the sum over segments of

    length * ((mean - other mean)**2 + (deviation - other deviation)**2)

never exceeds their squared distance. With the lengths of both vectors known, a
lower bound of the distance is an upper bound of the inner product, and it is a
product of two short vectors itself. Bounds are taken from long segments to short
ones, each only for what the one before has left. Segments of one component come
last: their bound is the product but for rounding. Pairs that could still be among
the best are then multiplied exactly, in whole numbers.

All queries meet all vectors in tiles of bounded size, one task each, so neither
side has to fit in memory, and no pair outlives its tile unless it is among the
best there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.llm.vectors import matrix, whole_numbers
from careops.session import materialize

#: Lengths of segments, coarse to fine.
SEGMENTS = (16, 4, 1)
#: Vectors on each side of a tile at most, on average, and tiles to aim for while tiles are smaller.
TILE, TILES = 1 << 17, 64
LEAST_TILE = 4096
#: Queries and vectors compared at once within a tile, and pairs multiplied at once.
QUERIES, VECTORS, PAIRS = 256, 4096, 1 << 12


def statistics(v: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of the segments of each row, weighted so that the product of two rows is the upper bound."""
    if length == 1:
        return v.astype(float)
    found = []
    for start in range(0, v.shape[1], length):
        part = v[:, start : start + length]
        weight = np.sqrt(part.shape[1])
        found += [part.mean(axis=1) * weight, part.std(axis=1) * weight]
    return np.stack(found, axis=1) if found else np.zeros((len(v), 1))


def _once(ids: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their ids; of rows that repeat an id, the smallest vector stays."""
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*v.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) > 0]]
    return ids[order], v[order]


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``."""
    cuts = range(0, len(i), PAIRS)
    return np.concatenate([np.einsum("ij,ij->i", a[i[s : s + PAIRS]], b[j[s : s + PAIRS]]) for s in cuts]) if len(i) else np.zeros(0, np.int64)


class _Best:
    """The best ``k`` pairs of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.vector, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        query, vector, score = (np.concatenate(two) for two in ((self.query, query), (self.vector, vector), (self.score, score)))
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.query, self.vector, self.score = query[top], vector[top], score[top]
        last = place == self.k - 1
        self.least[query[last]] = score[last]


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> _Best:
    """For each query the ``k`` vectors with the highest inner products, equal ones by position; its own id is left out.

    Both sides are matrices of whole numbers; their ids are distinct and rise.
    """
    best = _Best(len(queries), k)
    levels = [(statistics(queries, length).astype(np.float32), statistics(vectors, length).astype(np.float32)) for length in SEGMENTS]
    norm = np.sqrt((queries.astype(float) ** 2).sum(axis=1)), np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    rounding = 1.2e-7 * (queries.shape[1] + 16)  # of a sum of so many products in single precision, at most
    for q0 in range(0, len(queries), QUERIES):
        for v0 in range(0, len(vectors), VECTORS):
            rows, columns = np.arange(q0, min(q0 + QUERIES, len(queries))), np.arange(v0, min(v0 + VECTORS, len(vectors)))
            slack = 1 + rounding * norm[0][rows] * norm[1][columns].max()
            for mine, other in levels:
                bound = mine[rows] @ other[columns].T
                used = (bound >= (best.least[rows] - slack).astype(np.float32)[:, None]).any(axis=0)
                if used.sum() < len(used) // 2 or mine is levels[-1][0]:
                    columns, bound = columns[used], bound[:, used]
            if not len(columns):
                continue
            own = np.searchsorted(vector_ids[columns], query_ids[rows]).clip(max=len(columns) - 1)
            itself = np.flatnonzero(vector_ids[columns[own]] == query_ids[rows])
            bound[itself, own[itself]] = -np.inf
            # The pairs with the highest bounds come first, as their products rule out most others.
            if not np.isfinite(best.least[rows]).all():
                first = np.argpartition(bound, max(0, len(columns) - k), axis=1)[:, -k:]
                i, j = np.repeat(np.arange(len(rows)), first.shape[1]), first.ravel()
                held = np.isfinite(bound[i, j])
                i, j = i[held], j[held]
                best.add(rows[i], columns[j], _products(queries, vectors, rows[i], columns[j]))
                bound[i, j] = -np.inf
            least = np.maximum(best.least[rows] - slack, np.finfo(np.float32).min)
            i, j = np.nonzero(bound >= least.astype(np.float32)[:, None])
            score = _products(queries, vectors, rows[i], columns[j])
            better = score >= best.least[rows[i]]
            best.add(rows[i[better]], columns[j[better]], score[better])
    return best


def _tile(rows: pa.Table, k: int) -> pa.Table:
    asks = rows.column("asks").to_numpy(zero_copy_only=False)
    ids, v = rows.column("vec_id").to_numpy(), matrix(rows.column("v"))
    (query_ids, queries), (vector_ids, vectors) = _once(ids[asks], v[asks]), _once(ids[~asks], v[~asks])
    best = best_pairs(queries, query_ids, vectors, vector_ids, k)
    return pa.table({"query_id": query_ids[best.query], "vec_id": vector_ids[best.vector], "score": best.score})


def search(df: DataFrame, asks: Column, k: int = 5, scale: int = 256, ids: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row for which ``asks`` holds, the ``k`` other rows with the highest inner product.

    Components count as whole numbers, floor(scale * x), so scores are exact.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by the smaller id, and a query with fewer others gets them all.
    Rows whose id is null take no part, nor do vectors that are null or hold null,
    non-finite or huge components (see :func:`careops.llm.vectors.whole_numbers`).
    Vectors of different lengths do not match. Of rows that repeat an id, one
    counts: that with the smallest vector.
    """
    number = F.col(f"`{ids}`").cast("long")
    asked = df.where(number.isNotNull()).select(number.alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("query"), F.col(f"`{vector}`").alias("vector"))
    rows = materialize(whole_numbers(asked, scale, "vector"), "whole_vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    side = min(TILE, max(LEAST_TILE, total // TILES))
    across, down = max(1, -(-total // side)), max(1, -(-queries // TILE))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))
    size = F.size("v").alias("size")
    met = rows.select(size, own(across).alias("block"), F.explode(every(down)).alias("queries"), F.lit(False).alias("asks"), "vec_id", "v").union(
        rows.where("query").select(size, F.explode(every(across)), own(down), F.lit(True), "vec_id", "v")
    )
    found = met.groupBy("size", "block", "queries").applyInArrow(lambda rows: _tile(rows, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
