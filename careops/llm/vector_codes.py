"""Vectors compressed to a few bytes: each part of a vector is named by the nearest entry of a codebook.

Codebooks are improved in rounds: every part goes to its nearest entry, and each
entry moves to the mean of its parts. Tasks add up the parts of their own vectors,
so a round shuffles sums and not vectors, and the driver holds only the codebooks.

To find the nearest entry, a task looks at the coarse grid cell that a part lies
in. An entry that is farther from every place in the cell than another entry is
from any can't be the nearest there. The entries that remain are kept for the
cell and reused for all parts that fall into it; only those are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm.vectors import matrix, whole_numbers
from careops.session import materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Cells that a task remembers for each part before it starts anew, and parts measured at once.
CELLS, BLOCK = 1 << 15, 4096


class NearestEntry:
    """The nearest entry of one codebook, for many parts, by grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, int] = {}
        self.open = np.zeros((0, len(entries)), bool)
        # The half diagonal of a cell is about an eighth of the usual distance between neighbours.
        apart = self._distances(entries.astype(float))
        np.fill_diagonal(apart, np.inf)
        usual = np.median(apart.min(axis=1)) if len(entries) > 1 else 0.0
        root = np.sqrt(max(1, entries.shape[1]))
        self.shift = int(np.log2(max(1.0, usual / 4 / root)))
        self.reach = root * (2**self.shift - 1) / 2

    def _distances(self, points: np.ndarray) -> np.ndarray:
        own = self.entries.astype(float)
        squares = (points**2).sum(axis=1)[:, None] - 2 * points @ own.T + (own**2).sum(axis=1)[None, :]
        return np.sqrt(np.maximum(squares, 0))

    def _learn(self, cells: np.ndarray) -> np.ndarray:
        """Entries that no other one dominates in each cell, by the least and greatest distance from its box."""
        middle = self._distances((cells << self.shift) + (2**self.shift - 1) / 2)
        slack = 1 + 1e-6 * middle.max(axis=1)  # more than rounding can amount to
        return middle - self.reach <= (middle.min(axis=1) + self.reach + slack)[:, None]

    def _places(self, parts: np.ndarray) -> np.ndarray:
        """For each part the row of ``open`` that belongs to its cell."""
        cells = np.ascontiguousarray(parts >> self.shift)
        keys, first, cell = np.unique(cells.view(np.dtype((np.void, cells.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > CELLS:
            self.known, self.open = {}, self.open[:0]
        names = [key.tobytes() for key in keys]
        new = [k for k, name in enumerate(names) if name not in self.known]
        if new:
            self.known.update((names[k], len(self.open) + n) for n, k in enumerate(new))
            self.open = np.concatenate([self.open, self._learn(cells[first[new]])])
        return np.array([self.known[name] for name in names])[cell]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (the first of equally near ones) and its squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        nearest, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for start in range(0, len(parts), BLOCK):
            block = parts[start : start + BLOCK]
            places = self._places(block)
            part, entry = np.nonzero(self.open[places])
            apart = np.zeros(len(part), np.int64)
            for k in range(parts.shape[1]):
                step = block[part, k] - self.entries[entry, k]
                apart += step * step
            begins = np.searchsorted(part, np.arange(len(block)))
            least = np.minimum.reduceat(apart, begins)
            ties = np.where(apart == least[part], entry, len(self.entries))
            nearest[start : start + BLOCK], error[start : start + BLOCK] = np.minimum.reduceat(ties, begins), least
        return nearest, error


def _cuts(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if the number of parts divides its length."""
    ends = [size * k // parts for k in range(parts + 1)]
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]


def _sums(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray], cuts: list[slice]) -> Iterator[pa.RecordBatch]:
    """Per part, entry and component the sum over the parts nearest to the entry; component -1 counts them."""
    finders = [NearestEntry(book) for book in codebooks]
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    for batch in batches:
        v = matrix(batch.column("v"))
        for cut, finder, total in zip(cuts, finders, totals) if len(v) else []:
            nearest, _ = finder.find(v[:, cut])
            np.add.at(total, nearest, np.column_stack([v[:, cut], np.ones(len(v), np.int64)]))
    for part, total in enumerate(totals):
        entry = np.flatnonzero(total[:, -1])
        components = np.r_[np.arange(total.shape[1] - 1), -1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(entry) * len(components), part, np.int32)), pa.array(np.repeat(entry, len(components)).astype(np.int32)),
             pa.array(np.tile(components, len(entry)).astype(np.int32)), pa.array(total[entry].ravel())],
            ["part", "entry", "component", "total"],
        )


def _improved(rows: DataFrame, codebooks: list[np.ndarray], cuts: list[slice]) -> list[np.ndarray]:
    """The codebooks after one more round over all ``rows``; an entry that no part is nearest to stays."""
    summed = rows.select("v").mapInArrow(lambda batches: _sums(batches, codebooks, cuts), "part int, entry int, component int, total long")
    totals = summed.groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).toPandas()
    books = []
    for part, book in enumerate(codebooks):
        total = np.zeros((len(book), book.shape[1] + 1), np.int64)
        own = totals[totals["part"] == part]
        total[own["entry"].to_numpy(int), own["component"].to_numpy(int)] = own["total"].to_numpy(np.int64)
        count = total[:, -1:]
        books.append(np.where(count > 0, total[:, :-1] // np.maximum(1, count), book))
    return books


def train(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook per part from ``rows`` (vec_id, v), starting with the vectors of the smallest ids.

    Null ids come last; of rows that repeat an id the smaller vector is first.
    Only vectors as long as the very first one take part. No rows give no codebooks.
    """
    first = [np.array(r.v, np.int64) for r in rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(1).collect()]
    if not first:
        return []
    size, cuts = len(first[0]), _cuts(len(first[0]), parts)
    alike = rows.where(F.size("v") == size)
    start = alike.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    whole = np.array([r.v for r in start], np.int64).reshape(len(start), size)
    codebooks = [whole[:, cut] for cut in cuts]
    for _ in range(rounds):
        codebooks = _improved(alike, codebooks, cuts)
    return codebooks


def encode(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``code``, two hex digits for each part, and ``error``, the squared distance from what the code stands for.

    Both are null for a vector whose length does not fit the codebooks.
    """
    cuts = _cuts(sum(book.shape[1] for book in codebooks), len(codebooks)) if codebooks else []
    size = cuts[-1].stop if cuts else -1
    names = [f.name for f in rows.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in codebooks]
        for batch in batches:
            v = matrix(batch.column("v"))
            code, error = np.zeros((len(v), len(cuts)), np.uint8), np.zeros(len(v), np.int64)
            for k, (cut, finder) in enumerate(zip(cuts, finders)) if len(v) else []:
                code[:, k], apart = finder.find(v[:, cut])
                error += apart
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)], [*names, "code", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "code string", "error long"])
    unlike = rows.where(F.size("v") != size).withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    return rows.where(F.size("v") == size).mapInArrow(run, schema).unionByName(unlike)


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compress(df: DataFrame, scale: int = 1024, ids: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all vectors, with codebooks trained on all of them.

    Components count as whole numbers, floor(scale * x). Rows whose vector is null
    or holds a null, non-finite or huge component are left out (see
    :func:`careops.llm.vectors.whole_numbers`); repeated rows all stay. Returns
    ``vec_id``, ``code``, ``error``, ``label_error`` (errors summed over the rows
    with the same label, those without one together) and ``codebooks_sha256``.
    """
    named = df.select(F.col(f"`{ids}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    rows = materialize(whole_numbers(named, scale, "vector"), "whole_vectors")
    codebooks = train(rows.select("vec_id", "v"))
    coded = materialize(encode(rows, codebooks).drop("v"), "codes")
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same")), "left").select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding and how far it is off."""
    return compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
