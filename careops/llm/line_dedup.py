"""Removal of passages that a later document shares with an earlier one, line by line.

Passages are found in two ways. Every shortest run of lines that has enough words
is looked up by its hash among the runs of all documents, and goes if an earlier
document holds it anywhere. Longer passages consist of such runs, so they go
whole, from whatever documents their lines first came, however often they occur
and in whatever order.

A passage into which the earlier document has inserted lines is no such run. For
these, documents are paired through what they share: each repeated line, and each
two of them that stand close together, lead from every document that holds them to
the earliest one. So a document is also compared with one that was first to bring
lines together which others had singly. The number of pairs grows with the lines
of a document, however common they are. The lines of a pair are aligned by
patience diff: lines that occur once in both anchor the alignment, in the longest
run that keeps their order, and each anchor grows over equal neighbours. Aligned
blocks of enough words are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.session import materialize

#: Words in the shortest passage that is deleted.
BLOCK_WORDS = 25
#: How many repeated lines further on a line still counts as close.
CLOSE = 3
#: Runs are hashed as polynomials over this prime field, so each takes one step however long it is.
PRIME, BASE = (1 << 127) - 1, 0x5851F42D4C957F2D14057B7EF767814F


def patience_blocks(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Ranges of ``second`` that a patience diff aligns with ``first``, in order and apart."""
    blocks, todo = [], [(0, len(first), 0, len(second))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if a0 >= a1 or b0 >= b1:
            continue
        ones, others = Counter(first[a0:a1]), Counter(second[b0:b1])
        place = {line: i for i, line in enumerate(first[a0:a1], a0) if ones[line] == 1 == others[line]}
        anchors = _longest_rising([(place[line], j) for j, line in enumerate(second[b0:b1], b0) if line in place])
        if not anchors:  # equal ends still align
            n = 0
            while n < min(a1 - a0, b1 - b0) and first[a0 + n] == second[b0 + n]:
                n += 1
            m = 0
            while m < min(a1 - a0, b1 - b0) - n and first[a1 - 1 - m] == second[b1 - 1 - m]:
                m += 1
            blocks += [(b0, b0 + n)] * (n > 0) + [(b1 - m, b1)] * (m > 0)
            continue
        for i, j in anchors:
            if j < b0:
                continue  # an earlier anchor has grown over it
            low, high = 0, 1
            while i - low > a0 and j - low > b0 and first[i - low - 1] == second[j - low - 1]:
                low += 1
            while i + high < a1 and j + high < b1 and first[i + high] == second[j + high]:
                high += 1
            blocks.append((j - low, j + high))
            todo.append((a0, i - low, b0, j - low))
            a0, b0 = i + high, j + high
        todo.append((a0, a1, b0, b1))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(blocks):
        if merged and merged[-1][1] == start:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose first parts rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        before[k] = ends[at - 1] if at else -1
        tops[at : at + 1], ends[at : at + 1] = [i], [k]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def shortest_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """The shortest range of lines with ``least`` words from each line on, and up to each line.

    Any range with so many words is the union of those within it.
    """
    runs, total, start, todo = [], 0, 0, 0
    for end, count in enumerate(words, 1):
        total += count
        while start < end - 1 and total - words[start] >= least:
            total -= words[start]
            start += 1
        if total >= least:
            runs += [(i, end) for i in range(todo, start + 1)] or [(start, end)]
            todo = start + 1
    return runs


def _hashed_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The shortest runs of each document with a hash of their lines."""
    powers = [1]
    for batch in batches:
        docs, keys, places = [], [], []
        for doc_id, hashes, words in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "hashes", "words"))):
            sums = [0]
            for line in hashes:
                sums.append((sums[-1] * BASE + line) % PRIME)
            while len(powers) < len(sums):
                powers.append(powers[-1] * BASE % PRIME)
            runs = shortest_runs(words, least)
            docs += [doc_id] * len(runs)
            keys += [(sums[end] - sums[start] * powers[end - start]) % PRIME & 0xFFFFFFFFFFFFFFFF for start, end in runs]
            places += runs
        start, end = np.array(places, np.int32).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(start), pa.array(end)], ["doc_id", "run", "start", "end"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line numbers within the runs of each document, which are sorted by their start."""
    for batch in batches:
        found = []
        for runs in batch.column("runs").to_pylist():
            lines, done = [], 0
            for run in runs:
                lines += range(max(done, run["start"]), run["end"])
                done = max(done, run["end"])
            found.append(lines)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "lines"])


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _shared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Line numbers of the later document to delete, for each pair of documents."""
    for batch in batches:
        first, second, words = (batch.column(c).to_pylist() for c in ("first", "second", "words"))
        found = [[k for start, end in patience_blocks(a, b) if sum(w[start:end]) >= least for k in range(start, end)] for a, b, w in zip(first, second, words)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "lines"])


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, line) of all lines, counted from 0, that belong to a passage of an earlier document.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller ``doc_id``.
    """
    trimmed = F.transform(_lines(F.col("text")), lambda line: F.trim(line))
    listed = materialize(
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", trimmed.alias("line"))
        .select("doc_id", F.transform("line", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("line", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " ")))).alias("words")),
        "lines",
    )
    runs = materialize(listed.mapInArrow(lambda batches: _hashed_runs(batches, block_words), "doc_id long, run long, start int, end int"), "runs")
    held = materialize(runs.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").drop("last"), "repeated_runs")
    again = runs.join(held, "run").where("doc_id > source").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    whole = again.mapInArrow(_covered, "doc_id long, lines array<int>")

    line = listed.select("doc_id", F.posexplode(F.arrays_zip("hashes", "words")).alias("place", "l")).select("doc_id", "place", F.col("l.hashes").alias("hash"), F.col("l.words").alias("words")).where("words > 0")
    source = line.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    repeated = materialize(line.join(source.select("hash", "source"), "hash"), "repeated_lines")
    lines_of = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "hash", "words"))).alias("l"))
    ahead = lambda x, i: F.transform(F.slice("l", i + 2, CLOSE), lambda y: F.struct(F.xxhash64(x["hash"], y["hash"]).alias("hash"), (x["words"] + y["words"]).alias("words")))
    close = materialize(lines_of.select("doc_id", F.explode(F.flatten(F.transform("l", ahead))).alias("p")).select("doc_id", "p.*"), "close_lines")
    brought = close.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").select("hash", "source")
    shared = repeated.select("doc_id", "source", "words").union(close.join(brought, "hash").select("doc_id", "source", "words")).where("doc_id > source")
    pairs = shared.groupBy("doc_id", "source").agg(F.sum("words").alias("shared")).where(F.col("shared") >= block_words)
    first = listed.select(F.col("doc_id").alias("source"), F.col("hashes").alias("first"))
    aligned = pairs.select("doc_id", "source").join(first, "source").join(listed.withColumnRenamed("hashes", "second"), "doc_id").select("doc_id", "first", "second", "words")
    parted = aligned.mapInArrow(lambda batches: _shared(batches, block_words), "doc_id long, lines array<int>")
    return whole.union(parted).select("doc_id", F.explode("lines").alias("line")).distinct()


def drop_repeated_lines(df: DataFrame, block_words: int = BLOCK_WORDS, removed: str = "removed_lines") -> DataFrame:
    """``df`` without the passages that an earlier document has; column ``removed`` counts the deleted lines.

    A passage is a run of equal lines, in the same order in both documents, of
    ``block_words`` words or more; spaces around a line do not matter. Shorter
    repeats, such as a shared heading, stay. Earlier means a smaller ``doc_id``,
    so the first document with a passage keeps it, and a full copy of an earlier
    document ends with an empty text. Null texts and rows with a null ``doc_id``
    stay as they are, rows that repeat a ``doc_id`` are not compared with each
    other, and all other columns are kept.
    """
    df = df.drop(removed)
    gone = repeated_lines(df.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), block_words).groupBy("doc_id").agg(F.collect_set("line").alias("gone_"))
    lines = _lines(F.col("text"))
    left = F.filter(lines, lambda line, i: ~F.array_contains("gone_", i))
    joined = df.join(gone, "doc_id", "left")
    text = F.when(F.col("gone_").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    others = [F.col(f"`{name}`") if name != "text" else text.alias("text") for name in df.columns]
    return joined.select(*others, F.coalesce(F.size("gone_"), F.lit(0)).alias(removed))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after the removal of repeated passages."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
