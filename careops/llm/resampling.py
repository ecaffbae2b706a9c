"""Documents drawn so that they resemble a target collection (importance resampling).

Runs of one to three words are hashed into buckets. How much more often a bucket
occurs in the target than in the documents, on a logarithmic scale, is its gain,
and a document's weight is the sum of the gains of its features. Noise that
follows from the document's id is added, so that taking the highest scores draws
documents in proportion to their weights without replacement.

The scores are written once. A search by halving then finds the score, and among
equal scores the id, down to which documents are drawn: each step counts exactly
how many lie above a few thresholds. Only the drawn documents are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.session import materialize

BUCKETS, LONGEST = 10_000, 3
#: Documents with fewer words are never drawn, and how many percent of the others are.
LEAST_WORDS, PERCENT = 20, 5
#: Thresholds counted in one job; with 15 of them a job halves the range four times.
THRESHOLDS = 15

#: Letters and digits after lower-casing; every byte of a character outside ASCII belongs to a word.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of up to three words."""
    words = WORD.findall(text.encode("utf-8").lower()) if text else []
    runs, found = [crc32(word) for word in words], []
    joined = [b" " + word for word in words]
    for size in range(1, LONGEST + 1):
        found += runs
        runs = list(map(crc32, joined[size:], runs))  # each run goes on with its next word
    return len(words), np.array(found, np.int64) % BUCKETS


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def count_features(texts: DataFrame) -> np.ndarray:
    """How many features of the only column of ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in _slices(batches):
            total += np.bincount(np.concatenate([features(text)[1] for text in batch.column(0).to_pylist()]), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target than in the documents."""
    source, wanted = documents.astype(float), target.astype(float)
    ratio = (wanted + 1) * (source.sum() + BUCKETS) / ((source + 1) * (wanted.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, words, n_features, weight) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [features(text) for text in batch.column("text").to_pylist()]
            numbers = [[n for n, _ in found], [len(f) for _, f in found], [int(gain[f].sum()) for _, f in found]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers)], ["doc_id", "words", "n_features", "weight"])

    return docs.mapInArrow(run, "doc_id long, words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths that follows from ``doc_id``."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _search(low: int, high: int, count: Callable[[list[int]], list[int]], wanted: int) -> int:
    """The smallest number x in low..high with count(x) >= wanted, where counts rise with x and that of high suffices."""
    while low < high:
        steps = min(THRESHOLDS, high - low)
        cuts = [low + (high - low) * k // (steps + 1) for k in range(1, steps + 1)]
        for cut, found in zip(cuts, count(cuts)):
            if found >= wanted:
                high = cut
                break
            low = cut + 1
    return low


def cutoff(scores: DataFrame, wanted: int) -> tuple[int, int] | None:
    """The score and id of the last of the ``wanted`` rows with the highest scores; smaller ids come first.

    ``scores`` has ``doc_id`` and ``score`` without nulls; None if no row is wanted.
    """
    if wanted < 1:
        return None

    def counts(rows: DataFrame, within: Callable[[int], Column]) -> Callable[[list[int]], list[int]]:
        return lambda cuts: list(rows.agg(*(F.count_if(within(cut)).alias(f"c{k}") for k, cut in enumerate(cuts))).first())

    low, high = scores.agg(F.min("score"), F.max("score")).first()
    score = -_search(-high, -low, counts(scores, lambda cut: F.col("score") >= -cut), wanted)
    equal = scores.where(F.col("score") == score)
    above, (low, high) = scores.where(F.col("score") > score).count(), equal.agg(F.min("doc_id"), F.max("doc_id")).first()
    return score, _search(low, high, counts(equal, lambda cut: F.col("doc_id") <= cut), wanted - above)


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``rank``: each task sorts a range of scores, and ranks go on from one range to the next."""
    order = [F.desc("score"), F.asc("doc_id")]
    # The id tells a row's range (upper bits) and its place in the range.
    placed = materialize(drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.select("*", F.shiftright("place", 33).alias("range"), (F.col("place").bitwiseAND((1 << 33) - 1) + 1).alias("within")).drop("place")
    sizes = placed.groupBy("range").agg(F.max("within").alias("size"))  # a row for each task of the sort
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("range", before.alias("before"))
    return placed.join(starts, "range").withColumn("rank", F.col("before") + F.col("within")).drop("range", "within", "before")


def score_documents(docs: DataFrame, target: DataFrame, seed: int = 42, percent: int = PERCENT) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text) for a draw that resembles the texts of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is
    null for documents that are not drawn. A null or wordless text has no features
    and weight 0. Rows with a null ``doc_id`` have no score and are not drawn. Rows
    that repeat an id are documents of their own; equal ones rank in any order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gain = gains(count_features(docs.select("text")), count_features(target.select("text")))
    scores = materialize(weigh(docs, gain).withColumn("score", F.col("weight") + noise(seed)), "scores")
    suited = scores.where(F.col("score").isNotNull() & (F.col("words") >= LEAST_WORDS)).select("doc_id", "score")
    wanted = percent * suited.count() // 100
    last = cutoff(suited, wanted)
    told = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scores.select(*told, F.lit(None).cast("long").alias("rank"))
    score, doc_id = last
    above = (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))
    chosen = F.coalesce((F.col("words") >= LEAST_WORDS) & above, F.lit(False))
    # Rows that repeat the last id can be more than are wanted.
    ranked = _ranked(scores.where(chosen).select(*told)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*told, "rank").union(scores.where(~chosen).select(*told, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, seed: int = 42, percent: int = PERCENT) -> DataFrame:
    """The drawn rows of ``docs``, with all their columns."""
    drawn = score_documents(docs, target, seed, percent).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well every document fits the benchmark texts, and which ones a draw of five percent takes."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return score_documents(docs, target)
