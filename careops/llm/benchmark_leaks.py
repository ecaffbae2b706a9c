"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed is a mask over a window of words: positions marked 1 are hashed, the
others are ignored, so a changed word in an ignored place does not hide a match.
Every window of every training text is hashed with each mask and looked up among
the hashes of the benchmark. Around a hit the text is laid beside the benchmark
item, word by word, and the best matching stretch decides, so single changed
words are tolerated there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm.words import word_hashes
from careops.session import materialize

#: Masks of equal weight whose ignored places differ.
MASKS = ("1110111", "11010011001", "1010110011")
#: Matching words, less changed ones, that make a leak; a short item needs this share of its words.
LEAK_WORDS, LEAK_SHARE = 13, 0.7
#: Up to so many benchmark windows are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Likewise for the alignments found; each holds a benchmark item.
BROADCAST_ALIGNMENTS = 50_000


def _windows(df: DataFrame, words: str, at: str, seed: str) -> DataFrame:
    """A row for each mask and place: the hash of the words under the mask, from place ``at`` on."""

    def hashed(number: int, mask: str) -> Column:
        places = [i for i, mark in enumerate(mask) if mark == "1"]
        under = [F.get(words, F.col(at) + i) for i in places]
        return F.when(F.col(at) + len(mask) <= F.size(words), F.xxhash64(F.lit(number), *under))

    last = F.size(words) - min(map(len, MASKS))
    placed = df.withColumn(at, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    return placed.withColumn(seed, F.explode(F.array(*(hashed(k, mask) for k, mask in enumerate(MASKS))))).where(F.col(seed).isNotNull())


def _overlap(text: str, start: Column, item: Column) -> Column:
    """Score of the best stretch when ``item`` lies on ``text`` from word ``start`` on: matching words less changed ones."""
    same = F.transform(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.coalesce(F.get(text, start + i) == F.get(item, i), F.lit(False)))
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, hit: Column) -> Column:
        run = F.greatest(F.lit(0), state["run"] + F.when(hit, 1).otherwise(-1))
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(same, zero, step, lambda state: state["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that hold a passage of ``benchmark``: (doc_id, item_id, words), a row per document and item.

    ``words`` is the score of the longest overlap. An overlap counts from 13
    words on, or from 70 % of a shorter item; case and punctuation do not matter.
    Null and empty texts and rows with a null ``doc_id`` match nothing, and neither do items of fewer than seven
    words, which are too short to tell from chance. Repeated rows of either
    table give one row.
    """
    items = materialize(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct().where(F.size("item") >= min(map(len, MASKS))), "benchmark"
    )
    seeds = materialize(_windows(items, "item", "item_at", "seed").select("seed", "item_id", "item_at"), "seeds")
    if seeds.count() <= BROADCAST_WINDOWS:
        seeds = F.broadcast(seeds)
    found = _windows(docs.select("doc_id", word_hashes(F.col(f"`{text}`")).alias("doc_words")), "doc_words", "at", "seed").join(seeds, "seed")
    # Many seeds agree in one alignment; only distinct alignments are shuffled, without the texts.
    alignments = materialize(found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct().join(items, "item_id"), "alignments")
    hits = alignments.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "start")).alias("hits"))
    if alignments.count() <= BROADCAST_ALIGNMENTS:
        hits = F.broadcast(hits)
    met = docs.select("doc_id", F.col(f"`{text}`").alias("text")).join(hits, "doc_id").select("doc_id", "hits", word_hashes(F.col("text")).alias("doc_words"))
    scored = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), F.size(h["item"]).alias("size"), _overlap("doc_words", h["start"], h["item"]).alias("words")))
    scores = met.select("doc_id", F.explode(scored).alias("s")).select("doc_id", "s.*")
    return scores.where(F.col("words") >= F.least(F.lit(LEAK_WORDS), F.ceil(LEAK_SHARE * F.col("size")))).groupBy("doc_id", "item_id").agg(F.max("words").alias("words"))


def drop_leaks(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``df`` without the documents that hold a benchmark passage; rows with a null ``doc_id`` stay."""
    return df.join(find_leaks(df, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(df.columns)


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the item and the size of the overlap."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
