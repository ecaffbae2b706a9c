"""Near-duplicate texts by BagMinHash signatures over bags of word shingles.

A text is a bag: each run of five words with the number of times it occurs. The
signature holds, per slot, the first point of Poisson processes that belong to
the shingles. The counts are cut into levels (0, 1], (1, 2], (2, 4], (4, 8] and
so on; every level of a shingle has a process of its own whose rate is the
level's width, and a point of a level that the count covers in part counts only
if it lies within the count. Two signatures then agree in a slot with exactly
the probability of the weighted Jaccard similarity of the two bags. Only points
before a time by which all slots are filled are ever drawn.

Texts whose signatures agree in a whole band are candidates. Their bags are
compared in full, and linked texts form groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.operators.components import connected_components
from careops.llm.words import word_hashes
from careops.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares one of 20 bands of 5 slots with a probability over 0.999.
BANDS, SLOTS_IN_BAND = 20, 5
SLOTS = BANDS * SLOTS_IN_BAND
#: Short texts are signed together, up to about so many shingles and slots, and at least so many points drawn at once.
SIGNED_AT_ONCE, LEAST_DRAWS = 50_000, 8_000
#: Members of each candidate group that all others are compared with first.
CENTRES = 4
#: Texts compared at once in the groups that this leaves in several parts, and shingles of them.
BLOCK, COLUMNS = 512, 4096
#: Up to so many ids or pairs are sent to every task to fetch texts and bags; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close ones become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from scrambled bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle."""
    words = words.astype(np.uint64, copy=False)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return _mix(found)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures, a row per bag of distinct keys and their counts: per slot, what tells its first point from all others.

    Times are sums whose rounding depends on the other bags, so they only decide which point is first.
    """
    counts = np.concatenate([c for _, c in bags])
    bag = np.repeat(np.arange(len(bags)), [len(k) for k, _ in bags])
    until = SLOTS * (np.log(SLOTS) + 3) / np.bincount(bag, counts)
    levels = 1 + np.ceil(np.log2(counts)).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    rate = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    base = np.where(level > 0, rate, 0.0)
    seed = _mix(np.concatenate([k for k, _ in bags])[owner] + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    bag, weight = bag[owner], counts[owner]
    first, winner = np.full(len(bags) * SLOTS, np.inf), np.zeros(len(bags) * SLOTS, np.uint64)
    unfilled = np.ones(len(bags), bool)
    while unfilled.any():
        alive = np.flatnonzero(unfilled[bag])
        time, drawn = np.zeros(len(alive)), 0
        while len(alive):
            block = max(1, LEAST_DRAWS // len(alive))
            draws = np.arange(drawn, drawn + block, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bits = _mix(seed[alive][:, None] + draws)
            times = time[:, None] + np.cumsum(-np.log(_uniform(bits)), axis=1) / rate[alive][:, None]
            row, column = np.nonzero(times <= until[bag[alive]][:, None])
            at, point, row = times[row, column], _mix(bits[row, column] ^ np.uint64(0xA0761D6478BD642F)), alive[row]
            within = base[row] + rate[row] * _uniform(_mix(point)) <= weight[row]
            at, point, slot = at[within], point[within], (bag[row] * SLOTS + (point % np.uint64(SLOTS)).astype(np.int64))[within]
            np.minimum.at(first, slot, at)
            won = at == first[slot]
            winner[slot[won]] = point[won]
            until = np.minimum(until, first.reshape(-1, SLOTS).max(axis=1))  # later points of a filled signature cannot win
            more = times[:, -1] <= until[bag[alive]]
            alive, time, drawn = alive[more], times[more, -1], drawn + block
        unfilled = np.isinf(first).reshape(-1, SLOTS).any(axis=1)
        until[unfilled] *= 2
    return winner.reshape(-1, SLOTS)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column without nulls, as views."""
    ends, values = np.asarray(column.offsets), np.asarray(column.values)
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _band_keys(bags: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each bag a key per band of its signature."""
    slots = signatures(bags).reshape(-1, BANDS, SLOTS_IN_BAND)
    key = np.broadcast_to(_mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1)), slots.shape[:2])
    for i in range(SLOTS_IN_BAND):
        key = _mix(key ^ slots[:, :, i])
    return list(key.view(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text: a digest of its words, the size of its bag and a key per band."""
    for batch in batches:
        h1, h2, sizes, bands, bags, held = [], [], [], [], [], 0
        for words in _lists(batch.column("words")):
            digest = np.frombuffer(hashlib.blake2b(words.tobytes(), digest_size=16).digest(), np.int64)
            keys, counts = np.unique(shingles(words), return_counts=True)
            h1.append(digest[0])
            h2.append(digest[1])
            sizes.append(int(counts.sum()))
            bags.append((keys, counts))
            held += SLOTS + len(keys)
            if held >= SIGNED_AT_ONCE:
                bands += _band_keys(bags)
                bags, held = [], 0
        bands += _band_keys(bags) if bags else []
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "h1", "h2", "size", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bag as a set of 32-bit numbers: the second occurrence of a shingle is another element than the first."""
    for batch in batches:
        found = []
        for words in _lists(batch.column("words")):
            keys = np.sort(shingles(words))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            turn = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
            found.append(np.where(turn > 0, _mix(keys + turn.astype(np.uint64)), keys).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "bag"])


def _sent(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bags overlap enough, by the bags themselves; only bags of some pair are shuffled."""
    pairs = _sent(materialize(pairs, "pairs"))
    left = bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")).join(pairs, "a")
    right = bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")).join(_sent(pairs.select("b").distinct()), "b", "left_semi")
    both = F.size(F.array_intersect("bag_a", "bag_b"))
    return left.join(right, "b").where(both >= THRESHOLD * (F.size("bag_a") + F.size("bag_b") - both)).select("a", "b")


def _placed(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of the candidate groups with the component they are in so far."""
    return shared.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id")).drop("component")


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs in different components whose sizes allow the wanted similarity at all."""
    fits = F.least("size", "other_size") >= THRESHOLD * F.greatest("size", "other_size")
    return rows.where(fits & (F.col("part") != F.col("other_part"))).select(F.col("doc_id").alias("a"), F.col("other").alias("b")).distinct()


def _open(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of the candidate groups that lie in more than one component, with the size of the group."""
    placed = _placed(shared, parts)
    keys = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("members"))
    return placed.join(keys.where("low < high").select("key", "members"), "key")


def _star(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of a few members of each candidate group and all others of the group."""
    placed = _open(shared, parts).withColumn("order", F.xxhash64("doc_id"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("order"))).where(F.col("rank") <= CENTRES)
    centres = ranked.select("key", F.col("doc_id").alias("other"), F.col("size").alias("other_size"), F.col("part").alias("other_part"), F.col("order").alias("other_order"))
    return _pairs(placed.join(centres, "key").where("order > other_order"))


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """One link for any two components that are linked within a block of texts, or between two blocks.

    The overlaps of all bags are a product of 0/1 matrices with a column for each shingle that occurs twice.
    """
    ids, parts, block = (rows.column(c).to_numpy() for c in ("doc_id", "part", "block"))
    bags = [np.asarray(bag.values) for bag in rows.column("bag")]
    sizes = np.array([len(bag) for bag in bags])
    left, right = (np.flatnonzero(block == k.as_py()) for k in key[1:])
    both = np.zeros((len(left), len(right)), np.float32)
    if len(np.unique(parts)) > 1:
        _, column, times = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(bags)), sizes)
        repeated = times[column] > 1
        column, owner = (np.cumsum(times > 1) - 1)[column[repeated]], owner[repeated]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            held = np.zeros((len(bags), COLUMNS), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            both += held[left] @ held[right].T
    near = both >= THRESHOLD * (sizes[left][:, None] + sizes[right][None, :] - both)
    i, j = np.nonzero(near & (parts[left][:, None] != parts[right][None, :]))
    _, first = np.unique(np.stack([parts[left[i]], parts[right[j]]]), axis=1, return_index=True)
    return pa.table({"a": ids[left[i[first]]], "b": ids[right[j[first]]]})


def _rest(shared: DataFrame, parts: DataFrame, bags: DataFrame) -> DataFrame:
    """Links between the components of each candidate group, from all its texts, block by block."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = _open(shared, parts).select("key", "doc_id", "part", blocks.alias("blocks")).join(bags, "doc_id")
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "part", "block", "bag")
    return dealt.groupBy("key", "low", "high").applyInArrow(_compare, "a long, b long")


def group_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Groups of texts that are linked by a weighted Jaccard similarity of at least 0.8 over five-word shingles.

    Returns one row per input row: ``doc_id`` and ``group_id``, the smallest
    ``doc_id`` of its group. Texts are compared whole, by their words; a text of
    fewer than five words is one shingle. A text without words, also a null one,
    is a group of its own, and so is a row with a null ``doc_id`` (its group is
    null). Rows that repeat a ``doc_id`` count as one document.
    """
    docs = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    worded = lambda rows: rows.where("doc_id is not null").select("doc_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    signed = materialize(worded(docs).mapInArrow(_sign, "doc_id long, h1 long, h2 long, size long, bands array<long>"), "signatures")
    classes = materialize(signed.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "size", "bands")).alias("r")).select("h1", "h2", "r.*"), "classes")
    banded = classes.select("doc_id", "size", F.explode("bands").alias("key"))
    shared = materialize(banded.join(banded.groupBy("key").count().where("count > 1").select("key"), "key"), "candidates")
    bags = materialize(worded(docs.join(_sent(shared.select("doc_id").distinct()), "doc_id", "left_semi")).mapInArrow(_bags, "doc_id long, bag array<int>"), "bags")
    parts = connected_components(shared.select("doc_id", "doc_id").limit(0))
    for compare in (lambda: _similar(_star(shared, parts), bags), lambda: _rest(shared, parts, bags)):
        found = materialize(compare(), "links")
        if not found.isEmpty():
            parts = connected_components(parts.toDF("a", "b").union(found))
    groups = signed.select("doc_id", "h1", "h2").join(classes.select("h1", "h2", F.col("doc_id").alias("node")), ["h1", "h2"]).join(parts, "node", "left")
    groups = groups.groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("group_id"))
    return docs.select("doc_id").join(groups, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one(df: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The documents of ``df`` that stay: one of each group of near-duplicates, that with the smallest ``doc_id``.

    All columns stay as they are. Of rows that repeat a ``doc_id`` one stays; rows with a null one all do.
    ``groups`` is the result of :func:`group_texts` for ``df``, if the caller has it.
    """
    kept = (group_texts(df) if groups is None else groups).where("doc_id = group_id").select("doc_id").distinct()
    known = df.where("doc_id is not null").join(kept, "doc_id", "left_semi").select(df.columns).dropDuplicates(["doc_id"])
    return known.union(df.where("doc_id is null"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document stays."""
    groups = group_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))
