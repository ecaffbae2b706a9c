"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a text, each keeps its highest
response in a window of fixed length, and a softmax layer turns those into
language probabilities. The network is trained here, in numpy, on a bounded
number of labelled texts; every text is then judged over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
#: Labelled texts that training reads at most, dealt evenly to the languages, and windows of each.
TRAINING_TEXTS = 4000
TRAINING_WINDOWS = 4
EPOCHS = 12
#: Windows judged at once, so that the responses stay in the processor's cache.
BLOCK = 64
#: Runs of four letters count as known if this share of a language's training texts has them.
KNOWN_SHARE = 0.02
#: Runs that a text must have for their familiarity to be judged, and the size of the table that holds the known ones.
LEAST_RUNS, RUN_TABLE = 60, 1 << 20
#: Bytes of a text whose runs are hashed at once, and bytes that are cut into windows at once.
STRETCH, PORTION = 1 << 18, 1 << 20


@dataclass
class ByteNetwork:
    """``taps[w][i]``: response of each filter of width w to the byte at place i; ``dense``: pooled responses to languages.

    ``known`` marks, for each language, the hashes of letter runs that are common in its training texts.
    """

    languages: list[str]
    taps: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray
    known: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, one table for every two adjacent taps, indexed by a pair of bytes."""
        return [[(t[i][:, None, :] + t[i + 1][None, :, :]).reshape(65536, -1) for i in range(0, w, 2)] for w, t in self.taps.items()]

    def pooled(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        found = []
        for width, parts in zip(self.taps, tables):
            n = windows.shape[1] - width + 1
            response = parts[0].take(pairs[:, :n], axis=0)
            for k, part in enumerate(parts[1:], 1):
                response += part.take(pairs[:, 2 * k : 2 * k + n], axis=0)
            found.append(response.max(axis=1))
        return np.maximum(np.concatenate(found, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for start in range(0, len(windows), BLOCK):
            out[start : start + BLOCK] = _softmax(self.pooled(windows[start : start + BLOCK], tables) @ self.dense + self.offset)
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def _runs(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of four bytes that belong to letters or are spaces."""
    letter = (data >= 128) | (data == 32) | (data >= 97) & (data <= 122)
    value = np.zeros(max(0, len(data) - 3), np.uint32)
    for i in range(4 if len(value) else 0):
        value = value << np.uint32(8) | data[i : i + len(value)]
    whole = letter[:-3] & letter[1:-2] & letter[2:-1] & letter[3:] if len(value) else np.zeros(0, bool)
    return value[whole] * np.uint32(0x9E3779B1) >> np.uint32(12)


def _familiar(data: np.ndarray, known: np.ndarray) -> float:
    """Share of the letter runs of a text that are known; 1 if there are too few to judge."""
    runs = found = 0
    for start in range(0, len(data), STRETCH):
        part = _runs(data[start : start + STRETCH + 3])
        runs, found = runs + len(part), found + int(known[part].sum())
    return found / runs if runs >= LEAST_RUNS else 1.0


def _known_runs(texts: list[str], languages: list[str]) -> np.ndarray:
    """A row for each language, in alphabetical order: which hashes of letter runs are common in its texts."""
    known = []
    for name in sorted(set(languages)):
        held, own = np.zeros(RUN_TABLE, np.int32), [text for text, language in zip(texts, languages) if language == name]
        for text in own:
            held[np.unique(_runs(np.frombuffer(text.lower().encode("utf-8"), np.uint8)))] += 1
        known.append(held >= max(1, KNOWN_SHARE * len(own)))
    return np.array(known)


def _windows(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text of ``data`` from ``starts`` on, and the number of each one's text.

    The last window of a text is moved back to end with it; a shorter text is filled up with zeros.
    """
    counts = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    place = np.maximum(0, np.minimum(place, sizes[owner] - WINDOW))
    columns = np.arange(WINDOW)
    inside = place[:, None] + columns < sizes[owner][:, None]
    at = np.where(inside, (starts[owner] + place)[:, None] + columns, 0)
    return np.where(inside, data[at] if len(data) else 0, 0).astype(np.uint8), owner


def train(texts: list[str], languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on random crops of the texts; crops differ in length, so short texts work too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target_of = {name: i for i, name in enumerate(names)}
    crops, targets = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.lower().encode("utf-8"), np.uint8)
        for _ in range(min(TRAINING_WINDOWS, 1 + len(data) // WINDOW)):
            size = WINDOW if rng.random() < 0.5 else int(rng.integers(12, WINDOW))
            start = int(rng.integers(0, max(1, len(data) - size + 1)))
            crop = np.zeros(WINDOW, np.uint8)
            crop[: len(data[start : start + size])] = data[start : start + size]
            crops.append(crop)
            targets.append(target_of[language])
    x, y = np.array(crops), np.array(targets)
    balance = len(y) / (len(names) * np.maximum(1, np.bincount(y, minlength=len(names))))
    net = ByteNetwork(
        names,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
        _known_runs(texts, languages),
    )
    weights = [*net.taps.values(), net.bias, net.dense, net.offset]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 128):
            pick = order[start : start + 128]
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for i, gradient in enumerate(_gradients(net, x[pick], y[pick], balance)):
                mean[i] += 0.1 * (gradient - mean[i])
                square[i] += 0.001 * (gradient * gradient - square[i])
                weights[i] -= rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-6)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted cross-entropy, in the order taps, bias, dense, offset."""
    rows, pooled, best = np.arange(len(x)), [], []
    for width, taps in net.taps.items():
        n = WINDOW - width + 1
        response = sum(taps[i][x[:, i : i + n]] for i in range(width))
        best.append(response.argmax(axis=1))
        pooled.append(response.max(axis=1))
    features = np.maximum(np.concatenate(pooled, axis=1) + net.bias, 0)
    error = _softmax(features @ net.dense + net.offset)
    error[rows, y] -= 1
    error *= balance[y][:, None] / len(x)
    back = (error @ net.dense.T) * (features > 0)
    found = []
    for k, (width, taps) in enumerate(net.taps.items()):
        gradient, own = np.zeros_like(taps), back[:, k * FILTERS : (k + 1) * FILTERS]
        for i in range(width):
            np.add.at(gradient[i], (x[rows[:, None], best[k] + i], np.arange(FILTERS)[None, :]), own)
        found.append(gradient)
    return [*found, back.sum(axis=0), features.T @ error, error.sum(axis=0)]


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", texts: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on at most ``texts`` distinct texts of ``labelled``, as many of each language as there are.

    Copies of a text count once, so they neither crowd out other texts nor hide a language that has few. Rows without a text or a language teach nothing; without any other row there is no network (None).
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("t"), F.col(language).alias("l")).withColumn("h", F.xxhash64("t"))
    found = {row.l: row["count"] for row in known.select("l", "h").distinct().groupBy("l").count().orderBy(F.desc("count")).limit(texts).collect()}
    if not found:
        return None
    room = 64 * WINDOW  # of a longer text, a stretch of that size from a place that its hash decides
    place = F.pmod("h", F.greatest(F.lit(1), F.length("t") - room)).cast("int") + 1
    drawn = known.withColumn("t", F.substring(F.col("t"), place, F.lit(room)))
    rows, each = [], max(1, texts // len(found))
    for name in sorted(found):
        share = min(1.0, (2 * each + 50) / found[name])  # few more rows than wanted reach the driver
        rows += drawn.where((F.col("l") == name) & (F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)))).groupBy("l", "h").agg(F.min("t").alias("t")).orderBy("h").limit(each).collect()
    return train([row.t for row in rows], [row.l for row in rows])


def predict(df: DataFrame, network: ByteNetwork | None, text: str = "text", told: tuple[str, str, str] = ("lang_pred", "score", "familiar")) -> DataFrame:
    """``df`` with the columns named in ``told``: the language, its mean probability over all windows, and how familiar the text is.

    The network can only choose among the languages it knows. ``familiar`` tells
    whether the text may be in one of them at all: the share of its runs of four
    letters that are common in the training texts, or 1 for a text too short to
    judge. A text that is null or has no letter gets ``und`` and twice 0, and so
    does every text if there is no network. Columns of these names are replaced.
    """
    df = df.drop(*told)
    if network is None:
        return df.withColumns(dict(zip(told, (F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)))))
    judged = "judged_text"
    while judged in df.columns:
        judged += "_"

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, languages = network.pair_tables(), np.array(network.languages, object)
        for whole in columns:
            for first in range(0, len(whole), 512):
                texts = whole.slice(first, 512).cast(pa.large_binary())
                valid = np.asarray(texts.is_valid())
                ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
                total = np.zeros((len(texts), len(languages)))
                worded = np.flatnonzero(valid)
                for own in np.array_split(worded, 1 + int(ends[-1] - ends[0]) // PORTION) if len(worded) else []:
                    windows, owner = _windows(data, ends[own], ends[own + 1] - ends[own])
                    np.add.at(total, own[owner], network.probabilities(windows, tables))
                share = total / np.maximum(1e-9, total.sum(axis=1, keepdims=True))
                best = share.argmax(axis=1)
                familiar = np.ones(len(texts))
                familiar[worded] = [_familiar(data[ends[i] : ends[i + 1]], network.known[best[i]]) for i in worded]
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(np.where(valid, languages[best], UNDETERMINED), pa.string()),
                        pa.array(np.where(valid, np.clip(share.max(axis=1), 0, 1), 0.0), pa.float64()),
                        pa.array(np.where(valid, familiar, 0.0), pa.float64()),
                    ],
                    ["language", "score", "familiar"],
                )

    # Only the text goes to Python, not the row around it. Nondeterministic: a filter on the result must not judge the text a second time.
    judge = F.arrow_udf(run, "language string, score double, familiar double").asNondeterministic()
    found = df.withColumn(judged, judge(F.when(F.col(text).rlike(r"\p{L}"), F.lower(text))))
    return found.withColumns({name: found[judged][part] for name, part in zip(told, ("language", "score", "familiar"))}).drop(judged)


def held_out() -> Column:
    """The fifth of documents that training never sees, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a network that learned from the documents not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = fit(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text", "familiar")
