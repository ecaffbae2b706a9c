"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. Each model sees the words of a text
and the probabilities of the categories before it. While training, those
probabilities come from models that did not see the text (out-of-fold), so later
models learn how far earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.llm.words import word_hashes

#: Labelled texts that training reads at most for each value of the last category.
TRAINING_TEXTS = 4000
#: Distinct words of one text that training reads at most, chosen by their hashes.
TRAINING_WORDS = 1000
FOLDS = 4
#: Words that a category's model may use, and how far (in standard deviations) their share must differ.
WORDS, DIFFERENCE = 500, 4.0


@dataclass
class Chain:
    """``words``: sorted word hashes; ``weights``: a row per category for the words, then one for each earlier category."""

    categories: list[str]
    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    offset: np.ndarray

    def probabilities(self, owner: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
        """For words (each at most once a text) that belong to the texts ``owner``."""
        place = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        known = self.words[place] == words if len(self.words) else np.zeros(len(words), bool)
        owner, place = owner[known], place[known]
        out = np.zeros((texts, len(self.categories)))
        for k in range(len(self.categories)):
            score = np.bincount(owner, self.weights[k][place], texts) + out @ self.earlier[k] + self.offset[k]
            out[:, k] = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and offset (last) of a regularised logistic regression with both classes weighing the same, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weigh = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum())) * len(y)
    keep = np.r_[np.ones(x.shape[1] - 1), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weigh * (p - y)) + keep * w
        w -= np.linalg.solve((x * (weigh * p * (1 - p))[:, None]).T @ x + np.diag(keep), slope)
    return w


def train(texts: list[np.ndarray], labels: np.ndarray, categories: list[str], seed: int = 3) -> Chain:
    """Fit the chain; ``texts`` holds the distinct word hashes of each text, ``labels`` a column per category."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    every, place = np.unique(np.concatenate(texts) if texts else np.zeros(0, np.int64), return_inverse=True)
    chosen = np.zeros(len(every), bool)
    for k in range(len(categories)):
        y = labels[:, k].astype(bool)
        yes, no = (np.bincount(place[y[owner] == side], minlength=len(every)) for side in (True, False))
        n, m = max(1, y.sum()), max(1, (~y).sum())
        share = (yes + no + 1) / (n + m + 2)
        apart = np.abs(yes / n - no / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
        best = np.argsort(-apart, kind="stable")[:WORDS]
        chosen[best[apart[best] >= DIFFERENCE]] = True
    words = every[chosen]
    x = np.zeros((len(texts), len(words)))
    x[owner[chosen[place]], np.searchsorted(words, every[place[chosen[place]]])] = 1
    fold = np.random.default_rng(seed).integers(0, FOLDS, len(texts))
    size = len(categories)
    chain, before = Chain(categories, words, np.zeros((size, len(words))), np.zeros((size, size)), np.zeros(size)), np.zeros((len(texts), 0))
    for k in range(size):
        y, seen = labels[:, k].astype(bool), np.column_stack([x, before])
        w = _logistic(seen, y)
        chain.weights[k], chain.earlier[k, :k], chain.offset[k] = w[: len(words)], w[len(words) : -1], w[-1]
        unseen = np.zeros(len(texts))
        for f in range(FOLDS):
            w = _logistic(seen[fold != f], y[fold != f])
            unseen[fold == f] = 1 / (1 + np.exp(-np.clip(seen[fold == f] @ w[:-1] + w[-1], -30, 30)))
        before = np.column_stack([before, unseen])
    return chain


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], texts: int = TRAINING_TEXTS) -> Chain:
    """Train on at most ``texts`` labelled documents with, and as many without, the last of ``categories``.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the order of the
    chain; rows with a null label are left out. Rows that repeat an id teach once each.
    """
    told, last = labels.select("doc_id", *categories).dropna(), F.col(categories[-1]).cast("int")
    # Documents are drawn by their labels alone, so that only the texts of those drawn are fetched.
    drawn = [told.where(last == value).orderBy(F.xxhash64("doc_id"), *categories).limit(texts) for value in (0, 1)]
    words = F.slice(F.array_sort(F.array_distinct(word_hashes(F.col("text")))), 1, TRAINING_WORDS)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", words.alias("words"), *categories).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["doc_id"], r["words"]))
    return train([np.array(r["words"], np.int64) for r in rows], np.array([[r[c] for c in categories] for r in rows]).reshape(len(rows), len(categories)), categories)


def score(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """(doc_id, a boolean and a probability ``p_...`` per category) for every row of ``docs``, by its whole text.

    A null or empty text has no words and gets the low probabilities of such a text.
    """
    columns = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            ends = np.asarray(lists.offsets)
            owner, words = np.repeat(np.arange(len(lists)), np.diff(ends)), np.asarray(lists.values)[ends[0] : ends[-1]]
            found = np.isin(words, chain.words)
            once = np.unique(np.stack([owner[found], words[found]]), axis=1)
            told = chain.probabilities(once[0], once[1], len(lists))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(told[:, k]) for k in range(len(columns)))], ["doc_id", *columns])

    told = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_hashes(F.col("text")).alias("words")).mapInArrow(run, ", ".join(["doc_id long", *(f"`{c}` double" for c in columns)]))
    return told.select("doc_id", *((F.col(f"p_{c}") >= threshold).alias(c) for c in reversed(chain.categories)), *reversed(columns))
