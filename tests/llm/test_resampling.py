import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from careops.llm import resampling
from careops.llm.resampling import resample, score_documents

PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = PATTERN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target):
    """Rows of the result by counting and sorting everything in one place."""
    found = {i: runs(text) for i, text in docs}
    s, t = (Counter(f for _, features in part for f in features) for part in (found.values(), [runs(text) for text in target]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = {}
    for i, (words, features) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows[i] = (words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: n for n, i in enumerate(order[: 5 * len(order) // 100], 1)}
    return {(i, *row[1:], rank.get(i)) for i, row in rows.items()}


def documents(n):
    words = "red Green blue ÄPFEL naïve 7 x9 house-boat 東京 tree".split()
    return [(i, " ".join(words[(i * k + k * k) % len(words)] for k in range(5 + i % 60))) for i in range(n)]


def test_equals_plain_ranking(spark):
    docs = documents(900) + [(5000, None), (5001, ""), (5002, "?!"), (5003, "word " * 30000)]
    target = ["red house tree boat", "blue äpfel 7", None]
    df = spark.createDataFrame([(i, text, "x", 1) for i, text in docs], "doc_id long, text string, rank string, score int").repartition(4)
    wanted = spark.createDataFrame([(1, text) for text in target], "item_id long, text string")
    expected = plain(docs, target)
    assert {tuple(r) for r in score_documents(df, wanted).collect()} == expected
    assert {r.doc_id for r in resample(df, wanted).collect()} == {row[0] for row in expected if row[4]}
    assert resample(df, wanted).columns == df.columns


def test_equal_scores_are_cut_by_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "noise", lambda seed: resampling.F.lit(0))
    df = spark.createDataFrame([(i, "a b " * 10) for i in range(-50, 150)], "doc_id long, text string")
    drawn = {r.doc_id: r.rank for r in score_documents(df, df.limit(0)).collect() if r["rank"]}
    assert drawn == {i - 51: i for i in range(1, 11)}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(7, "a b " * 10)] * 50 + [(None, "a b " * 10)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(df, df).collect()
    assert len(found) == 53
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert all(r.score is None and r["rank"] is None for r in found if r.doc_id is None)
    assert score_documents(df.limit(0), df).count() == 0


@pytest.mark.parametrize("wanted", [1, 2, 17, 99, 100])
def test_cutoff(spark, wanted):
    rows = [(i, i * i % 23 - 11) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, score long")
    last = sorted(rows, key=lambda r: (-r[1], r[0]))[wanted - 1]
    assert resampling.cutoff(df, wanted) == (last[1], last[0])
