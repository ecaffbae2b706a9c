import math

import numpy as np
from pyspark.sql import functions as F

from careops.llm import top_matches
from careops.llm.top_matches import search

SCHEMA = "vec_id long, embedding array<float>, rank string"


def plain(rows, k=5):
    """The best matches of every tenth id by multiplying all pairs."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i in whole:
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i and len(v) == len(whole[i])]
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1)}
    return found


def vectors(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    return [(i, [float(x) for x in (centres[i % 6] + rng.normal(0, 0.4, size)) * rng.choice([0.1, 1, 3])]) for i in range(n)]


def check(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = search(df, F.col("vec_id") % 10 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain(rows)


def test_equals_all_pairs(spark):
    rows = vectors(700, 37, 1)
    rows += [(1000 + n, rows[20][1]) for n in range(30)]  # more equal scores than places
    rows += [(2000, None), (2010, [None] * 37), (2020, [float("nan")] * 37), (None, [1.0] * 37), (2030, [0.0] * 37), (2040, [1.0, 2.0]), (2041, [3.0, -1.0]), (2050, [])]
    check(spark, rows)


def test_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "LEAST_TILE", 40)
    monkeypatch.setattr(top_matches, "TILE", 40)
    monkeypatch.setattr(top_matches, "QUERIES", 7)
    monkeypatch.setattr(top_matches, "VECTORS", 16)
    check(spark, vectors(600, 16, 2))


def test_few_others_repeated_ids_and_empty_table(spark):
    check(spark, [(0, [1.0, 0.5]), (3, [-1.0, 0.5]), (4, [-1.0, 0.5])])
    df = spark.createDataFrame([(0, [1.0], "x"), (0, [1.0], "x"), (1, [2.0], "x"), (1, [1.0], "x")], SCHEMA)
    assert [tuple(r) for r in search(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert search(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_bound_is_never_below_the_product():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-300, 300, (40, 21)), rng.integers(-300, 300, (50, 21))
    for length in (21, 8, 2, 1):
        assert (top_matches.statistics(a, length) @ top_matches.statistics(b, length).T >= a @ b.T - 1e-6).all()
