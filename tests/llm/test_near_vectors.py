import math

import numpy as np
from pyspark.sql import functions as F

from careops.llm import near_vectors
from careops.operators.components import connected_components


def brute_force(rows, threshold):
    """Per id: number of linked other ids and smallest reachable id, from all pairs."""
    good = {i: np.array(v, float) for i, v in rows if v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {i: {j for j in good if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] / math.sqrt((good[i] @ good[i]) * (good[j] @ good[j])) >= threshold} for i in good}
    found = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            for j in near.get(todo.pop(), ()):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        found[i] = (len(near.get(i, ())), min(seen))
    return found


def vectors(seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for base in rng.normal(size=(12, 16)):
        for _ in range(rng.integers(1, 30)):
            rows.append(base + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.15]))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.permutation(rows))]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e-200, 2e-200]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def check(spark, rows):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, rep string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_vectors(df).collect()}
    assert got == brute_force(rows, 0.95)


def test_equals_brute_force(spark):
    check(spark, vectors())


def test_crowded_signatures_are_paired_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 7)
    check(spark, vectors(4))


def test_repeated_rows_and_null_ids(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = sorted(near_vectors.link_vectors(df).collect(), key=str)
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in rows] == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(7, 7), (None, 3), (160, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(200, 260)}, 5: 5}
    assert connected_components(links.where(F.lit(False))).count() == 0
