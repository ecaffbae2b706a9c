import hashlib
import math

import numpy as np
import pytest

from careops.llm import vector_codes
from careops.llm.vector_codes import NearestEntry, compress

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and the digest by measuring every part against every entry; ``rows`` are (id, vector, label)."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in kept])
    step = whole.shape[1] // parts
    codes, error, told = [], 0, []
    for p in range(parts):
        own = whole[:, p * step : (p + 1) * step]
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((own[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
            near = apart.argmin(axis=1)
            if turn < rounds:
                for k in set(near):
                    book[k] = own[near == k].sum(axis=0) // (near == k).sum()
        codes.append(near)
        error = error + apart.min(axis=1)
        told += [str(x) for x in book.ravel()]
    labels = [label for *_, label in kept]
    sums = {label: sum(int(e) for e, other in zip(error, labels) if other == label) for label in labels}
    digest = hashlib.sha256(",".join(told).encode()).hexdigest()
    return {(i, "".join(f"{c[n]:02x}" for c in codes), int(error[n]), sums[label], digest) for n, (i, _, label) in enumerate(kept)}


def vectors(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (9, size))
    return [(i, [float(x) for x in centres[i % 9] + rng.normal(0, 0.05, size)], [None, 1, 2][i % 3]) for i in range(n)]


def test_equals_plain_search(spark):
    rows = vectors(900, 8, 1)
    rows += [(1000 + k, rows[k][1], 7) for k in range(20)]
    rows += [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, None)]
    df = spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA).repartition(5)
    assert {tuple(r) for r in compress(df).collect()} == plain(rows)


def test_few_rows_repeated_rows_and_empty_table(spark):
    rows = [(1, [0.5] * 4, 1), (2, [0.5] * 4, None), (3, [-0.25, 0.0, 1.0, 2.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert {tuple(r) for r in compress(df).collect()} == plain(rows)
    assert compress(df.union(df)).count() == 6
    assert compress(df.limit(0)).count() == 0


def test_other_lengths_have_no_code(spark):
    df = spark.createDataFrame([(1, [0.5] * 4, 1, "x"), (2, [0.5] * 8, 1, "x"), (None, [0.25] * 4, 1, "x"), (4, [], 1, "x")], SCHEMA)
    found = {r.vec_id: (r.code, r.error) for r in compress(df).collect()}
    assert found == {1: ("00000000", 0), 2: (None, None), None: ("01010101", 0), 4: (None, None)}


@pytest.mark.parametrize("spread", [1, 20, 3000])
def test_cells_never_hide_the_nearest_entry(spread, monkeypatch):
    monkeypatch.setattr(vector_codes, "CELLS", 500)
    rng = np.random.default_rng(spread)
    entries, parts = rng.integers(-spread, spread + 1, (60, 5)), rng.integers(-2 * spread, 2 * spread + 1, (9000, 5))
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    nearest, error = NearestEntry(entries).find(parts)
    assert (nearest == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()
