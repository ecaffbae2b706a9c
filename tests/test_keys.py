import random

from careops.operators.keys import assign_dense_ids, cell_of, first_per_key, positions_in_group


def test_dense_ids_match_sorted_order(spark):
    rnd = random.Random(1)
    keys = rnd.sample(range(10, 100000), 3000)
    df = spark.createDataFrame([(k, rnd.randint(1, 5)) for k in keys], "k long, w long")
    out = assign_dense_ids(df, "k", "id", start=7, weight_col="w", bucket_rows=64).collect()
    got = {r["k"]: r["id"] for r in out}
    expected, nxt = {}, 7
    for k in sorted(keys):
        expected[k] = nxt
        nxt += dict((r["k"], r["w"]) for r in out)[k]
    assert got == expected


def test_an_id_far_above_the_others_leaves_buckets_small(spark):
    keys = [*range(-50, 5000, 3), 9_000_000_000_000_000_001]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k long")
    assert df.groupBy(cell_of("k", 64)).count().agg({"count": "max"}).first()[0] <= 64
    got = {r["k"]: r["id"] for r in assign_dense_ids(df, "k", "id", bucket_rows=64).collect()}
    assert got == {k: i + 1 for i, k in enumerate(keys)}


def test_dense_ids_single_and_empty(spark):
    one = spark.createDataFrame([(5,)], "k long")
    assert [r["id"] for r in assign_dense_ids(one, "k", "id", start=1).collect()] == [1]
    empty = spark.createDataFrame([], "k long")
    assert assign_dense_ids(empty, "k", "id").count() == 0


def test_positions_in_group_with_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        g = 1 if i % 3 == 0 else rnd.randint(2, 50)  # group 1 holds a third of the rows
        rows.append((g, rnd.randint(0, 20), rnd.choice(["09:00", "10:30", "11:00"]), i))
    df = spark.createDataFrame(rows, "g long, d long, t string, o long")
    out = positions_in_group(df, ["g"], ["d", "t"], ["o"], "pos", "n").collect()
    got = {r["o"]: (r["pos"], r["n"]) for r in out}
    by_group = {}
    for g, d, t, o in rows:
        by_group.setdefault(g, []).append((d, t, o))
    expected = {}
    for g, items in by_group.items():
        for p, (_, _, o) in enumerate(sorted(items)):
            expected[o] = (p, len(items))
    assert got == expected


def test_first_per_key_follows_order_not_ids(spark):
    # File order differs from id order; nulls in the payload stay.
    rows = [(3, 2, "b"), (1, 2, "a"), (2, 1, None), (0, 3, "x"), (5, 3, "y")]
    df = spark.createDataFrame(rows, "src_ord long, k long, v string")
    got = {r["k"]: (r["src_ord"], r["v"]) for r in first_per_key(df, "k", "src_ord", ["v"]).collect()}
    assert got == {2: (1, "a"), 1: (2, None), 3: (0, "x")}


def test_running_counts_number_flagged_rows(spark):
    import random

    from pyspark.sql import functions as F

    from careops.operators.keys import running_counts

    rnd = random.Random(5)
    keys = rnd.sample(range(0, 50000), 2000)
    rows = [(k, rnd.random() < 0.3, rnd.random() < 0.6) for k in keys]
    df = spark.createDataFrame(rows, "k long, a boolean, b boolean")
    out = running_counts(df, "k", {"n": F.lit(1), "na": F.col("a").cast("long"), "nb": F.col("b").cast("long")},
                         bucket_rows=100).collect()
    got = {r["k"]: (r["n"], r["na"], r["nb"]) for r in out}
    n = na = nb = 0
    for k, a, b in sorted(rows):
        n, na, nb = n + 1, na + int(a), nb + int(b)
        assert got[k] == (n, na, nb)


def test_a_million_ids_are_work_for_many_tasks(spark):
    assert spark.range(1 << 20).select(cell_of("id")).distinct().count() >= 16
