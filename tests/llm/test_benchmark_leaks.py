import random

from pyspark.sql import functions as F

from careops.llm import benchmark_leaks


def test_finds_passages_with_changed_words(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = [rng.choices(words, k=k) for k in (15, 25, 40, 60)] + [["too", "short"], []]
    noise = lambda n: rng.choices(words, k=n)
    docs = []
    for i, item in enumerate(items[:4]):
        changed = ["other" if k % 8 == 5 else w for k, w in enumerate(item)]
        docs += [(10 * i, noise(50) + item + noise(30)), (10 * i + 1, item), (10 * i + 2, noise(9) + changed), (10 * i + 3, noise(400))]
    docs += [(100, items[3][20:45] + noise(5)), (101, items[3][:8]), (102, items[4]), (103, (items[2] + noise(3)) * 500)]
    rows = [(i, ", ".join(w).upper(), "x") for i, w in docs] + [(104, None, "x"), (105, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*items, items[0]])] + [(9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(df, benchmark).collect()}
    expected = {(10 * i + k, i) for i in range(4) for k in range(3)} | {(100, 3), (103, 2)}
    assert found == expected | {(10 * 0 + k, 6) for k in range(3)}
    left = {r.doc_id for r in benchmark_leaks.drop_leaks(df, benchmark).collect()}
    assert left == {r[0] for r in rows} - {d for d, _ in expected}


def test_long_benchmark_is_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_WINDOWS", 0)
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_ALIGNMENTS", 0)
    test_finds_passages_with_changed_words(spark)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "some text of seven or more words here")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.find_leaks(df, empty).count() == 0
    assert benchmark_leaks.drop_leaks(df, empty).count() == 1
    assert benchmark_leaks.find_leaks(df.where(F.lit(False)), df.withColumnRenamed("doc_id", "item_id")).count() == 0
