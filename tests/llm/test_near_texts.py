import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from careops.llm import near_texts


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def made_up_texts(seed=2):
    """Copies of random texts with a few words changed, repeated or moved."""
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 2, 6, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + copy[:20] * rng.choice([0, 0, 0, 3])))
    rng.shuffle(texts)
    return [*texts, None, "", "...", texts[0].upper() + "!"]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    bags = [bag((t or "").replace("!", "").replace(".", "")) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if bags[i] and bags[j] and group[i] != group[j] and similarity(bags[i], bags[j]) >= 0.8:
                    group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    assert {r.doc_id: r.group_id for r in near_texts.group_texts(df).collect()} == dict(enumerate(group))
    assert {r.doc_id for r in near_texts.keep_one(df).collect()} == set(group)


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(1, 2**63, 60).astype(np.uint64))
    a, b = rng.integers(1, 12, 60), rng.integers(1, 12, 60)
    agree = [np.mean(np.equal(*near_texts.signatures([(k := keys + np.uint64(i), a), (k, b)]))) for i in range(60)]
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_a_signature_does_not_depend_on_the_texts_signed_with_it():
    rng = np.random.default_rng(2)
    bags = [(np.sort(rng.integers(1, 2**63, n).astype(np.uint64)), rng.integers(1, 9, n)) for n in (1, 2, 700, 1, 40, 20_000, 5)]
    together = near_texts.signatures(bags)
    assert all((near_texts.signatures([bag])[0] == row).all() for bag, row in zip(bags, together))


def test_odd_rows(spark):
    df = spark.createDataFrame([(3, "a b c d e f g"), (3, "a b c d e f g"), (None, "a b c d e f g"), (9, "A b, c d e f g")], "doc_id long, text string")
    found = Counter((r.doc_id, r.group_id) for r in near_texts.group_texts(df).collect())
    assert found == {(3, 3): 2, (None, None): 1, (9, 3): 1}
    assert sorted(str(r.doc_id) for r in near_texts.keep_one(df).collect()) == ["3", "None"]
    assert near_texts.group_texts(df.limit(0)).count() == 0 == near_texts.keep_one(df.where(F.lit(False))).count()
