import random

from careops.llm import toxicity


def test_chain_on_held_out_texts(spark):
    rng = random.Random(6)
    plain, rude, vile = [f"w{i}" for i in range(500)], ["rude1", "rude2"], ["vile1", "vile2"]
    rows = []
    for i in range(900):
        a, b = rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices(plain, k=60) + [rng.choice(rude)] * a + [rng.choice(vile)] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words) + "!!", int(a), int(b), int(a or b)))
    df = spark.createDataFrame(rows, "doc_id long, text string, rude int, vile int, toxic int")
    chain = toxicity.fit(df.where("doc_id < 600"), df.drop("text"), ["rude", "vile", "toxic"])
    assert chain.earlier[2, :2].min() > 0
    told = {r.doc_id: r for r in toxicity.score(df, chain).collect()}
    right = [(told[i].rude, told[i].vile, told[i].toxic) == (bool(a), bool(b), bool(t)) for i, _, a, b, t in rows[600:]]
    assert sum(right) > 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "vile1 " * 9000)], "doc_id long, text string")
    assert {r.doc_id: r.toxic for r in toxicity.score(odd, chain).collect()} == {1: False, None: False, 3: True}
    assert toxicity.score(odd.limit(0), chain).count() == 0
    nothing = toxicity.fit(df.limit(0), df.drop("text"), ["toxic"])
    assert toxicity.score(odd, nothing).count() == 3
