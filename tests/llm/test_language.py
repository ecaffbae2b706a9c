import os

from pyspark.sql import functions as F

from careops.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    told = language.languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right, rows = told.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_odd_texts(spark):
    known = [("the house and the garden were quiet", "en"), ("das haus und der garten waren ruhig", "de")] * 20
    network = language.fit(spark.createDataFrame([*known, (None, "en"), ("no language", None)], "text string, lang string"))
    assert network.languages == ["de", "en"]
    texts = [None, "", "12 34 !!", "the house was quiet and the garden", "das haus und der garten " * 5000, "a"]
    df = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = language.predict(df, network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][:5] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[5].lang_pred in ("de", "en")
    assert language.predict(df.limit(0), network).count() == 0
    assert language.fit(df.select("text", F.lit(None).cast("string").alias("lang"))) is None
    assert {r.lang_pred for r in language.predict(df, None).collect()} == {"und"}


def test_copies_count_once(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "train", lambda texts, languages: drawn.extend(zip(languages, texts)))
    rows = [("en", f"the house number {i}") for i in range(100)] + [("en", "the same notice")] * 3000 + [("de", f"haus {i}") for i in range(3)] * 1000
    language.fit(spark.createDataFrame(rows, "lang string, text string"), texts=40)
    assert len(drawn) == len(set(drawn)) == 23 and {text for name, text in drawn if name == "de"} == {"haus 0", "haus 1", "haus 2"}


def test_a_filter_judges_only_the_text_and_only_once(spark):
    """An interval has no Arrow form here, so the row passes only if nothing but the text is handed over."""
    network = language.train(["the house and the garden", "das haus und der garten"] * 20, ["en", "de"] * 20)
    df = spark.sql("select 'the house and the garden' as text, make_interval(1, 2) as pause")
    judged = language.predict(df, network).where("lang_pred = 'en' and score > 0.5").select("lang_pred", F.col("pause").cast("string"))
    assert [tuple(row) for row in judged.collect()] == [("en", "1 years 2 months")]
    assert judged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
