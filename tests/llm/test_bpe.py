import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from careops.llm import bpe


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.default_ranks()), special_tokens={})


def test_tree_equals_encoding_the_whole_text(monkeypatch, reference):
    codec = bpe.Codec(bpe.read_ranks(bpe.default_ranks()))
    rng = random.Random(5)
    letters = ["'", "r", "e", "ll", " ", "\n", "\t", "a", "1", "é", "漢", "!", "\x1c", "\x85", "😀", "s"]
    for leaf, window in ((3, 1), (8, 2), (40, 4)):
        monkeypatch.setattr(bpe, "LEAF_CHARS", leaf)
        monkeypatch.setattr(bpe, "FIRST_WINDOW", window)
        for _ in range(1500):
            text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
            assert codec.encode(text) == reference.encode_ordinary(text)


def test_very_long_piece(reference):
    text = "".join(random.Random(1).choices("abcdehilnorstu", k=100_000))
    codec = bpe.Codec(bpe.read_ranks(bpe.default_ranks()))
    ids = codec.encode(text)
    assert ids == reference.encode_ordinary(text)
    assert codec.decode(ids).decode() == text


def test_columns_round_trip_with_odd_rows(spark, reference):
    texts = [None, "", "  two  spaces\n\n", "<|endoftext|>", "naïve café 😀" * 700, "same", "same"]
    df = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, token_ids string, `odd name` string")
    rows = bpe.decode(bpe.encode(df)).orderBy("doc_id").collect()
    assert [r.decoded.decode() for r in rows] == [t or "" for t in texts]
    assert [r.token_ids for r in rows] == [reference.encode_ordinary(t or "") for t in texts]
    assert bpe.decode(bpe.encode(df.limit(0))).count() == 0


def test_digests(spark, tmp_path, reference):
    spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in bpe.token_digests(spark, str(tmp_path)).collect()}
    ids = reference.encode_ordinary("one text")
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"one text").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert spark.range(1).select(bpe.token_digest(F.array(F.lit(3), F.lit(4)))).first()[0] == hashlib.sha256(b"3,4").hexdigest()


def test_other_columns_stay_out_of_python(spark):
    """An interval has no Arrow form here, so the row passes only if nothing but the text is handed over."""
    df = spark.sql("select 'some text' as text, make_interval(1, 2) as pause")
    row = bpe.decode(bpe.encode(df)).select("decoded", F.col("pause").cast("string")).first()
    assert (row.decoded, row.pause) == (b"some text", "1 years 2 months")
