"""Byte-level BPE encoding and decoding as a tree reduction.

Encoding is treated as a monoid: a text is halved down to short leaves, leaves
are encoded alone, and neighbours are joined by encoding a window around their
boundary again. The window grows until the tokens outside it are provably those
of the joined text, so the result never depends on where the text was halved.

The proof rests on the split pattern. No match of it holds a visible character
followed by white space, and none looks behind. Where white space follows a
visible character, the pieces on either side, and so their tokens, are therefore
the same in a half, in the window and in the whole text. A window that ends at
such places on both sides (or at the ends of the text) leaves nothing to mend.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files split a text before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A visible character with a space or line end after it: no piece crosses its end.
SAFE_CUT = re.compile(r"\S(?=[ \n])")

LEAF_CHARS = 2048
LEAF_TOKENS = 65536
FIRST_WINDOW = 32

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64 and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, without special tokens."""
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Encoding of ``text`` from those of its halves; only a window around ``middle`` is encoded again."""
        width, start, end = FIRST_WINDOW, None, None
        while start is None or end is None:
            if start is None:
                cuts = [m.end() for m in SAFE_CUT.finditer(text, max(0, middle - width), middle)]
                start = cuts[-1] if cuts else 0 if width >= middle else None
            if end is None:
                cut = SAFE_CUT.search(text, middle, middle + width)
                end = cut.end() if cut else len(text) if middle + width >= len(text) else None
            width *= 2
        kept = len(left) - self.count(reversed(left), text[start:middle])
        dropped = self.count(right, text[middle:end])
        return left[:kept] + self.leaf(text[start:end]) + right[dropped:]

    def count(self, ids, text: str) -> int:
        """How many of the first ``ids`` make up the bytes of ``text``."""
        size, n = len(text.encode("utf-8")), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.tokens[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, concatenated up the tree."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _with_column(df: DataFrame, source: str, name: str, kind: str, arrow: pa.DataType, ranks: dict[bytes, int], apply: Callable) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for whole in columns:
            for start in range(0, len(whole), 256):
                yield pa.array([apply(codec, value) for value in whole.slice(start, 256).to_pylist()], arrow)

    # Only this column goes to Python, not the row around it. Nondeterministic: what uses the result twice must not compute it twice.
    return df.withColumn(name, F.arrow_udf(run, kind).asNondeterministic()(F.col(source)))


def encode(df: DataFrame, text: str = "text", ids: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """``df`` with the token ids of column ``text`` in a new column ``ids``.

    Whole texts are encoded, however long. A null text counts as empty and gives
    an empty array. Rows, also repeated ones, and all other columns stay as they
    are; a column that already has the name ``ids`` is replaced.
    """
    return _with_column(df.drop(ids), text, ids, "array<int>", pa.list_(pa.int32()), read_ranks(ranks_path or default_ranks()), lambda codec, value: codec.encode(value or ""))


def decode(df: DataFrame, ids: str = "token_ids", data: str = "decoded", ranks_path: str | None = None) -> DataFrame:
    """``df`` with the bytes that the tokens in column ``ids`` stand for in a new column ``data``.

    A null array counts as empty. The bytes are UTF-8 if the tokens came from a text.
    """
    return _with_column(df.drop(data), ids, data, "binary", pa.binary(), read_ranks(ranks_path or default_ranks()), lambda codec, value: codec.decode(value or []))


def token_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, for comparing encodings across systems."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and digests of ids and decoded bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs).drop("text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        token_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
