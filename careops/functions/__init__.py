"""Column-level helpers. Everything here returns a pyspark Column and stays JVM-side."""

from careops.functions.hashing import hash_bucket, hash_key, stable_hash, hashed_date, pick
from careops.functions.text import strip_ws, full_name, is_blank, like_pattern

__all__ = [
    "hash_bucket",
    "hash_key",
    "stable_hash",
    "hashed_date",
    "pick",
    "strip_ws",
    "full_name",
    "is_blank",
    "like_pattern",
]
