"""Plain-Python statement of the stable hash, for checking the Spark expression."""

import hashlib


def H(key: str, m: int) -> int:
    return int(hashlib.sha256(key.encode("utf-8")).hexdigest()[:8], 16) % m
