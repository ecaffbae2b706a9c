"""Stable, reproducible hashing for the synthetic warehouse attributes.

Synthetic values (demographics, statuses, prescriptions, lab values, bill
matching) are chosen by ``H(key, m)``: the first 32 bits of the SHA-256 digest
of the UTF-8 key, read as an unsigned integer, modulo ``m``. The same key always
gives the same value on any engine, so a rebuild is reproducible and the values
can be recomputed in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: Column | str) -> Column:
    """Concatenate literal text and columns into a hash key.

    Plain strings are literals, Columns are cast to their decimal text, e.g.
    ``hash_key("rx:", F.col("AppointmentID"))`` gives ``rx:123``.
    """
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(*cols)


def stable_hash(key: Column) -> Column:
    """First 32 bits of SHA-256(key) as a non-negative long."""
    return F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")


def hash_bucket(key: Column, m: Column | int) -> Column:
    """``H(key, m)``: the stable hash modulo ``m`` (a long in ``[0, m)``)."""
    mod = F.lit(m).cast("long") if isinstance(m, int) else _col(m).cast("long")
    return F.pmod(stable_hash(key), mod)


def hashed_date(prefix: Column, first_year: int, last_year: int) -> Column:
    """A reproducible date between ``first_year`` and ``last_year``.

    Year, month and day are hashed separately from ``{prefix}:year``,
    ``{prefix}:month`` and ``{prefix}:day``; days stop at 28 so every
    combination is a real date.
    """
    span = last_year - first_year + 1
    year = F.lit(first_year) + hash_bucket(F.concat(prefix, F.lit(":year")), span)
    month = F.lit(1) + hash_bucket(F.concat(prefix, F.lit(":month")), 12)
    day = F.lit(1) + hash_bucket(F.concat(prefix, F.lit(":day")), 28)
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def pick(values: Sequence, index: Column) -> Column:
    """Item ``index`` (0-based) of a fixed list of literals."""
    return F.array(*[F.lit(v) for v in values])[index.cast("int")]
