"""Rounding helpers that match the warehouse's money and measurement rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column) -> Column:
    """Whole-number rounding with ties to even, as a long (money splits)."""
    return F.bround(x.cast("double"), 0).cast("long")


def round2(x: Column) -> Column:
    """Round a double to two decimals, nearest to the exact binary value, ties to even.

    ``round``/``bround`` go through the shortest decimal text of the double and
    disagree with that on values such as 2.675; ``format_number`` rounds the
    exact value. Adding 0.0 turns a negative zero into 0.0.
    """
    txt = F.regexp_replace(F.format_number(x, 2), ",", "")
    return txt.cast("double") + F.lit(0.0)


def pct_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole to one decimal, halves rounded up, in exact integers."""
    p = part.cast("long")
    n = whole.cast("long")
    a = F.lit(2000) * p + n
    b = F.lit(2) * n
    whole_tenths = ((a - F.pmod(a, b)) / b).cast("long")
    return (whole_tenths / F.lit(10.0)).cast("double")


def one_decimal(x: Column) -> Column:
    """A double as text with one decimal, rounded like Python's ``f"{x:.1f}"``.

    ``format_string('%.1f')`` rounds the shortest decimal text half up (0.25
    gives 0.3); ``format_number`` rounds the exact binary value half to even,
    as Python does (0.25 gives 0.2, -0.01 gives -0.0).
    """
    return F.regexp_replace(F.format_number(x, 1), ",", "")
