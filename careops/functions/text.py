"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII whitespace, the four
# information separators, NEL, no-break space and the Unicode space separators.
_WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_EDGE_WS = f"^{_WS_CLASS}+|{_WS_CLASS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and no-break spaces too).

    ``trim`` only removes ASCII spaces, which leaves tab-padded names behind.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip_ws(col) == F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    la = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), la)


def like_pattern(text: str) -> str:
    """Turn user search text into a LIKE pattern for a 'contains' match.

    ``%`` and ``_`` keep their wildcard meaning; a backslash is taken literally.
    """
    return "%" + text.replace("\\", "\\\\") + "%"
