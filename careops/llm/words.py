"""Words of a text as numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of ``text`` in order, whatever their case and punctuation.

    A word is a run of letters and digits. Null and wordless texts give an empty array.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))
