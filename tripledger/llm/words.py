"""Word tokenization for exact matching.

A word is a run of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def ascii_words(text: Column) -> Column:
    """Split a text column into words. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 bytes into the same words as ``ascii_words``, for use inside a task."""
    return text.translate(_NORMALIZATION_TABLE).split()
