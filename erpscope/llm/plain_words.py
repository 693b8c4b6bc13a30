"""Words as runs of digits, letters and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-8 bytes of words stay, in lower case; all others become blanks.
_CLEAN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(_CLEAN).split()


def words_column(text: Column) -> Column:
    """The same words as an array of strings; null for a null text, [""] without words."""
    plain = F.regexp_replace(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.split(F.btrim(plain, F.lit(" ")), " ")
