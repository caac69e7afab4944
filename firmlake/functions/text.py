"""String normalisation for names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that decomposes into a Latin letter and accents lies in this range.
_ACCENTED_RANGE = range(0x00C0, 0x2200)


def squeeze_spaces(text: Column) -> Column:
    """Trim a string and collapse repeated spaces, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, whether precomposed or written as combining marks."""
    stripped = F.regexp_replace(
        F.translate(text, *_build_accent_table()), r"\p{M}+", ""
    )
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(stripped)


def fold_name(name: Column) -> Column:
    """Normalise a name to tokens of A-Z and 0-9 so that matching ignores case, accents, punctuation and spacing."""
    return F.trim(F.regexp_replace(F.upper(strip_accents(name)), "[^A-Z0-9]+", " "))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Map precomposed Latin letters to their base letters, since Spark has no built-in Unicode normalisation."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _ACCENTED_RANGE)
    }
    table = {
        letter: base
        for letter, base in bases.items()
        if base != letter and base.upper().isascii()
    }
    return "".join(table), "".join(table.values())
