"""Normalisation of manually entered sheet names and headers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

# Applied in this order, after stripping accents and lowercasing.
_LABEL_REPLACEMENTS = (("-", ""), ("  ", "_"), (" ", "_"))
# Prefix that publishers put before the variable in weather sheet names.
_SHEET_PREFIX = "meteorologia_"

# Every accented letter in the Latin Unicode blocks, and its unaccented base letter.
_LATIN_LETTERS = map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
_ACCENTED = "".join(
    letter for letter in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, handling both precomposed characters and combining marks."""
    stripped = regexp_replace(translate(text, _ACCENTED, _UNACCENTED), r"\p{Mn}", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(stripped)


def clean_label(text: Column) -> Column:
    """``Meteorología - T Prom`` becomes ``meteorologia_t_prom``. Nothing is trimmed."""
    label = lower(strip_accents(text))
    for old, new in _LABEL_REPLACEMENTS:
        label = replace(label, lit(old), lit(new))
    return label


def sheet_variable(sheet: Column) -> Column:
    """The variable that a weather sheet holds: ``t_prom`` for ``Meteorología - T Prom``."""
    return replace(clean_label(sheet), lit(_SHEET_PREFIX), lit(""))
