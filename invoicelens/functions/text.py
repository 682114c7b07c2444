"""Text helpers: blank handling and a case- and accent-insensitive comparison key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters with a stroke (and two more) that Unicode doesn't take apart, and their plain letters.
STROKED = "ĐđĦħŁłØøŦŧıĿŀ"
UNSTROKED = "DdHhLlOoTtiLl"


def _accented_letters() -> tuple[str, str]:
    """Letters that Unicode writes as a plain letter and accents, and those plain letters."""
    accented, plain = [], []
    for letter in map(chr, range(0xC0, 0x10000)):
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and all(map(unicodedata.combining, parts[1:])):
            accented.append(letter)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _accented_letters()
# Accents that stand on their own; translate() drops what has no counterpart.
ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def fold(col: Column | str) -> Column:
    """Comparison key that ignores letter case and accents (NULL stays NULL).

    Grouping, joining or partitioning on this key gives the same groups as a
    case- and accent-insensitive collation for Latin text, but keeps the plain
    binary string type, so Spark can use hash aggregation and hash joins. Text with one
    byte per letter has no accents to look up.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = F.octet_length(c) == F.char_length(c)
    return F.lower(F.when(plain, c).otherwise(F.translate(c, STROKED + ACCENTED + ACCENTS, UNSTROKED + PLAIN)))


def trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, NULL when it is empty."""
    return F.nullif(trimmed(col), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(trimmed(col) == F.lit(""), F.lit(True))
