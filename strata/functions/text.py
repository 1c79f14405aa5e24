"""Text cleaning expressions: trimming, case, scrubbing and name splitting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, newlines and inner spaces stay."""
    return F.trim(as_col(c))


def _characters_with_long_upper() -> str:
    """Characters whose full upper-case mapping has more than one character.

    Spark's ``upper`` applies the full Unicode mapping (``ß`` becomes ``SS``).
    Simple case mapping keeps such a character as one character, so these are
    shielded from ``upper`` and restored afterwards. Built from a rule over the
    Basic Multilingual Plane rather than listed by hand.
    """
    chars = []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if 0xD800 <= code <= 0xDFFF:
            continue
        if len(ch.upper()) > 1:
            chars.append(ch)
    return "".join(chars)


_LONG_UPPER = _characters_with_long_upper()
# Their simple upper case: the title form where it is one character (ᾳ becomes ᾼ), else the character itself (ß).
_SIMPLE_UPPER = "".join(c.title() if len(c.title()) == 1 else c for c in _LONG_UPPER)


def upper_simple(c) -> Column:
    """Upper-case letter by letter (simple case mapping): ``ß`` stays ``ß``, ``ü`` becomes ``Ü``."""
    text = as_col(c)
    letters = F.transform(
        F.split(text, ""),
        lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(F.translate(x, _LONG_UPPER, _SIMPLE_UPPER)),
    )
    return F.when(F.length(F.upper(text)) == F.length(text), F.upper(text)).otherwise(F.array_join(letters, ""))


def standardize_country(c) -> Column:
    """Trim edge spaces, then upper-case: ``" united states "`` becomes ``UNITED STATES``."""
    return upper_simple(trim_spaces(c))


def scrub(c) -> Column:
    """Replace each newline, carriage return, tab and comma with one space; nothing is collapsed."""
    return F.translate(as_col(c), "\n\r\t,", "    ")


def name_piece(c, index: int) -> Column:
    """Piece ``index`` (0-based) of a name split on every single space, trimmed; NULL if absent.

    ``F.get`` returns NULL past the end of the array, where ``split_part``
    would return an empty string.
    """
    return F.trim(F.get(F.split(as_col(c), " "), index))


def first_name(c) -> Column:
    """First piece of the name."""
    return name_piece(c, 0)


def last_name(c) -> Column:
    """Second piece of the name (not the final one); NULL for a one-piece name."""
    return name_piece(c, 1)


def is_missing_text(c) -> Column:
    """True when a text value is NULL, exactly empty, or exactly ``NaN``; a blank is not missing."""
    col = as_col(c)
    return col.isNull() | (col == "") | (col == "NaN")
