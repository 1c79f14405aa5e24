"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col

# A plain decimal number: optional sign, digits with at most one decimal point,
# optional exponent. Thousands separators, suffixes such as ``d`` and words
# such as ``Infinity`` do not match.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c) -> Column:
    """Read decimal text as a double; ``NaN`` gives NaN and anything unreadable gives NULL.

    Surrounding white space is removed first. ``try_cast`` never raises, and
    the shape test keeps Spark's lenient forms (``1.5d``, ``Infinity``) out.
    """
    text = F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
    return (
        F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
    )
