"""Column-name normalization to snake case.

The same rule exists twice: as a Python function, for renaming the columns of
a DataFrame on the driver (names are schema, not data), and as a Spark
expression, for normalizing header text held in a table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col

#: Where words of a header meet: any run of other characters than ASCII letters and digits,
#: and the place before a capital that follows a lower-case letter or digit.
WORD_BORDER = r"[^0-9A-Za-z]+|(?<=[0-9a-z])(?=[A-Z])"


def snake_case(name: str) -> str:
    """``Row ID`` -> ``row_id``, ``orderDate`` -> ``order_date``, ``Sales ($)`` -> ``sales``."""
    return re.sub(WORD_BORDER, "_", name).strip("_").lower()


def snake_case_col(c) -> Column:
    """The same rule as ``snake_case`` as a Spark expression over text."""
    return F.lower(F.btrim(F.regexp_replace(as_col(c), WORD_BORDER, "_"), F.lit("_")))


class HeaderClashError(ValueError):
    """Two headers normalize to one name, or a header normalizes to nothing."""


def normalized_names(names: list[str]) -> list[str]:
    """Normalize all names; raise ``HeaderClashError`` naming the offending headers."""
    out = [snake_case(n) for n in names]
    problems = []
    empty = [n for n, o in zip(names, out) if o == ""]
    if empty:
        problems.append(f"headers normalize to an empty name: {empty!r}")
    seen: dict[str, list[str]] = {}
    for n, o in zip(names, out):
        seen.setdefault(o, []).append(n)
    for o, group in seen.items():
        if o and len(group) > 1:
            problems.append(f"headers {group!r} all normalize to {o!r}")
    if problems:
        raise HeaderClashError("; ".join(problems))
    return out


def normalize_columns(df):
    """Rename every column of ``df`` to snake case in one projection."""
    return df.toDF(*normalized_names(df.columns))
