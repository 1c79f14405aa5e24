"""Date expressions: strict day-first parsing, partition parts and trailing cut-offs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col

# Day first: one or two digits for day and month, four for the year, slashes only.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST_PATTERN = "d/M/yyyy"


def parse_day_first(c) -> Column:
    """Parse ``d/M/yyyy`` text into a date; other text or an impossible day gives NULL.

    The shape test rejects spaces, ISO dates and longer years before parsing,
    and ``try_to_date`` turns impossible days such as ``30/02/2017`` into NULL
    instead of raising under ANSI mode.
    """
    col = as_col(c)
    return F.when(col.rlike(DAY_FIRST_SHAPE), F.try_to_date(col, DAY_FIRST_PATTERN))


def date_parts(c) -> dict[str, Column]:
    """Year, month and day-of-month of a date as int columns (NULL for a NULL date)."""
    col = as_col(c)
    return {
        "order_year": F.year(col).cast("int"),
        "order_month": F.month(col).cast("int"),
        "order_day": F.dayofmonth(col).cast("int"),
    }


def to_date_value(as_of) -> dt.date:
    """Accept a ``date`` or ISO text for an as-of parameter."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def trailing_cutoff(as_of, days: int) -> dt.date:
    """First day inside a trailing window of ``days`` days that ends at ``as_of``.

    Windows are counted in days, not months: 2018-12-30 minus 30, 180 and 365
    days gives 2018-11-30, 2018-07-03 and 2017-12-30.
    """
    return to_date_value(as_of) - dt.timedelta(days=days)
