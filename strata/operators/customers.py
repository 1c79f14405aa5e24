"""Per-customer order counts over trailing windows and all time.

Counting distinct orders under several date conditions would make Spark
expand every row once per condition. The counts are taken in two levels
instead, with the same result:

1. one row per (customer group, order_id) with the order's latest date in
   that group (partial aggregation shrinks it before the shuffle);
2. per group, count the orders whose latest date is on or after each
   cut-off, and all non-null orders.

An order counts in a window if any of its lines does, which is exactly when
its latest date does. NULL dates never pass a cut-off. There is no upper
bound: orders dated after the as-of date count in every window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import trailing_cutoff
from strata.functions.text import first_name, last_name
from strata.schema import CUSTOMER_COUNTS, CUSTOMER_GROUP, DEFAULT_AS_OF, DEFAULT_WINDOWS

WINDOW_NAMES = {30: "orders_last_month", 180: "orders_last_6_months", 365: "orders_last_12_months"}


def with_split_names(df: DataFrame) -> DataFrame:
    """Add ``customer_first_name`` and ``customer_last_name`` from ``customer_name``."""
    return df.withColumns(
        {
            "customer_first_name": first_name("customer_name"),
            "customer_last_name": last_name("customer_name"),
        }
    )


def _order_dates(silver: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    keys = list(extra_keys) + CUSTOMER_GROUP
    lines = with_split_names(silver).select(*keys, "order_id", "order_date")
    return lines.groupBy(*keys, "order_id").agg(F.max("order_date").alias("last_date"))


def order_counts(
    silver: DataFrame,
    as_of=DEFAULT_AS_OF,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per customer group with a count per trailing window and ``orders_all_time``.

    Groups are (customer_id, first name, last name, segment, country), NULLs
    as values. ``extra_keys`` adds leading grouping columns (such as an as-of
    date held per row, with ``as_of`` then naming that column).
    """
    per_order = _order_dates(silver, extra_keys)
    has_order = F.col("order_id").isNotNull()
    if isinstance(as_of, str) and as_of in per_order.columns:
        base = F.col(as_of)
        cut = {d: F.date_sub(base, d) for d in windows}
    else:
        cut = {d: F.lit(trailing_cutoff(as_of, d)) for d in windows}
    counts = [
        F.count_if(has_order & (F.col("last_date") >= cut[d])).alias(WINDOW_NAMES.get(d, f"orders_last_{d}_days"))
        for d in windows
    ]
    return per_order.groupBy(*extra_keys, *CUSTOMER_GROUP).agg(
        *counts, F.count("order_id").alias("orders_all_time")
    )


def order_counts_long(silver: DataFrame, as_of=DEFAULT_AS_OF, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """One row per (group, window_days) with ``orders``; every group appears for every window."""
    wide = order_counts(silver, as_of, windows)
    entries = [
        F.struct(F.lit(d).cast("int").alias("window_days"), F.col(WINDOW_NAMES.get(d, f"orders_last_{d}_days")).alias("orders"))
        for d in windows
    ]
    return wide.select(*CUSTOMER_GROUP, F.explode(F.array(*entries)).alias("w")).select(*CUSTOMER_GROUP, "w.*")


def orders_all_time(silver: DataFrame) -> DataFrame:
    """Distinct non-null orders per customer group, whatever the order date."""
    per_order = _order_dates(silver, ())
    return per_order.groupBy(*CUSTOMER_GROUP).agg(F.count("order_id").alias("orders_all_time"))


def approx_order_counts(
    silver: DataFrame,
    as_of=DEFAULT_AS_OF,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    lg_entries: int = 14,
) -> DataFrame:
    """The customer counts from theta sketches, for histories too large to count exactly.

    One pass with mergeable sketches per group: no shuffle of distinct order
    ids. A sketch keeps up to ``2**lg_entries`` hashes, so counts below that
    are exact and larger ones have a relative standard error near
    ``1 / sqrt(2**lg_entries)`` (under 1% at the default).
    """
    lines = with_split_names(silver).select(*CUSTOMER_GROUP, "order_id", "order_date")

    def est(value):
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)), F.lit(0)).cast("bigint")

    counts = [
        est(F.when(F.col("order_date") >= F.lit(trailing_cutoff(as_of, d)), F.col("order_id"))).alias(
            WINDOW_NAMES.get(d, f"orders_last_{d}_days")
        )
        for d in windows
    ]
    return lines.groupBy(*CUSTOMER_GROUP).agg(*counts, est(F.col("order_id")).alias("orders_all_time"))


__all__ = [
    "CUSTOMER_COUNTS",
    "approx_order_counts",
    "order_counts",
    "order_counts_long",
    "orders_all_time",
    "with_split_names",
]
