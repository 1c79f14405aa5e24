"""Analyses for the people who use the layers: sales by month, customers over time, and the quality of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import is_missing_text
from strata.queries.layers import silver_content
from strata.schema import CRITICAL_COLUMNS, DATA_COLUMNS
from strata.sources import records as rec
from strata.sources.tables import Deliveries, load_table


def monthly_sales(silver: DataFrame) -> DataFrame:
    """Lines, distinct orders and sales per month, category and sub-category, with totals.

    ``level`` says what a row sums up: ``sub_category``, ``category``, ``month`` or ``all``. It tells a
    total from a NULL value. Sales that are NULL or NaN are left out and counted in ``without_sales``.
    """
    keys = ["order_year", "order_month", "category", "sub_category"]
    known = F.when(~F.isnan("sales"), F.col("sales"))
    per_order = silver.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(known).alias("sales"), F.count_if(known.isNull()).alias("without_sales")
    )
    level = (
        F.when(F.grouping("order_year") == 1, "all")
        .when(F.grouping("category") == 1, "month")
        .when(F.grouping("sub_category") == 1, "category")
        .otherwise("sub_category")
    )
    sums = [F.sum(c).alias(c) for c in ("lines", "sales", "without_sales")]
    # Orders stay a key on every level, so each level counts its own distinct ones.
    sets = [[*keys[:n], "order_id"] for n in (4, 3, 2, 0)]
    levels = per_order.groupingSets(sets, *keys, "order_id").agg(level.alias("level"), *sums)
    totals = levels.groupBy("level", *keys).agg(F.count("order_id").alias("orders"), *sums)
    return totals.select("level", *keys, "lines", "orders", "sales", "without_sales")


def customer_periods(silver: DataFrame) -> DataFrame:
    """Each customer's name, segment and country with the order dates from and to which they held.

    A day's line with the lowest ``row_id`` (NULL last) speaks for the day. ``valid_to`` is NULL for the
    last period. Lines without customer or order date say nothing.
    """
    attributes = ["customer_name", "segment", "country"]
    lines = silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = F.min_by(F.struct(*attributes), F.struct(F.col("row_id").isNull(), "row_id"))
    days = lines.groupBy("customer_id", F.col("order_date").alias("valid_from")).agg(first.alias("now"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    valid_to = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return changes.select("customer_id", "valid_from", valid_to.alias("valid_to"), "now.*")


def quality_by_day(tables: Deliveries) -> DataFrame:
    """Surplus row ids and missing critical values per delivery day and channel, against all earlier days.

    ``rate`` is violations per record, ``rate_before`` the same over the channel's earlier days. A file
    counts only for the columns it has.
    """
    counts = rec.raw_records(tables).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.count(F.lit(1)) - F.count_distinct("row_id")).alias("row_id"),
        *[F.count_if(is_missing_text(c)).alias(c) for c in CRITICAL_COLUMNS],
    )
    checks = [("surplus_row_id", "row_id"), *(("missing", c) for c in CRITICAL_COLUMNS)]
    found = [F.struct(F.lit(n).alias("check_name"), F.lit(c).alias("column_name"), F.col(c).alias("violations")) for n, c in checks]
    files = tables.deliveries.select("delivery_id", F.to_date("delivered_at").alias("delivery_date"))
    names = rec.file_columns(tables)
    rows = counts.join(files, "delivery_id").join(names, "delivery_id").withColumn("found", F.explode(F.array(*found)))
    rows = rows.select("delivery_date", "channel", "names", "records", "found.*").where(F.array_contains("names", F.col("column_name")))
    keys = ["channel", "check_name", "column_name"]
    days = rows.groupBy("delivery_date", *keys).agg(F.sum("records").alias("records"), F.sum("violations").alias("violations"))
    earlier = Window.partitionBy(*keys).orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            "rate": F.col("violations") / F.col("records"),
            "rate_before": F.sum("violations").over(earlier) / F.sum("records").over(earlier),
        }
    )


def received_and_announced(tables: Deliveries, notices: DataFrame) -> DataFrame:
    """Compare the different records of every file with what its sender's newest notice announces.

    Announced files that never arrived are listed too. Without a notice, ``expected`` and ``difference`` are NULL.
    """
    record = F.sha2(F.to_json(F.struct(*DATA_COLUMNS)), 256)
    received = rec.raw_records(tables).groupBy("delivery_id").agg(F.count_distinct(record).alias("received"))
    newest = F.max_by("lines_sent", F.struct("sent_at", "notice_id"))
    expected = notices.groupBy("delivery_id").agg(newest.alias("expected"))
    arrived = tables.deliveries.select("delivery_id", F.lit(True).alias("arrived"))
    files = arrived.join(expected, "delivery_id", "full").join(received, "delivery_id", "left")
    files = files.fillna(False, ["arrived"]).fillna(0, ["received"])
    return files.select("delivery_id", "arrived", "expected", "received", (F.col("received") - F.col("expected")).alias("difference"))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales over all silver rows."""
    return monthly_sales(silver_content(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of every customer's attributes over all silver rows."""
    return customer_periods(silver_content(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all delivered files by day."""
    return quality_by_day(Deliveries.load(spark, data_dir))


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all delivered files against their senders' notices."""
    return received_and_announced(Deliveries.load(spark, data_dir), load_table(spark, data_dir, "delivery_notices"))
