"""Analyses of customers over time: how many are active, and how many come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.queries.layers import silver_content

#: Days before a day in which an order makes its customer count as active on that day.
ACTIVE_DAYS = {"customers_last_month": 30, "customers_last_6_months": 180, "customers_last_12_months": 365}
ALL_TIME = "customers_all_time"


def _known_customers(silver: DataFrame) -> DataFrame:
    """Lines that tell which customer ordered, and when."""
    return silver.where((F.col("customer_id") != "") & F.col("order_date").isNotNull())


def active_by_day(silver: DataFrame) -> DataFrame:
    """Distinct customers of the last 30, 180 and 365 days and of all time, for every day with orders.

    A customer is active from an order until so many days after it. Only the days on which this begins
    or ends are counted, and running totals over them give the exact numbers. So a line is never copied
    to the days that it counts for, and the totals run over one row per day.
    """
    days = _known_customers(silver).select("customer_id", "order_date").distinct()
    in_time = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.select("order_date", F.lag("order_date").over(in_time).alias("before"), F.lead("order_date").over(in_time).alias("after"))
    columns = [*ACTIVE_DAYS, ALL_TIME]

    def change(day: Column, ordered: bool, **changes: Column) -> Column:
        return F.struct(day.alias("order_date"), F.lit(ordered).alias("ordered"), *[changes.get(c, F.lit(0)).alias(c) for c in columns])

    def begins(length: int) -> Column:
        return F.when(F.col("before") >= F.date_sub("order_date", length), 0).otherwise(1)

    def ends(length: int) -> Column:
        return F.when(F.col("after") <= F.date_add("order_date", length), 0).otherwise(-1)

    begun = {c: begins(n) for c, n in ACTIVE_DAYS.items()} | {ALL_TIME: F.when(F.col("before").isNull(), 1).otherwise(0)}
    changes = [change(F.col("order_date"), True, **begun)]
    changes += [change(F.date_add("order_date", n + 1), False, **{c: ends(n)}) for c, n in ACTIVE_DAYS.items()]
    per_day = days.select(F.inline(F.array(*changes))).groupBy("order_date").agg(F.bool_or("ordered").alias("ordered"), *[F.sum(c).alias(c) for c in columns])
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("order_date", "ordered", *[F.sum(c).over(so_far).alias(c) for c in columns]).where("ordered").drop("ordered")


def retention(silver: DataFrame) -> DataFrame:
    """Per month of first order and months since then: the ``customers`` who began, those ``active`` and their ``sales``.

    Sales that are NULL or NaN are left out; the sum is NULL if nothing is left.
    """
    sales = F.sum(F.when(~F.isnan("sales"), F.col("sales"))).alias("sales")
    months = _known_customers(silver).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(sales)
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales"))
    # All of a cohort's customers are active in its first month.
    customers = F.max("active").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", customers.alias("customers"), "active", "sales")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers by day, over the silver rows of all delivered files."""
    return active_by_day(silver_content(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back and what they spend, over the silver rows of all delivered files."""
    return retention(silver_content(spark, data_dir))
