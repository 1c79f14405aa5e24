"""Jobs over the content of the layers, computed straight from the delivered files.

Bronze, silver and gold rows are pure functions of the delivered files (the
lineage columns aside), so reports and analyses over them run as one Spark
plan without writing the layers first. Jobs that must store the layers live
in ``queries.storage``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import customers, quality
from strata.plans import bronze, gold, silver
from strata.schema import CUSTOMER_COUNTS, CUSTOMER_GROUP, DEFAULT_AS_OF, DEFAULT_WINDOWS
from strata.sources import records as rec
from strata.sources.tables import Deliveries

# Run time and silver location stamped on gold rows when a job is not given its own.
DEFAULT_RUN_TS = dt.datetime(2024, 1, 1)
DEFAULT_SILVER_PATH = "silver"


def bronze_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows: the newest version of every row_id over all delivered files."""
    return bronze.bronze_rows(rec.prepared_records(Deliveries.load(spark, data_dir)))


def silver_content(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver rows cleaned from bronze rows; ``file_path`` keeps the delivered file's name."""
    return silver.silver_rows(bronze_content(spark, data_dir), run_ts)


def gold_sales_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.sales_rows(silver_content(spark, data_dir), DEFAULT_SILVER_PATH, DEFAULT_RUN_TS)


def gold_customers_content(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return gold.customer_rows(silver_content(spark, data_dir), DEFAULT_SILVER_PATH, DEFAULT_RUN_TS, as_of)


def project_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten order-level columns of every silver line, before de-duplication."""
    return gold.order_lines(silver_content(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (rule, row_id) for silver rows that break a rule."""
    return quality.rule_violations(silver_content(spark, data_dir))


def quality_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze quality of each delivered file, before its merge."""
    return bronze.quality_report(Deliveries.load(spark, data_dir))


def quality_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver quality over the rows a refresh produces, before its merge."""
    return quality.silver_report(silver_content(spark, data_dir))


def quality_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold quality on order lines (before de-duplication) and on the orders table."""
    sv = silver_content(spark, data_dir)
    lines = quality.gold_report(gold.order_lines(sv), "lines")
    orders = quality.gold_report(gold.sales_rows(sv, DEFAULT_SILVER_PATH, DEFAULT_RUN_TS), "gold_sales")
    return lines.unionByName(orders)


def lineage_literal(
    spark: SparkSession,
    data_dir: str,
    silver_path: str = DEFAULT_SILVER_PATH,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Gold order rows stamped with the silver location and one run time."""
    rows = gold.sales_rows(silver_content(spark, data_dir), "unset", dt.datetime(1970, 1, 1))
    return gold.stamp(rows, silver_path, run_ts).select("order_id", "file_path", "execution_datetime")


def orders_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer group over all time."""
    return customers.orders_all_time(silver_content(spark, data_dir))


def orders_trailing(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, windows=DEFAULT_WINDOWS
) -> DataFrame:
    """Distinct orders per customer group and trailing window, one row per (group, window_days)."""
    return customers.order_counts_long(silver_content(spark, data_dir), as_of, windows)


def approx_customer_order_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The gold customer counts from theta sketches."""
    return customers.approx_order_counts(silver_content(spark, data_dir), as_of).select(*CUSTOMER_GROUP, *CUSTOMER_COUNTS)


def customer_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several gold groups (their name, segment or country varies)."""
    groups = customers.orders_all_time(silver_content(spark, data_dir))
    per_id = groups.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"), F.max("orders_all_time").alias("orders_all_time_max")
    )
    return per_id.where(F.col("variants") > 1)


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per order day from the gold orders table (NULL day included)."""
    sales = gold_sales_content(spark, data_dir)
    return sales.groupBy("order_date").agg(F.count("order_id").alias("orders"))


def gold_customers_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The gold customer table's groups and counts, without lineage."""
    return customers.order_counts(silver_content(spark, data_dir), as_of, DEFAULT_WINDOWS)
