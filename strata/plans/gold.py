"""Gold layer: one row per order, and order counts per customer.

A build recomputes a table in full. It never reads its own folder, so a full
rewrite (static overwrite) is safe, and orders or customer groups that vanish from
silver vanish here. A refresh recomputes only the
orders or customer groups whose lines changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import customers, quality
from strata.operators.dedup import dedup_orders
from strata.operators.digests import bag_digests, differing_keys
from strata.operators.matching import match_keys
from strata.operators.regroup import partition_sizes
from strata.operators.sinks import read_layer, write_partitioned
from strata.operators.upsert import read_existing, replace_rows
from strata.plans.silver import SilverChange
from strata.schema import (
    CUSTOMER_COUNTS,
    CUSTOMER_GROUP,
    DATE_PARTITIONS,
    DEFAULT_AS_OF,
    DEFAULT_WINDOWS,
    LAYER_COLUMNS,
    LINEAGE_COLUMNS,
    ORDER_COLUMNS,
)
from strata.session import scratch_dir


def order_lines(silver: DataFrame) -> DataFrame:
    """The ten order-level columns of each silver line, before de-duplication."""
    return silver.select(*ORDER_COLUMNS)


def stamp(df: DataFrame, source_path: str, run_ts: dt.datetime) -> DataFrame:
    """Set ``file_path`` to the source layer's location and ``execution_datetime`` to the run time."""
    return df.withColumns(
        {"file_path": F.lit(source_path), "execution_datetime": F.lit(run_ts).cast("timestamp")}
    )


def sales_rows(silver: DataFrame, source_path: str, run_ts: dt.datetime) -> DataFrame:
    """One row per ``order_id`` (NULL and empty are values): the line with the lowest ``row_id``.

    Rows are narrowed to the order columns and ``row_id`` before ranking.
    """
    narrow = silver.select("row_id", *[c for c in ORDER_COLUMNS if c not in ("file_path", "execution_datetime")])
    kept = dedup_orders(narrow).drop("row_id")
    return stamp(kept, source_path, run_ts).select(*ORDER_COLUMNS)


def customer_rows(
    silver: DataFrame,
    source_path: str,
    run_ts: dt.datetime,
    as_of=DEFAULT_AS_OF,
    windows: Sequence[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Customer groups with orders in the trailing windows and all time, stamped with lineage."""
    counts = customers.order_counts(silver, as_of, windows)
    return stamp(counts, source_path, run_ts).select(*CUSTOMER_GROUP, *CUSTOMER_COUNTS, "file_path", "execution_datetime")


@dataclass
class GoldBuild:
    sales: DataFrame
    customers: DataFrame
    sales_report: DataFrame


def build_sales(
    spark: SparkSession, silver_path: str, sales_path: str, run_ts: dt.datetime, report_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the gold orders table from silver, replacing it; return it and its quality report.

    The orders are staged, so that the report and the table share one de-duplication.
    """
    stage = scratch_dir(spark, "gold-sales")
    sales_rows(read_layer(spark, silver_path), silver_path, run_ts).write.parquet(stage)
    sales = spark.read.parquet(stage)
    report = quality.gold_report(sales, "gold_sales")
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
    write_partitioned(sales, sales_path, DATE_PARTITIONS, overwrite="static", sizes=partition_sizes(sales, DATE_PARTITIONS))
    return read_layer(spark, sales_path), report


def refresh_sales(
    spark: SparkSession, change: SilverChange, silver_path: str, sales_path: str, run_ts: dt.datetime, report_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Recompute the gold orders whose silver lines a refresh changed; return the table and the changed ``order_id`` values.

    An order is changed if its lines differ in number or in any column but the lineage. Orders without
    lines go, all others keep their rows.
    """
    columns = [c for c in LAYER_COLUMNS if c not in LINEAGE_COLUMNS]
    stage = scratch_dir(spark, "changed-orders")
    digests = [bag_digests(lines, ["order_id"], columns) for lines in (change.before, change.after)]
    differing_keys(*digests, ["order_id"]).select("order_id").write.parquet(stage)
    changed = spark.read.parquet(stage)
    silver = read_existing(spark, silver_path)
    silver = change.after if silver is None else silver
    rows = sales_rows(match_keys(silver, changed, ["order_id"]), silver_path, run_ts)
    table = replace_rows(spark, changed, rows, sales_path, ["order_id"], DATE_PARTITIONS).table.select(*ORDER_COLUMNS)
    if report_path is not None:
        quality.gold_report(table, "gold_sales").write.mode("overwrite").parquet(report_path)
    return table, changed


def build_customers(
    spark: SparkSession, silver_path: str, customers_path: str, run_ts: dt.datetime, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Write the gold customer table from silver, replacing it; return its rows.

    The rows are staged first and returned from there: folders named by segment can't tell an
    empty segment from a missing one.
    """
    return store_customers(spark, customer_rows(read_layer(spark, silver_path), silver_path, run_ts, as_of), customers_path)


def store_customers(spark: SparkSession, rows: DataFrame, customers_path: str) -> DataFrame:
    """Stage customer rows, write them partitioned by segment, and return the staged rows."""
    stage = scratch_dir(spark, "gold-customers")
    rows.write.parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    write_partitioned(staged, customers_path, ["segment"], overwrite="static")
    return staged


def refresh_customers(
    spark: SparkSession, change: SilverChange, silver_path: str, customers_path: str, run_ts: dt.datetime, as_of=DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Recount the customer groups whose silver lines a refresh changed; return all groups and the changed ones.

    A group is changed if the order ids and dates of its lines differ, repeats counted. The table must have been
    built with the same ``as_of``. Groups without lines go, and all others keep their rows, but for
    those without a segment: their folder can't tell an empty segment from a missing one, so they are counted anew.
    """
    digests = [bag_digests(customers.with_split_names(x), CUSTOMER_GROUP, ["order_id", "order_date"]) for x in (change.before, change.after)]
    stage = scratch_dir(spark, "changed-customers")
    differing_keys(*digests, CUSTOMER_GROUP).select(*CUSTOMER_GROUP).write.parquet(f"{stage}/groups")
    changed = spark.read.parquet(f"{stage}/groups")

    silver = read_existing(spark, silver_path)
    lines = customers.with_split_names(change.after if silver is None else silver)
    without_segment = F.coalesce("segment", F.lit("")) == ""
    wanted = match_keys(lines.where(~without_segment), changed, CUSTOMER_GROUP).unionByName(lines.where(without_segment))
    customer_rows(wanted, silver_path, run_ts, as_of).write.parquet(f"{stage}/rows")
    rows = spark.read.parquet(f"{stage}/rows")

    stored = read_existing(spark, customers_path)
    gone = changed if stored is None else changed.unionByName(stored.where("segment IS NULL").select(*CUSTOMER_GROUP))
    as_stored = rows.withColumn("segment", F.when(~without_segment, F.col("segment")))
    table = replace_rows(spark, gone, as_stored, customers_path, CUSTOMER_GROUP, ["segment"]).table
    every = table.where("segment IS NOT NULL").select(*rows.columns).unionByName(rows.where(without_segment))
    return every, changed


def build(
    spark: SparkSession,
    silver_path: str,
    sales_path: str,
    customers_path: str,
    run_ts: dt.datetime | None = None,
    as_of=DEFAULT_AS_OF,
    report_path: str | None = None,
) -> GoldBuild:
    """Write both gold tables from the silver table, replacing them entirely."""
    run_ts = run_ts or dt.datetime.now()
    sales, report = build_sales(spark, silver_path, sales_path, run_ts, report_path)
    customers = build_customers(spark, silver_path, customers_path, run_ts, as_of)
    return GoldBuild(sales=sales, customers=customers, sales_report=report)
