"""Jobs about keys and versions of delivered records: counts, repeats, survivors, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dedup
from strata.operators.ordering import rank_positions
from strata.plans.bronze import version as bronze_version
from strata.sources import records as rec
from strata.sources.tables import Deliveries, load_deliveries, load_table


def _stamped_webshop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webshop rows with their file's name and delivery time."""
    ol = load_table(spark, data_dir, "order_lines")
    files = load_deliveries(spark, data_dir).select(
        "delivery_id", F.col("file_name").alias("file_path"), F.col("delivered_at").alias("execution_datetime")
    )
    return ol.join(files, "delivery_id").select(*ol.columns, "file_path", "execution_datetime")


def lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each webshop row, unchanged, with ``file_path`` and ``execution_datetime`` of its file."""
    return _stamped_webshop(spark, data_dir)


def row_and_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct non-null ``row_id`` values of each webshop file."""
    ol = load_table(spark, data_dir, "order_lines")
    return ol.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("distinct_keys")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id`` values (NULL is one) held by more than one delivered record, with their file count."""
    recs = rec.raw_records(Deliveries.load(spark, data_dir)).select("row_id", "delivery_id")
    per_key = recs.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("delivery_id").alias("files")
    )
    return per_key.where(F.col("occurrences") > 1)


def dedup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One webshop row per (row_id, order_id): the least row in table order."""
    return dedup.dedup_composite(load_table(spark, data_dir, "order_lines"), ("row_id", "order_id"))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One webshop line per order_id: the lowest row_id, then the least row in table order."""
    return dedup.dedup_orders(load_table(spark, data_dir, "order_lines"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each row_id among webshop rows; the newest file wins."""
    rows = _stamped_webshop(spark, data_dir).drop("file_path")
    return dedup.latest_per_key(rows, "row_id", bronze_version())


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webshop rows ranked newest file first, then delivery_id descending, then row_id."""
    rows = _stamped_webshop(spark, data_dir).select("execution_datetime", "delivery_id", "row_id")
    order = [
        F.col("execution_datetime").desc_nulls_last(),
        F.col("delivery_id").desc_nulls_last(),
        F.col("row_id").asc_nulls_last(),
    ]
    return rank_positions(rows, order).select("position", "execution_datetime", "delivery_id", "row_id")


def approx_key_counts(spark: SparkSession, data_dir: str, lg_entries: int = 14) -> DataFrame:
    """Exact rows and sketched distinct ``row_id`` per file, from mergeable theta sketches.

    The sketch keeps up to ``2**lg_entries`` hashes, so files with fewer
    distinct ids are counted exactly; larger ones carry a relative standard
    error near ``1 / sqrt(2**lg_entries)``.
    """
    tables = Deliveries.load(spark, data_dir)
    recs = rec.raw_records(tables).select("row_id", "delivery_id")
    est = F.theta_sketch_estimate(F.theta_sketch_agg("row_id", lg_entries))
    per_file = recs.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"), est.alias("distinct_keys"))
    files = tables.deliveries.select("delivery_id").join(per_file, "delivery_id", "left")
    return files.select(
        "delivery_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


def order_arrival_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose records came in two or more files, with first and last delivery times."""
    tables = Deliveries.load(spark, data_dir)
    recs = rec.raw_records(tables).select("order_id", "delivery_id").where(F.col("order_id").isNotNull())
    files = tables.deliveries.select("delivery_id", "delivered_at")
    per_order = recs.join(files, "delivery_id").groupBy("order_id").agg(
        F.count_distinct("delivery_id").alias("files"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    return per_order.where(F.col("files") >= 2)


# Expected results stated in DuckDB SQL over the same tables (views named as the tables).

_REST = (
    "order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, "
    "postal_code, product_id, category, sub_category, product_name, sales, quantity, discount, channel"
)


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


ROW_AND_KEY_COUNTS_SQL = """
SELECT delivery_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_keys
FROM order_lines GROUP BY delivery_id
"""

DEDUP_COMPOSITE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id, order_id ORDER BY {_asc(_REST + ", delivery_id")}) AS rn
  FROM order_lines) WHERE rn = 1
"""

DEDUP_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY row_id ASC NULLS LAST, {_asc(_REST + ", delivery_id")}) AS rn
  FROM order_lines) WHERE rn = 1
"""

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT o.*, d.delivered_at AS execution_datetime,
    row_number() OVER (PARTITION BY o.row_id ORDER BY d.delivered_at DESC NULLS LAST, o.delivery_id DESC NULLS LAST,
                       {_asc("o.order_id, " + ", ".join("o." + c.strip() for c in _REST.split(",")))}) AS rn
  FROM order_lines o JOIN deliveries d ON o.delivery_id = d.delivery_id) WHERE rn = 1
"""

NEWEST_FIRST_SQL = """
SELECT CAST(rank() OVER (ORDER BY d.delivered_at DESC NULLS LAST, o.delivery_id DESC NULLS LAST,
                              o.row_id ASC NULLS LAST) AS BIGINT) AS position,
  d.delivered_at AS execution_datetime, o.delivery_id, o.row_id
FROM order_lines o JOIN deliveries d ON o.delivery_id = d.delivery_id
"""

LINEAGE_STAMP_SQL = """
SELECT o.*, d.file_name AS file_path, d.delivered_at AS execution_datetime
FROM order_lines o JOIN deliveries d ON o.delivery_id = d.delivery_id
"""


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per file: records, records dated more than ``days`` before the delivery, and the worst delay.

    Late records land in old date partitions, so a file with many of them
    makes its merge rewrite many partitions; this report shows which files do.
    Records without a readable order date are not late (they are counted in
    ``undated``).
    """
    tables = Deliveries.load(spark, data_dir)
    recs = rec.prepared_records(tables).select("delivery_id", "order_date", "execution_datetime")
    delay = F.datediff(F.to_date("execution_datetime"), F.col("order_date"))
    per_file = recs.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > days).alias("late_records"),
        F.count_if(F.col("order_date").isNull()).alias("undated"),
        F.max(delay).alias("max_delay_days"),
    )
    files = tables.deliveries.select("delivery_id").join(per_file, "delivery_id", "left")
    return files.select(
        "delivery_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "late_records", "undated")],
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )
