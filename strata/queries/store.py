"""Jobs over the store CSV feed and the declared webshop schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.union import union_evolving as stack_by_name
from strata.operators.validate import schema_problems
from strata.schema import DATA_COLUMNS, WEBSHOP_SCHEMA
from strata.session import scratch_dir
from strata.sources import inference, store_csv
from strata.sources.tables import load_deliveries, load_table


def store_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store record as text, with normalized column names and layouts combined by name."""
    parsed = store_csv.read_store_files(load_table(spark, data_dir, "feed_lines"))
    cols = [F.col(c) if c in parsed.columns else F.lit(None).cast("string").alias(c) for c in DATA_COLUMNS]
    return parsed.select(*cols, "delivery_id")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that fits every value of each column of a store file, and, with no ``delivery_id``, of all files that have the column.

    A single misfit shows as a wider type, so comparing the rows of one column shows the files whose types
    drift. All records are also stored as one table with the types found over all files.
    """
    feed = load_table(spark, data_dir, "feed_lines")
    root = scratch_dir(spark, "inferred")
    store_csv.read_store_files(feed).write.parquet(f"{root}/text")
    records = spark.read.parquet(f"{root}/text")
    columns = [c for c in records.columns if c not in ("delivery_id", "line_no")]
    fields = store_csv.headers(feed).select("delivery_id", F.explode("names").alias("column_name"))
    found = fields.join(inference.fitting_types(records, columns, ["delivery_id"]), ["delivery_id", "column_name"], "left")
    found.write.parquet(f"{root}/types")
    found = spark.read.parquet(f"{root}/types")
    every = inference.combined_types(found, ["column_name"])
    types = {r.column_name: r.type for r in every.select("column_name", inference.type_name(F.col("types")).alias("type")).collect()}  # one row per column
    inference.typed(records, types).write.parquet(f"{root}/records")
    rows = found.unionByName(every.withColumn("delivery_id", F.lit(None).cast("long")))
    return rows.select("delivery_id", "column_name", inference.type_name(F.col("types")).alias("inferred_type"), F.coalesce("non_empty", F.lit(0)).cast("long").alias("non_empty"))


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field of every store file with its snake-case column name."""
    return store_csv.header_fields(load_table(spark, data_dir, "feed_lines"))


def header_clash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store files whose header names collide or vanish after normalization."""
    return store_csv.header_clashes(load_table(spark, data_dir, "feed_lines"))


def store_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records whose field count differs from their header's."""
    return store_csv.short_records(load_table(spark, data_dir, "feed_lines"))


def union_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records of layouts without ``channel`` stacked by name with those that have it."""
    feed = load_table(spark, data_dir, "feed_lines")
    has_channel = F.array_contains("names", "channel")
    old, new = (
        store_csv.read_store_files(feed.join(store_csv.headers(feed).where(which), "delivery_id", "left_semi"))
        for which in (~has_channel, has_channel)
    )
    out = stack_by_name(old, new)
    return out.select("row_id", "order_id", "channel", "delivery_id")


def webshop_read_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per webshop file: its rows and whether every declared raw column is present with its type.

    Files failing the check are reported and not loaded; extra columns pass.
    """
    ol = load_table(spark, data_dir, "order_lines")
    valid = not schema_problems(ol.schema, WEBSHOP_SCHEMA)
    files = load_deliveries(spark, data_dir).where(F.col("channel") == "webshop")
    counts = ol.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(valid).alias("valid"),
    )


# Expected result stated in DuckDB SQL over the same tables (views named as the tables).
WEBSHOP_FILES_SQL = """
SELECT d.delivery_id, d.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, true AS valid
FROM deliveries d LEFT JOIN (SELECT delivery_id, count(*) AS n FROM order_lines GROUP BY delivery_id) c
  ON d.delivery_id = c.delivery_id
WHERE d.channel = 'webshop'
"""
