"""Delivered records from both channels, prepared the way bronze stores them.

Webshop files arrive as rows of ``order_lines``; store files as CSV text in
``feed_lines``. Both become rows with the twenty data columns, the file they
came from and its delivery time. Nothing is de-duplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_parts, parse_day_first
from strata.schema import BRONZE_SCHEMA, DATA_COLUMNS, WEBSHOP_SCHEMA
from strata.sources import store_csv
from strata.sources.tables import Deliveries

# Columns added by the load to the data columns of a file: lineage and date partitions.
LOAD_COLUMNS = 5


def webshop_rows(order_lines: DataFrame) -> DataFrame:
    """Webshop rows with the twenty data columns (as delivered) and ``delivery_id``."""
    cols = [c for c in DATA_COLUMNS if c in order_lines.columns]
    out = order_lines.select(*cols, "delivery_id")
    for c in DATA_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(WEBSHOP_SCHEMA[c].dataType))
    return out.select(*DATA_COLUMNS, "delivery_id")


def store_rows(feed_lines: DataFrame, chunk_lines: int = store_csv.CHUNK_LINES) -> DataFrame:
    """Store records with the twenty data columns as text and ``delivery_id``.

    ``row_id`` is read as bigint (text that is not an integer becomes NULL);
    columns a file's layout lacks are NULL.
    """
    parsed = store_csv.read_store_files(feed_lines, chunk_lines)
    cols = []
    for c in DATA_COLUMNS:
        src = F.col(c) if c in parsed.columns else F.lit(None).cast("string")
        cols.append(src.try_cast("bigint").alias(c) if c == "row_id" else src.alias(c))
    return parsed.select(*cols, "delivery_id")


def raw_records(tables: Deliveries, chunk_lines: int = store_csv.CHUNK_LINES) -> DataFrame:
    """All delivered records of both channels, repeats kept, as text with ``row_id`` bigint."""
    web = webshop_rows(tables.order_lines)
    store = store_rows(tables.feed_lines, chunk_lines)
    return web.unionByName(store)


def prepare(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stamp lineage, parse dates and derive the date partitions.

    ``file_path`` is the delivered file's name and ``execution_datetime`` its
    delivery time, the version of every row in the file. ``delivery_id`` is
    kept to break ties between files delivered at the same time.
    """
    files = deliveries.select(
        "delivery_id",
        F.col("file_name").alias("file_path"),
        F.col("delivered_at").alias("execution_datetime"),
    )
    out = raw.join(files, "delivery_id")
    out = out.withColumns(
        {
            "order_date": parse_day_first("order_date"),
            "ship_date": parse_day_first("ship_date"),
        }
    ).withColumns(date_parts("order_date"))
    return out.select(*[f.name for f in BRONZE_SCHEMA.fields], "delivery_id")


def prepared_records(tables: Deliveries, chunk_lines: int = store_csv.CHUNK_LINES) -> DataFrame:
    """Records of every delivered file as bronze prepares them, before de-duplication."""
    return prepare(raw_records(tables, chunk_lines), tables.deliveries)


def file_columns(tables: Deliveries) -> DataFrame:
    """Per file, its column set: ``delivery_id``, ``channel``, ``names`` (data columns, sorted).

    Webshop files carry the ``order_lines`` columns except ``delivery_id``;
    store files the normalized names of their header.
    """
    web_names = sorted(c for c in tables.order_lines.columns if c != "delivery_id")
    web = tables.deliveries.where(F.col("channel") == "webshop").select(
        "delivery_id",
        "channel",
        F.array(*[F.lit(n) for n in web_names]).alias("names"),
    )
    store = (
        tables.deliveries.where(F.col("channel") == "store")
        .select("delivery_id", "channel")
        .join(store_csv.headers(tables.feed_lines).select("delivery_id", "names"), "delivery_id", "left")
        .select("delivery_id", "channel", F.array_sort(F.array_distinct("names")).alias("names"))
    )
    return web.unionByName(store)


__all__ = [
    "LOAD_COLUMNS",
    "file_columns",
    "prepare",
    "prepared_records",
    "raw_records",
    "store_rows",
    "webshop_rows",
]
