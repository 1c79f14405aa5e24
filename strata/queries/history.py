"""Jobs about the order of delivered files: what each merge touches, empties or changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import customers, history
from strata.operators.ordering import rank_positions
from strata.plans.silver import silver_rows
from strata.queries.layers import DEFAULT_RUN_TS
from strata.schema import CUSTOMER_COUNTS, CUSTOMER_GROUP, LAYER_COLUMNS
from strata.sources import records as rec
from strata.sources.tables import Deliveries


def _versions(spark: SparkSession, data_dir: str) -> tuple[Deliveries, DataFrame]:
    tables = Deliveries.load(spark, data_dir)
    return tables, history.file_versions(rec.prepared_records(tables))


def upsert_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, in delivery order, the date partitions its merge into bronze rewrites."""
    _, versions = _versions(spark, data_dir)
    return history.touched_partitions(versions)


def emptied_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the date partitions its merge leaves empty (they must be removed)."""
    _, versions = _versions(spark, data_dir)
    return history.emptied_partitions(versions)


def delivery_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: row ids inserted into, updated in or unchanged in bronze."""
    tables, versions = _versions(spark, data_dir)
    return history.change_counts(versions, tables.deliveries)


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file in delivery order: its column count and the names added or removed against the previous file."""
    tables = Deliveries.load(spark, data_dir)
    files = rec.file_columns(tables).join(tables.deliveries.select("delivery_id", "delivered_at"), "delivery_id")
    ranked = rank_positions(files, [F.col("delivered_at").asc(), F.col("delivery_id").asc()], "pos")
    prev = ranked.select((F.col("pos") + 1).alias("pos"), F.col("names").alias("prev_names"))
    joined = ranked.join(prev, "pos", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "delivery_id",
        F.size("names").cast("int").alias("columns"),
        F.array_sort(F.array_except("names", F.coalesce("prev_names", empty))).alias("added"),
        F.array_sort(F.array_except(F.coalesce("prev_names", empty), "names")).alias("removed"),
    )


def month_ends(year: int) -> list[dt.date]:
    """Last day of each month of ``year``."""
    firsts = [dt.date(year + (m // 12), m % 12 + 1, 1) for m in range(1, 13)]
    return [d - dt.timedelta(days=1) for d in firsts]


def customer_counts_point_in_time(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Gold customer counts at each month end of ``year``, from the files delivered by then.

    Each bronze state is the set of versions live at the day after the month
    end; silver is row-wise, so it is applied to the live versions directly.
    """
    _, versions = _versions(spark, data_dir)
    ends = month_ends(year)
    # As text: Spark reads it in the session's time zone, not in this process's.
    cutoffs = [f"{d + dt.timedelta(days=1)} 00:00:00" for d in ends]
    live = history.live_at(versions, cutoffs, "cutoffs", repeat=False)
    silver = silver_rows(live.select(*LAYER_COLUMNS, "cutoffs"), DEFAULT_RUN_TS)
    # An order's lines meet before they are repeated for each month end, so a line moves once and not twelve times.
    lines = silver.select("customer_id", "customer_name", "segment", "country", "order_id", "order_date", "cutoffs")
    lines = lines.repartition("customer_id", "order_id").withColumn("cutoff", F.explode("cutoffs"))
    silver = lines.withColumn("as_of", F.date_sub(F.col("cutoff").cast("date"), 1))
    counts = customers.order_counts(silver, as_of="as_of", extra_keys=["as_of"])
    return counts.select("as_of", *CUSTOMER_GROUP, *CUSTOMER_COUNTS)

