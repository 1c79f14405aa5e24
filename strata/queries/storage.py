"""Jobs that store the layers: loads, merges, partitioned sinks, exports and inspection.

Every job writes under a fresh folder inside the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
Inspection jobs that only read the layers share one layered load per data
folder and session, built on first use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import profile as prof
from strata.operators.regroup import partition_sizes
from strata.operators.sinks import (
    export_csv,
    partition_counts,
    read_csv_export,
    read_layer,
    write_partitioned,
)
from strata.operators.upsert import read_existing
from strata.plans import bronze, gold, medallion, silver
from strata.queries.layers import DEFAULT_RUN_TS, bronze_content, gold_customers_content, silver_content
from strata.schema import (
    BRONZE_SCHEMA,
    CUSTOMER_COUNTS,
    CUSTOMER_GROUP,
    DATE_PARTITIONS,
    LAYER_COLUMNS,
    LAYERS,
    ORDER_COLUMNS,
)
from strata.session import scratch_dir
from strata.sources.tables import Deliveries, load_table


def built_layers(spark: SparkSession, data_dir: str) -> medallion.LayerPaths:
    """A fresh layered load of ``data_dir``."""
    root = scratch_dir(spark, "layers")
    medallion.run(spark, Deliveries.load(spark, data_dir), root, DEFAULT_RUN_TS)
    return medallion.LayerPaths(root)


def _version_bounds(deliveries: DataFrame, latest: bool) -> int:
    """The delivery id of the first or last file in delivery order (a distributed top-1)."""
    order = [F.col("delivered_at"), F.col("delivery_id")]
    order = [c.desc() for c in order] if latest else [c.asc() for c in order]
    return deliveries.orderBy(*order).select("delivery_id").first()["delivery_id"]


def _files_before(deliveries: DataFrame, delivery_id: int) -> DataFrame:
    upto = medallion.files_up_to(deliveries, delivery_id)
    return upto.where(F.col("delivery_id") != delivery_id)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file into a new bronze table; return the stored table."""
    root = scratch_dir(spark, "bronze")
    tables = Deliveries.load(spark, data_dir)
    load = bronze.ingest(spark, tables, f"{root}/bronze", f"{root}/_reports/bronze")
    return load.merge.table.select(*LAYER_COLUMNS)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, then rebuild and merge silver from it; return the stored silver table."""
    root = scratch_dir(spark, "silver")
    tables = Deliveries.load(spark, data_dir)
    bronze.ingest(spark, tables, f"{root}/bronze", f"{root}/_reports/bronze")
    load = silver.refresh(spark, f"{root}/bronze", f"{root}/silver", DEFAULT_RUN_TS, f"{root}/_reports/silver")
    return load.merge.table.select(*LAYER_COLUMNS)


def _silver_for_gold(spark: SparkSession, data_dir: str, label: str) -> str:
    root = scratch_dir(spark, label)
    tables = Deliveries.load(spark, data_dir)
    bronze.ingest(spark, tables, f"{root}/bronze")
    silver.refresh(spark, f"{root}/bronze", f"{root}/silver", DEFAULT_RUN_TS)
    return root


def gold_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver, then write the gold orders table with its quality report; return it."""
    root = _silver_for_gold(spark, data_dir, "gold-sales")
    sales, _ = gold.build_sales(
        spark, f"{root}/silver", f"{root}/gold_sales", DEFAULT_RUN_TS, f"{root}/_reports/gold_sales"
    )
    return sales.select(*ORDER_COLUMNS)


def gold_customers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver, then write the gold customer table; return it."""
    root = _silver_for_gold(spark, data_dir, "gold-customers")
    customers = gold.build_customers(spark, f"{root}/silver", f"{root}/gold_customers", DEFAULT_RUN_TS)
    return customers.select(*CUSTOMER_GROUP, *CUSTOMER_COUNTS, "file_path", "execution_datetime")


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold over all files; one row per written table with its size."""
    root = scratch_dir(spark, "medallion")
    return medallion.run(spark, Deliveries.load(spark, data_dir), root, DEFAULT_RUN_TS)


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the layered load after the file at the median delivery time, then resume over all files.

    The first run applies the files up to that point through every layer;
    the second applies the rest and replays nothing twice in effect. The
    result equals an uninterrupted run.
    """
    root = scratch_dir(spark, "restart")
    tables = Deliveries.load(spark, data_dir)
    mid = tables.deliveries.select(
        F.percentile_approx(F.unix_micros("delivered_at"), 0.5).alias("m")
    ).first()["m"]
    first = tables.deliveries.where(F.unix_micros("delivered_at") <= F.lit(mid))
    medallion.run(spark, tables.only(first), root, DEFAULT_RUN_TS)
    # A stop inside the next bronze merge: the file is merged but not yet logged.
    rest = tables.deliveries.join(first.select("delivery_id"), "delivery_id", "left_anti")
    nxt = rest.orderBy("delivered_at", "delivery_id").select("delivery_id").limit(1)
    if nxt.count():
        bronze.ingest(spark, tables.only(nxt), f"{root}/bronze")
    return medallion.run(spark, tables, root, DEFAULT_RUN_TS)


def delivery_replay(spark: SparkSession, data_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Load all files into bronze, apply one file again (default the latest); return bronze."""
    root = scratch_dir(spark, "replay")
    tables = Deliveries.load(spark, data_dir)
    bronze.ingest(spark, tables, f"{root}/bronze")
    k = delivery_id if delivery_id is not None else _version_bounds(tables.deliveries, latest=True)
    one = tables.deliveries.where(F.col("delivery_id") == k)
    load = bronze.ingest(spark, tables.only(one), f"{root}/bronze")
    return load.merge.table.select("row_id", "order_id", "order_date", "ship_date", "sales", "file_path", "execution_datetime")


def upsert_latest(spark: SparkSession, data_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Store bronze over the files before file k, then merge file k (default the last); return bronze."""
    root = scratch_dir(spark, "upsert")
    tables = Deliveries.load(spark, data_dir)
    k = delivery_id if delivery_id is not None else _version_bounds(tables.deliveries, latest=True)
    before = _files_before(tables.deliveries, k)
    if before.limit(1).count():
        bronze.ingest(spark, tables.only(before), f"{root}/bronze")
    one = tables.deliveries.where(F.col("delivery_id") == k)
    load = bronze.ingest(spark, tables.only(one), f"{root}/bronze")
    return load.merge.table.select(
        "row_id", "order_id", "order_date", "sales", "channel", "file_path", "execution_datetime", *DATE_PARTITIONS
    )


def upsert_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a bronze table from the first delivered file; return it."""
    root = scratch_dir(spark, "first")
    tables = Deliveries.load(spark, data_dir)
    k = _version_bounds(tables.deliveries, latest=False)
    one = tables.deliveries.where(F.col("delivery_id") == k)
    load = bronze.ingest(spark, tables.only(one), f"{root}/bronze")
    table = load.merge.table
    if "row_id" not in table.columns:
        table = spark.createDataFrame([], BRONZE_SCHEMA)
    return table.select("row_id", "order_id", "order_date", "file_path", "execution_datetime")


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the 2018 partitions of a stored bronze table with ship_mode upper-cased.

    The rows are read from the table, so they are checkpointed before the
    dynamic overwrite replaces the files they came from. Other partitions
    are not touched.
    """
    root = scratch_dir(spark, "overwrite")
    tables = Deliveries.load(spark, data_dir)
    path = f"{root}/bronze"
    bronze.ingest(spark, tables, path)
    rows = read_layer(spark, path).where(F.col("order_year") == 2018)
    changed = rows.withColumn("ship_mode", F.upper("ship_mode")).checkpoint()
    write_partitioned(changed, path, DATE_PARTITIONS, overwrite="dynamic", sizes=partition_sizes(changed, DATE_PARTITIONS))
    return read_layer(spark, path).select("row_id", "ship_mode", *DATE_PARTITIONS)


def sink_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze rows partitioned by order date to a new folder; rows per partition read back."""
    path = f"{scratch_dir(spark, 'sink-date')}/bronze"
    write_partitioned(bronze_content(spark, data_dir), path, DATE_PARTITIONS, overwrite="static")
    return partition_counts(spark, path, DATE_PARTITIONS)


def sink_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold customer rows partitioned by segment; rows per segment folder read back."""
    path = f"{scratch_dir(spark, 'sink-segment')}/gold_customers"
    write_partitioned(gold_customers_content(spark, data_dir), path, ["segment"], overwrite="static")
    return partition_counts(spark, path, ["segment"])


def layer_read_back(spark: SparkSession, data_dir: str, channel_since: str = "2017-07-01") -> DataFrame:
    """Load bronze in two steps, then read the folder back as one table.

    Files delivered before ``channel_since`` predate the ``channel`` column and
    are loaded without it; the later files add it. The read merges the
    column sets of all stored files and recovers the partition columns.
    """
    root = scratch_dir(spark, "read-back")
    tables = Deliveries.load(spark, data_dir)
    early = tables.deliveries.where(F.col("delivered_at") < F.lit(channel_since).cast("timestamp"))
    late = tables.deliveries.join(early.select("delivery_id"), "delivery_id", "left_anti")
    if early.limit(1).count():
        bronze.ingest(spark, tables.only(early), f"{root}/bronze", without=("channel",))
    if late.limit(1).count():
        bronze.ingest(spark, tables.only(late), f"{root}/bronze")
    return read_layer(spark, f"{root}/bronze").select("row_id", "order_date", "channel", *DATE_PARTITIONS)


def layers_export(
    spark: SparkSession, data_dir: str, header: bool = True, delimiter: str = ",", single_file: bool = False, compression: str = "gzip"
) -> DataFrame:
    """Export the four layers to CSV folders; one manifest row per layer (rows, columns).

    Quoted text takes many times the space of the stored tables, so the files are compressed unless ``compression`` is ``none``.
    """
    paths = built_layers(spark, data_dir)
    out_root = scratch_dir(spark, "export")
    parts = []
    for layer in LAYERS:
        target = f"{out_root}/{layer}"
        df = export_csv(spark, paths.table(layer), target, header, delimiter, single_file, compression=compression)
        back = read_csv_export(spark, target, header, delimiter)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_export(spark: SparkSession, data_dir: str, delimiter: str = ",", single_file: bool = False, compression: str = "gzip") -> DataFrame:
    """Export stored silver to quoted CSV, compressed unless ``compression`` is ``none``, and read it back as text."""
    paths = built_layers(spark, data_dir)
    target = f"{scratch_dir(spark, 'csv')}/silver"
    export_csv(spark, paths.table("silver"), target, True, delimiter, single_file, compression=compression)
    back = read_csv_export(spark, target, True, delimiter)
    return back.select("row_id", "customer_name", "product_name", "order_date", "sales")


def layer_inspect(
    spark: SparkSession, data_dir: str, layer: str = "silver", path: str | None = None, n: int = 50
) -> DataFrame:
    """Open a layer by name or path, print its first ``n`` rows in full, and describe its columns, rows and column count."""
    paths = built_layers(spark, data_dir)
    layers = {name: paths.table(name) for name in LAYERS}
    df = prof.load_dataset(spark, layer, path, layers)
    prof.show_untruncated(df, n)
    return prof.profile(df)


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open each layer by name and count its rows."""
    paths = built_layers(spark, data_dir)
    layers = {name: paths.table(name) for name in LAYERS}
    parts = [
        prof.load_dataset(spark, name, None, layers).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), "rows"
        )
        for name in LAYERS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the webshop table: columns with positions and types, rows and column count."""
    return prof.profile(load_table(spark, data_dir, "order_lines"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` silver rows with the smallest row_id (NULL last), all columns, untruncated."""
    return prof.preview(silver_content(spark, data_dir), n, [F.col("row_id").asc_nulls_last()])
