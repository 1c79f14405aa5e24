"""Silver layer: bronze rows typed and cleaned, merged into the stored silver table by ``row_id``.

Cleaning: ``sales`` read as a double; ``country`` trimmed and upper-cased;
six descriptive columns trimmed of spaces; then every text column scrubbed of
newlines, carriage returns, tabs and commas. ``customer_name``, ``ship_mode``
and ids are not trimmed. Bronze already holds one row per ``row_id``, so the
per-(row_id, order_id) de-duplication of this step has nothing left to remove
and costs no shuffle here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import date_parts
from strata.functions.numbers import parse_decimal
from strata.functions.text import scrub, standardize_country, trim_spaces
from strata.operators import quality
from strata.operators.digests import DIGEST, bag_digests, differing_keys
from strata.operators.sinks import read_layer_with_source, write_partitioned
from strata.operators.upsert import MergeResult, finish_merge, in_partitions, read_existing, remove_partitions, touched_since, upsert
from strata.schema import BRONZE_SCHEMA, DATE_PARTITIONS, LAYER_COLUMNS, TRIMMED_COLUMNS
from strata.session import scratch_dir


def version() -> list:
    """Version of a silver row, newest first: the run that wrote it."""
    return [F.col("execution_datetime").desc_nulls_last()]


def silver_rows(bronze: DataFrame, run_ts: dt.datetime, file_path: Column | None = None) -> DataFrame:
    """Clean and type bronze rows. ``execution_datetime`` becomes ``run_ts`` on every row.

    ``file_path`` replaces the lineage column when given (the job passes the
    bronze file each row was read from); lineage is not scrubbed.
    """
    df = bronze
    if file_path is not None:
        df = df.withColumn("file_path", file_path)
    if not set(DATE_PARTITIONS) <= set(df.columns):
        df = df.withColumns(date_parts("order_date"))
    present = set(df.columns)
    typed = {
        "sales": parse_decimal("sales") if dict(df.dtypes).get("sales") == "string" else F.col("sales").cast("double"),
        "order_date": F.col("order_date").cast("date"),
        "ship_date": F.col("ship_date").cast("date"),
        "execution_datetime": F.lit(run_ts).cast("timestamp"),
        **{c: F.col(c).cast("int") for c in DATE_PARTITIONS},
        **({"country": standardize_country("country")} if "country" in present else {}),
        **{c: trim_spaces(c) for c in TRIMMED_COLUMNS if c in present},
    }
    df = df.withColumns(typed)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "file_path"]
    df = df.withColumns({c: scrub(c) for c in text_cols})
    ordered = [c for c in LAYER_COLUMNS if c in df.columns] + [c for c in df.columns if c not in LAYER_COLUMNS]
    return df.select(*ordered)


@dataclass
class SilverLoad:
    rows: DataFrame
    report: DataFrame
    merge: MergeResult


def refresh(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_ts: dt.datetime | None = None,
    report_path: str | None = None,
) -> SilverLoad:
    """Rebuild silver from all of bronze and merge it into the table at ``silver_path``.

    Every row gets the new run time, so it wins over its stored version. The
    quality report is written before the merge when ``report_path`` is given.
    Returns the rows before the merge, the report and the merge outcome.
    """
    run_ts = run_ts or dt.datetime.now()
    bronze = read_layer_with_source(spark, bronze_path, "__source")
    rows = silver_rows(bronze.drop("file_path"), run_ts, F.col("__source")).drop("__source")
    rows = rows.select(*[c for c in LAYER_COLUMNS if c in rows.columns], *[c for c in rows.columns if c not in LAYER_COLUMNS])
    report = quality.silver_report(rows)
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
    # Bronze holds one row per row_id, so the batch needs no ranking of its own, and has the partitions of silver.
    merge = upsert(
        spark, rows, silver_path, key="row_id", version=version(), partition_cols=DATE_PARTITIONS, batch_unique=True, batch_grouped=True
    )
    return SilverLoad(rows=rows, report=report, merge=merge)


@dataclass
class SilverChange:
    """The partitions that a refresh replaced, with the rows they had ``before`` and have ``after``, and the report on the latter."""

    partitions: list[tuple]
    before: DataFrame
    after: DataFrame
    report: DataFrame


def _built_from(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}_built_from"


def refresh_changed(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_ts: dt.datetime | None = None,
    report_path: str | None = None,
) -> SilverChange:
    """Bring silver up to date by replacing only the date partitions whose bronze rows have changed.

    Silver's partitions hold the cleaned rows of the same partitions of bronze. A small table beside silver
    has a digest of the bronze rows that each was built from; those whose digest differs are built anew, and
    all others keep their files. Only partitions that merges into bronze have touched since the last refresh are
    looked at. The digests are stored last, so a stopped refresh is repeated.
    """
    run_ts = run_ts or dt.datetime.now()
    finish_merge(spark, silver_path, DATE_PARTITIONS)
    merges = finish_merge(spark, bronze_path, DATE_PARTITIONS)
    bronze = read_existing(spark, bronze_path)
    stored, known = read_existing(spark, silver_path), read_existing(spark, _built_from(silver_path))
    if bronze is None:
        bronze = spark.createDataFrame([], BRONZE_SCHEMA).withColumn("__source", F.lit(None).cast("string"))
    else:
        bronze = read_layer_with_source(spark, bronze_path, "__source")
    number, among = 0, None
    if known is None or stored is None:
        known = spark.createDataFrame([], ", ".join([f"{c} int" for c in DATE_PARTITIONS] + [f"{c} long" for c in DIGEST]))
    else:
        number, seen = known.agg(F.max("number") + 1, F.max_by("merges", "number")).first()
        among = touched_since(spark, bronze_path, seen)
        latest = F.max_by(F.struct(*DIGEST), "number").alias("latest")
        known = known.groupBy(*DATE_PARTITIONS).agg(latest).select(*DATE_PARTITIONS, "latest.*")
    read = bronze if among is None else bronze.where(in_partitions(DATE_PARTITIONS, among))
    known = known if among is None else known.where(in_partitions(DATE_PARTITIONS, among))
    current = scratch_dir(spark, "bronze-digests")
    bag_digests(read, DATE_PARTITIONS, LAYER_COLUMNS).write.parquet(current)
    current = spark.read.parquet(current)
    found = differing_keys(known, current, DATE_PARTITIONS).collect()  # one row per partition at most
    changed, emptied = [tuple(r)[:3] for r in found], [tuple(r)[:3] for r in found if not r["rows"]]

    here = in_partitions(DATE_PARTITIONS, changed)
    rows = silver_rows(bronze.where(here).drop("file_path"), run_ts, F.col("__source")).drop("__source")
    before = rows.limit(0) if stored is None else stored.where(here)
    kept = scratch_dir(spark, "silver-before")
    before.write.parquet(kept)
    before = spark.read.schema(before.schema).parquet(kept)
    counts = quality.SilverObservation()
    write_partitioned(rows, silver_path, DATE_PARTITIONS, overwrite="dynamic", counted=counts.watch, grouped=True)
    remove_partitions(spark, silver_path, rows.schema, DATE_PARTITIONS, emptied)
    report = counts.report(spark)
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
    if changed:
        gone = spark.createDataFrame([(*p, 0, 0, 0) for p in emptied], current.schema)
        current = current.where(here).unionByName(gone).withColumns({"number": F.lit(number), "merges": F.lit(merges)})
        current.coalesce(1).write.mode("append").parquet(_built_from(silver_path))

    after = read_existing(spark, silver_path)
    after = rows.limit(0) if after is None else after.where(here)
    return SilverChange(partitions=changed, before=before, after=after, report=report)
