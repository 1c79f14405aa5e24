"""Bronze layer: every delivered record, newest version per ``row_id``, partitioned by order date.

Files apply in order of delivery time, then ``delivery_id``. Applying a set
of files as one batch gives the same table as applying them one by one,
because every record carries its file's version and the merge keeps the
newest; so a load takes all pending files in one merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.dedup import latest_per_key
from strata.operators.upsert import MergeResult, read_existing, replace_rows, upsert
from strata.schema import DATE_PARTITIONS, LAYER_COLUMNS
from strata.session import scratch_dir
from strata.sources import records as rec
from strata.sources import store_csv
from strata.sources.tables import Deliveries


def version() -> list:
    """Version of a record, newest first: its file's delivery time, then its delivery id."""
    return [F.col("execution_datetime").desc_nulls_last(), F.col("delivery_id").desc_nulls_last()]


def file_widths(tables: Deliveries) -> DataFrame:
    """Column count of each file once loaded: its data columns plus lineage and partitions."""
    cols = rec.file_columns(tables)
    return cols.select("delivery_id", (F.size("names") + F.lit(rec.LOAD_COLUMNS)).cast("bigint").alias("columns"))


def bronze_rows(records: DataFrame) -> DataFrame:
    """The bronze table as rows: newest version of each ``row_id`` (NULL is one group).

    Among rows of the newest file, the least when compared column by column
    in table order, NULLs last.
    """
    return latest_per_key(records, "row_id", version()).select(*LAYER_COLUMNS)


def quality_report(tables: Deliveries, chunk_lines: int = store_csv.CHUNK_LINES) -> DataFrame:
    """Bronze quality of each delivered file, before its merge."""
    return quality.bronze_file_report(rec.prepared_records(tables, chunk_lines), file_widths(tables))


def with_file_rank(deliveries: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Give stored bronze rows the ``delivery_id`` of their file, to break delivery-time ties."""
    files = deliveries.select(F.col("file_name").alias("__file"), F.col("delivery_id"))

    def add(stored: DataFrame) -> DataFrame:
        joined = stored.join(files, stored["file_path"] == files["__file"], "left")
        return joined.drop("__file")

    return add


@dataclass
class BronzeLoad:
    report: DataFrame
    merge: MergeResult


def ingest(
    spark: SparkSession,
    tables: Deliveries,
    bronze_path: str,
    report_path: str | None = None,
    chunk_lines: int = store_csv.CHUNK_LINES,
    without: tuple[str, ...] = (),
    versions_path: str | None = None,
) -> BronzeLoad:
    """Load the delivered files in ``tables`` into the bronze table at ``bronze_path``.

    Writes the per-file quality report first (to ``report_path`` when given,
    replacing the rows of the same files), then merges all files as one batch.
    ``without`` names data columns these files predate; they are not stored.
    With ``versions_path`` the files' records stay there, so that one can return
    when the file that replaced it is withdrawn.
    """
    parsed = rec.prepared_records(tables, chunk_lines).drop(*without)
    # The records are staged once as Parquet in the shared checkpoint folder, so the
    # report and the merge read them instead of parsing the store files twice.
    stage = scratch_dir(spark, "bronze-stage") if versions_path is None else f"{versions_path}/load={uuid.uuid4().hex}"
    parsed.write.parquet(stage)
    records = spark.read.parquet(stage)
    report = quality.bronze_file_report(records, file_widths(tables))
    if report_path is not None:
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "delivery_id"
        ).parquet(report_path)
    merge = upsert(
        spark,
        records,
        bronze_path,
        key="row_id",
        version=version(),
        partition_cols=DATE_PARTITIONS,
        stored_version=with_file_rank(tables.known_files),
        helper_columns=["delivery_id"],
        batch_stored=True,
    )
    return BronzeLoad(report=report, merge=merge)


def withdraw(spark: SparkSession, bronze_path: str, versions_path: str, file: DataFrame, others: DataFrame) -> MergeResult:
    """Take a file's rows out of bronze; rows that they had replaced return in their newest version.

    ``file`` is the file's row of the file list, and ``others`` the ``delivery_id`` of all other files that
    are in bronze. Their records are read from ``versions_path``, where their loads have kept them. Rows that newer files
    have replaced since stay as they are.
    """
    name = file.first()["file_name"]
    stored = read_existing(spark, bronze_path)
    if stored is None:
        return MergeResult(spark, bronze_path, first_load=False)
    # Staged, so that Spark knows how few they are and sends them to the stored records, not these to them.
    stage = scratch_dir(spark, "leaving")
    leaving = stored.where(F.col("file_path") == name).select("row_id")
    leaving.write.parquet(stage)
    leaving = spark.read.schema(leaving.schema).parquet(stage)
    versions = spark.read.option("mergeSchema", "true").parquet(versions_path)
    same = F.col("row_id").eqNullSafe(F.col("leaving_id"))
    earlier = versions.join(leaving.withColumnRenamed("row_id", "leaving_id"), same, "left_semi").join(others, "delivery_id", "left_semi")
    return replace_rows(spark, leaving, bronze_rows(earlier), bronze_path, ["row_id"], DATE_PARTITIONS)
