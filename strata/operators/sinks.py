"""Writers and readers of stored layers, and CSV export.

Partitioned writes carry a ``rebalance`` hint on the partition columns:
adaptive execution then groups each partition's rows into few files and
splits a partition that is too large for one task (a hot day, or the NULL
date partition) instead of sending it all to one writer. Large tables whose
partition sizes are known are dealt by these, packed by column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.regroup import regroup

# Tables with fewer rows are not worth the packing.
LARGE_ROWS = 1_000_000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    overwrite: str = "static",
    mode: str = "overwrite",
    counted: Callable[[DataFrame], DataFrame] | None = None,
    grouped: bool = False,
    sizes: Mapping[tuple, int] | None = None,
) -> None:
    """Write Snappy Parquet partitioned by ``partition_cols``, one folder per value.

    ``overwrite="static"`` replaces the whole table (Spark clears the path);
    ``"dynamic"`` replaces only the partitions present in ``df``. ``counted`` may
    observe the rows as they are written, each once. ``grouped`` says that the rows
    are read from a table with the same partitions: its files already hold each
    partition's rows together, so they are written without a shuffle. ``sizes`` are the
    rows per partition, at least roughly, where they are cheap to know.
    """
    cols = list(partition_cols)
    if grouped:
        rows = df
    elif sizes and sum(sizes.values()) >= LARGE_ROWS:
        rows = regroup(df, cols, sizes)
    else:
        rows = df.hint("rebalance", *cols)
    (
        (counted(rows) if counted else rows)
        .write.mode(mode)
        .option("partitionOverwriteMode", overwrite)
        .option("compression", "snappy")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer: file column sets merged, partition columns recovered from folder names."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_layer_with_source(spark: SparkSession, path: str, name: str = "file_path") -> DataFrame:
    """Read a layer and name, in column ``name``, the stored file each row was read from."""
    df = read_layer(spark, path)
    return df.withColumn(name, F.col("_metadata.file_path"))


def partition_counts(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Rows per stored partition, partition values read back from folder names."""
    df = read_layer(spark, path)
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"))


# Export dialect: every field quoted, inner quotes doubled, values never trimmed.
EXPORT_OPTIONS = {
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    spark: SparkSession,
    parquet_path: str,
    csv_path: str,
    header: bool = True,
    delimiter: str = ",",
    single_file: bool = False,
    mode: str = "errorifexists",
    compression: str = "none",
) -> DataFrame:
    """Export a Parquet layer to a folder of CSV parts; return the exported frame.

    Every field is quoted and inner quotes are doubled. ``single_file`` writes
    one part through one task, for consumers that need a single file; the
    default writes in parallel. ``compression`` is a codec such as ``gzip``; readers
    know it by the file names. NULL and empty text both read back as NULL.
    """
    df = read_layer(spark, parquet_path)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .options(**EXPORT_OPTIONS)
        .option("header", str(header).lower())
        .option("sep", delimiter)
        .option("compression", compression)
        .csv(csv_path)
    )
    return df


def read_csv_export(spark: SparkSession, csv_path: str, header: bool = True, delimiter: str = ",") -> DataFrame:
    """Read an export back with the same dialect, every column as text."""
    return (
        spark.read.options(**EXPORT_OPTIONS)
        .option("header", str(header).lower())
        .option("sep", delimiter)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(csv_path)
    )
