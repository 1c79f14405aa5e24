"""Intermediate tables of the text operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work nor depend on its executors."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def numbered(df: DataFrame, label: str, name: str) -> DataFrame:
    """Stage ``df`` with a unique number per row, so that even identical rows can be told apart."""
    return staged(df.withColumn(name, F.monotonically_increasing_id()), label)


def drop_rows(df: DataFrame, label: str, decide: Callable[[DataFrame, str], DataFrame], dropped: Column) -> DataFrame:
    """Rows of ``df`` without those for which ``decide(rows, number column)`` says ``dropped``."""
    row = free_name(df, "row_number")
    rows = numbered(df, label, row)
    gone = decide(rows, row).where(dropped).select(row)
    return rows.join(gone, row, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])
