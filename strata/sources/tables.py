"""Loading the delivered input tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file list, with ``delivered_at`` as a session-time-zone timestamp."""
    df = load_table(spark, data_dir, "deliveries")
    return df.withColumn("delivered_at", F.col("delivered_at").cast("timestamp"))


@dataclass(frozen=True)
class Deliveries:
    """The three delivery tables: the file list, webshop rows and store CSV lines.

    ``all_files`` is the whole file list where the tables are restricted to some of it.
    """

    deliveries: DataFrame
    order_lines: DataFrame
    feed_lines: DataFrame
    all_files: DataFrame | None = None

    @property
    def known_files(self) -> DataFrame:
        """Every delivered file, also those outside of this selection."""
        return self.deliveries if self.all_files is None else self.all_files

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        return cls(
            deliveries=load_deliveries(spark, data_dir),
            order_lines=load_table(spark, data_dir, "order_lines"),
            feed_lines=load_table(spark, data_dir, "feed_lines"),
        )

    def only_file(self, delivery_id: int) -> "Deliveries":
        """Restrict all three tables to one file."""
        return self.only_files([delivery_id])

    def only_files(self, delivery_ids: Sequence[int]) -> "Deliveries":
        """Restrict all three tables to a list of files. The readers filter by their ids, so nothing is joined."""
        mine = F.col("delivery_id").isin(list(delivery_ids))
        return Deliveries(self.deliveries.where(mine), self.order_lines.where(mine), self.feed_lines.where(mine), self.known_files)

    def only(self, files: DataFrame) -> "Deliveries":
        """Restrict all three tables to the files listed in ``files`` (a frame with ``delivery_id``).

        The file list is a semi-join key set; Catalyst broadcasts it when its
        statistics show it is small and shuffles otherwise.
        """
        ids = files.select("delivery_id").distinct()
        return Deliveries(
            deliveries=self.deliveries.join(ids, "delivery_id", "left_semi"),
            order_lines=self.order_lines.join(ids, "delivery_id", "left_semi"),
            feed_lines=self.feed_lines.join(ids, "delivery_id", "left_semi"),
            all_files=self.known_files,
        )
