"""What each delivered file does to bronze, derived without replaying the files one by one.

Every file's records are first reduced to one row per ``row_id`` (as bronze
chooses within a file). Ordering those versions per ``row_id`` by delivery
(time, then id) gives each version its predecessor and successor with
``lag`` / ``lead``; a window per ``row_id`` holds at most one row per file.
From that chain:

* the bronze table before file k holds a key's predecessor version, so the
  partitions a merge of k touches are those of its rows and their predecessors;
* the live row count of a partition after file k is a running sum of +1 for
  each version arriving there and -1 for each predecessor leaving it, so the
  partitions a file empties are found with one window per partition over files;
* a version is live at time T when it was delivered before T and its
  successor was not, so snapshots at several times need no rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import column_order, keep_first
from strata.operators.repeats import mark_repeated
from strata.schema import DATA_COLUMNS, DATE_PARTITIONS

_ORDER = ["execution_datetime", "delivery_id"]


def file_versions(records: DataFrame) -> DataFrame:
    """One row per (row_id, file), chained to the previous and next version of the row_id.

    Adds ``prev`` (struct of the previous version's data and partition
    columns, NULL for the first), ``next_at`` (delivery time of the next
    version) and ``prev_file`` / ``next_file``.
    """
    keys = ["row_id", "delivery_id"]
    # Few rows repeat within their file: only those are ranked, which shuffles all their columns.
    marked = mark_repeated(records, keys, "__repeated")
    first = keep_first(marked.where("__repeated").drop("__repeated"), keys, column_order(records, exclude=keys))
    per_file = marked.where("NOT __repeated").drop("__repeated").unionByName(first)
    w = Window.partitionBy("row_id").orderBy(*_ORDER)
    state = F.struct(*[F.col(c) for c in DATA_COLUMNS + DATE_PARTITIONS])
    return per_file.withColumns(
        {
            "prev": F.lag(state, 1).over(w),
            "next_at": F.lead("execution_datetime", 1).over(w),
        }
    )


def touched_partitions(versions: DataFrame) -> DataFrame:
    """Per file, the date partitions its merge must rewrite: its rows' and their predecessors'."""
    own = versions.select("delivery_id", *DATE_PARTITIONS)
    old = versions.where(F.col("prev").isNotNull()).select(
        "delivery_id", *[F.col("prev").getField(c).alias(c) for c in DATE_PARTITIONS]
    )
    return own.unionByName(old).distinct()


def emptied_partitions(versions: DataFrame) -> DataFrame:
    """Per file, the date partitions that held rows before it and none after it."""
    arrive = versions.select(*_ORDER, *DATE_PARTITIONS, F.lit(1).alias("delta"))
    leave = versions.where(F.col("prev").isNotNull()).select(
        *_ORDER, *[F.col("prev").getField(c).alias(c) for c in DATE_PARTITIONS], F.lit(-1).alias("delta")
    )
    per_file = arrive.unionByName(leave).groupBy(*DATE_PARTITIONS, *_ORDER).agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*DATE_PARTITIONS).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = per_file.withColumn("after", F.sum("delta").over(w))
    live = live.withColumn("before", F.col("after") - F.col("delta"))
    return live.where((F.col("before") > 0) & (F.col("after") == 0)).select("delivery_id", *DATE_PARTITIONS)


def change_counts(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per file: row ids it inserts, updates (any of the data columns differs, NULL equal to NULL) or leaves unchanged."""
    now = F.struct(*[F.col(c) for c in DATA_COLUMNS])
    was = F.struct(*[F.col("prev").getField(c).alias(c) for c in DATA_COLUMNS])
    kind = (
        F.when(F.col("prev").isNull(), F.lit("inserted"))
        .when(now.eqNullSafe(was), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    counts = versions.select("delivery_id", kind.alias("kind")).groupBy("delivery_id").agg(
        F.count_if(F.col("kind") == "inserted").alias("inserted"),
        F.count_if(F.col("kind") == "updated").alias("updated"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"),
    )
    files = deliveries.select("delivery_id")
    out = files.join(counts, "delivery_id", "left")
    return out.select("delivery_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")])


def live_at(versions: DataFrame, cutoffs: Sequence, label: str = "cutoff", repeat: bool = True) -> DataFrame:
    """The versions live at each cut-off time: delivered before it, successor not.

    ``cutoffs`` is a short list of timestamps (a parameter, not data). Each
    version row is repeated once per cut-off at which it is live, inside one
    projection (no join). Without ``repeat`` it stays one row, and ``label`` is the array of those times.
    """
    times = F.array(*[F.lit(t).cast("timestamp") for t in cutoffs])
    live = F.filter(
        times,
        lambda t: (F.col("execution_datetime") < t) & (F.col("next_at").isNull() | (F.col("next_at") >= t)),
    )
    if repeat:
        return versions.withColumn(label, F.explode(live))
    return versions.withColumn(label, live).where(F.size(label) > 0)
