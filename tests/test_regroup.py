"""Rows dealt to tasks by table partition are the same rows, and large partitions don't go to one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import sinks
from strata.operators.regroup import deal, partition_sizes, regroup


def _rows(spark):
    day = F.when(F.col("id") % 3 > 0, F.col("id") % 7).cast("int")  # a third of the days are null
    t = F.when(F.col("id") % 5 > 0, F.concat(F.lit("é,\n"), F.col("id") % 11))
    moment = F.timestamp_micros(F.col("id") * 1_000_003 - 10**15)
    return spark.range(0, 3000, 1, 4).select("id", day.alias("day"), t.alias("t"), moment.alias("moment"), F.array("t", F.lit("")).alias("list"))


def test_partitions_share_tasks_or_are_dealt_to_several():
    places, tasks = deal({(1,): 4, (2,): 5, (3,): 2, (None,): 25, (4,): 10}, 10)
    assert places == [(1, 0, 1), (2, 0, 1), (3, 1, 1), (4, 2, 1), (None, 3, 3)]
    assert tasks >= 6


def test_regrouped_rows_are_the_same(spark):
    df = _rows(spark)
    got = regroup(df, ["day"], partition_sizes(df, ["day"]), 300)
    assert got.schema == df.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    tasks = got.select("day", F.spark_partition_id().alias("task")).distinct().groupBy("day").count().collect()
    assert {d: n for d, n in tasks} == {None: 4, **dict.fromkeys(range(7), 1)}


def test_a_large_table_is_stored_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "LARGE_ROWS", 1000)
    df = _rows(spark)
    sinks.write_partitioned(df, str(tmp_path / "t"), ["day"], sizes=partition_sizes(df, ["day"]))
    back = spark.read.parquet(str(tmp_path / "t")).select(*df.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
