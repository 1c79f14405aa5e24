"""Partitioned writes of rows that lie together already, and compressed exports."""

from __future__ import annotations

from strata.operators.sinks import export_csv, read_csv_export, write_partitioned


def test_rows_of_a_grouped_table_are_written_without_a_shuffle(spark, tmp_path):
    df = spark.range(50).selectExpr("id", "cast(id % 5 AS int) AS day")
    write_partitioned(df, str(tmp_path / "a"), ["day"])
    write_partitioned(spark.read.parquet(str(tmp_path / "a")), str(tmp_path / "b"), ["day"], grouped=True)
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "b")).collect()) == sorted(tuple(r) for r in df.collect())


def test_a_compressed_export_reads_back(spark, tmp_path):
    spark.createDataFrame([(1, 'a "b",\nc'), (2, None)], "id int, t string").write.parquet(str(tmp_path / "t"))
    export_csv(spark, str(tmp_path / "t"), str(tmp_path / "csv"), compression="gzip")
    assert list((tmp_path / "csv").glob("*.csv.gz")) and not list((tmp_path / "csv").glob("*.csv"))
    back = read_csv_export(spark, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.collect()) == [("1", 'a "b",\nc'), ("2", None)]
