"""Merges that empty the NULL-date partition, tie on delivery time, or stop half-way; customer groups with odd segments."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import tiny
from strata.operators.sinks import read_layer
from strata.plans import bronze, gold
from strata.sources.tables import Deliveries

TIME = dt.datetime(2018, 1, 5, 10)


@pytest.fixture()
def tied(spark, workdir):
    """Three files delivered at one time, made up for the test: the second moves row 1 out of the NULL date."""
    tiny.write(workdir)
    rows = [(1, tiny.web_row(1, "O-1", "30/02/2018")), (2, tiny.web_row(1, "O-1", "02/01/2018")), (3, tiny.web_row(1, "O-1", "02/01/2018", sales="3")), (1, tiny.web_row(2, "O-2", "02/01/2018"))]
    files = {"delivery_id": pa.array([1, 2, 3], pa.int64()), "file_name": ["a.csv", "b.csv", "c.csv"], "channel": ["webshop"] * 3, "delivered_at": pa.array([TIME] * 3, pa.timestamp("us"))}
    lines = {c: [r[c] for _, r in rows] for c in tiny.COLS}
    lines |= {"row_id": pa.array(lines["row_id"], pa.int64()), "delivery_id": pa.array([d for d, _ in rows], pa.int64())}
    pq.write_table(pa.table(files), f"{workdir}/deliveries.parquet")
    pq.write_table(pa.table(lines), f"{workdir}/order_lines.parquet")
    tables = Deliveries.load(spark, workdir)
    return Deliveries(tables.deliveries, tables.order_lines, tables.feed_lines.limit(0))


def stored(spark, path):
    return sorted((r.row_id, r.file_path, r.order_day) for r in read_layer(spark, path).collect())


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_files_in_any_order_give_the_one_batch_table(spark, tied, workdir, order):
    for k in order:
        bronze.ingest(spark, tied.only(tied.deliveries.where(F.col("delivery_id") == k)), f"{workdir}/bronze")
    assert stored(spark, f"{workdir}/bronze") == [(1, "c.csv", 2), (2, "a.csv", 2)]


def test_customers_tell_an_empty_segment_from_none(spark, workdir):
    rows = spark.createDataFrame([("a", "", 1), ("a", None, 2), ("b", "Consumer", 3)], "customer_id string, segment string, orders int")
    found = gold.store_customers(spark, rows, f"{workdir}/customers")
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.collect()))
