"""Reading a single delivered file takes no joins, and no CSV parsing where it has no lines."""

from __future__ import annotations

import tempfile

import tiny
from strata.sources import records as rec
from strata.sources.store_csv import read_store_files
from strata.sources.tables import Deliveries


def test_one_file_is_read_by_a_filter(spark):
    tables = Deliveries.load(spark, tiny.write(tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    one = tables.only_file(2)
    same = tables.only(tables.deliveries.where("delivery_id = 2"))
    for name in ("deliveries", "order_lines", "feed_lines"):
        got, want = getattr(one, name), getattr(same, name)
        assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    key = lambda r: str(r)
    assert sorted(rec.raw_records(one).collect(), key=key) == sorted(rec.raw_records(same).collect(), key=key)


def test_no_lines_need_no_parsing(spark):
    none = read_store_files(spark.createDataFrame([], "delivery_id long, line_no int, line string"))
    assert "Window" not in none._jdf.queryExecution().optimizedPlan().toString()
    assert none.count() == 0 and "row_id" in none.columns
