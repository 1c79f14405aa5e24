"""The store CSV reader on hand-written files (made up for the test)."""

from strata.sources import store_csv


def feed(spark, files):
    rows = [(k, i + 1, line) for k, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery_id bigint, line_no int, line string")


FILE = [
    "Row ID,Name,Note\r",
    '1,"Pad 5"" x 8"", Blue",plain\r',
    '2,"",\r',
    '3,"multi\r',
    "line\r",
    'text, too",end\r',
    "4,short\r",
    "5, spaced ,x,extra\r",
    "",
]


def test_records_and_fields(spark):
    for chunk in (2, 3, 1 << 16):
        got = {r["row_id"]: r for r in store_csv.read_store_files(feed(spark, {7: FILE}), chunk_lines=chunk).collect()}
        assert sorted(got) == ["1", "2", "3", "4", "5"]
        assert got["1"]["name"] == 'Pad 5" x 8", Blue' and got["1"]["note"] == "plain"
        assert got["2"]["name"] == "" and got["2"]["note"] is None
        assert got["3"]["name"] == "multi\nline\ntext, too" and got["3"]["note"] == "end"
        assert got["3"]["line_no"] == 4
        assert got["4"]["name"] == "short" and got["4"]["note"] is None
        assert got["5"]["name"] == " spaced " and got["5"]["note"] == "x"


def test_short_and_long_records(spark):
    got = sorted(tuple(r) for r in store_csv.short_records(feed(spark, {7: FILE})).collect())
    assert got == [(7, 7, 2, 3), (7, 8, 4, 3)]


def test_header_fields_and_clashes(spark):
    files = {1: ["﻿Row ID,Sub-Category,Sales ($)"], 2: ["Order ID,order_id,%%"]}
    names = [(r["delivery_id"], r["position"], r["column_name"]) for r in store_csv.header_fields(feed(spark, files)).orderBy("delivery_id", "position").collect()]
    assert names == [(1, 1, "row_id"), (1, 2, "sub_category"), (1, 3, "sales"), (2, 1, "order_id"), (2, 2, "order_id"), (2, 3, "")]
    clashes = {(r["delivery_id"], r["column_name"]): r["raw_names"] for r in store_csv.header_clashes(feed(spark, files)).collect()}
    assert clashes == {(2, "order_id"): ["Order ID", "order_id"], (2, ""): ["%%"]}


def test_layouts_combined_by_name(spark):
    files = {1: ["A,B", "1,2"], 2: ["B,A,C", "3,4,5"]}
    got = store_csv.read_store_files(feed(spark, files)).orderBy("delivery_id").select("a", "b", "c").collect()
    assert [tuple(r) for r in got] == [("1", "2", None), ("4", "3", "5")]
