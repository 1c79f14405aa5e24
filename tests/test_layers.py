"""Layer contents against brute-force versions of the same rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from compare import bag, diff
from strata.queries import layers, store
from strata.schema import CUSTOMER_COUNTS, CUSTOMER_GROUP, DATA_COLUMNS, LAYER_COLUMNS
from strata.sources import store_csv


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_store_records_match_csv_module(spark, folder):
    got = store.store_csv_scan(spark, folder).collect()
    want = brute.store_records(folder)
    cols = DATA_COLUMNS + ["delivery_id"]
    a, b = bag(got, cols), bag(want, cols)
    assert a == b, diff(a, b)


def test_store_records_with_tiny_chunks(spark, small):
    # Chunks of three lines force multi-line records across chunk boundaries.
    feed = spark.read.parquet(f"{small}/feed_lines.parquet")
    got = store_csv.read_store_files(feed, chunk_lines=3).collect()
    want = brute.store_records(small)
    cols = [c for c in DATA_COLUMNS if c != "channel"] + ["delivery_id"]
    a, b = bag(got, cols), bag(want, cols)
    assert a == b, diff(a, b)


def test_bronze_content(spark, folder):
    got = layers.bronze_content(spark, folder).collect()
    want = list(brute.bronze(folder).values())
    a, b = bag(got, LAYER_COLUMNS), bag(want, LAYER_COLUMNS)
    assert a == b, diff(a, b)
    assert len({r["row_id"] for r in got}) == len(got)


def test_silver_content(spark, folder):
    got = layers.silver_content(spark, folder).collect()
    want = brute.silver(folder)
    cols = [c for c in LAYER_COLUMNS if c not in ("execution_datetime",)]
    a, b = bag(got, cols), bag(want, cols)
    assert a == b, diff(a, b)


def test_customer_counts(spark, folder):
    got = layers.gold_customers_counts(spark, folder).collect()
    want = brute.customer_counts(brute.silver(folder), dt.date(2018, 12, 30))
    a = {tuple(r[c] for c in CUSTOMER_GROUP): tuple(r[c] for c in CUSTOMER_COUNTS) for r in got}
    assert a == want
    for counts in a.values():
        assert list(counts) == sorted(counts)


def test_trailing_counts_other_windows(spark, small):
    got = layers.orders_trailing(spark, small, as_of="2017-06-30", windows=(7, 90)).collect()
    want = brute.customer_counts(brute.silver(small), dt.date(2017, 6, 30), windows=(7, 90))
    a = {(tuple(r[c] for c in CUSTOMER_GROUP), r["window_days"]): r["orders"] for r in got}
    b = {(g, w): c[i] for g, c in want.items() for i, w in enumerate((7, 90))}
    assert a == b


def test_approx_counts_within_bounds(spark, small):
    approx = layers.approx_customer_order_counts(spark, small).collect()
    exact = {tuple(r[c] for c in CUSTOMER_GROUP): r for r in layers.gold_customers_counts(spark, small).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[c] for c in CUSTOMER_GROUP)]
        for c in CUSTOMER_COUNTS:
            if e[c] == 0:
                assert r[c] == 0
            elif e[c] < 20:
                assert abs(r[c] - e[c]) <= 1
            else:
                assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_window_boundaries(spark):
    # One customer, the default as-of date 2018-12-30: boundary days on both sides of each cut-off.
    rows = [
        ("a", "2019-03-01"), ("b", "2018-11-30"), ("b", "2018-11-30"), ("c", "2018-11-29"), ("d", "2018-07-03"),
        ("e", "2018-07-02"), ("f", "2017-12-30"), ("g", "2017-12-29"), ("h", None), (None, "2018-12-01"),
    ]
    df = spark.createDataFrame(
        [("C-1", "Ada Stone", "Consumer", "CANADA", o, d) for o, d in rows],
        "customer_id string, customer_name string, segment string, country string, order_id string, order_date string",
    ).withColumn("order_date", F.to_date("order_date"))
    from strata.operators.customers import order_counts

    r = order_counts(df).collect()
    assert [(x["orders_last_month"], x["orders_last_6_months"], x["orders_last_12_months"], x["orders_all_time"]) for x in r] == [(2, 4, 6, 8)]


def test_approx_key_counts_exact_for_small_files(spark, folder):
    from strata.queries import keys

    approx = {r["delivery_id"]: (r["rows"], r["distinct_keys"]) for r in keys.approx_key_counts(spark, folder).collect()}
    recs = brute.records(folder)
    for k, (rows, distinct) in approx.items():
        mine = [r for r in recs if r["delivery_id"] == k]
        exact = len({r["row_id"] for r in mine if r["row_id"] is not None})
        assert rows == len(mine)
        if exact < 1000:
            assert distinct == exact
        else:
            assert abs(distinct - exact) <= 0.05 * exact
