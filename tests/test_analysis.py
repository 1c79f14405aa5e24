"""Analyses on a few rows made up for the tests."""

import datetime as dt
import math

import pytest

from strata.functions.names import HeaderClashError
from strata.queries import analysis
from strata.sources import store_csv
from strata.sources.tables import Deliveries
from tiny import write

DAY = dt.date(2018, 1, 1)


def test_monthly_sales_tells_null_values_from_totals(spark):
    rows = [
        (2018, 1, "Toys", "Cars", "O-1", 5.0), (2018, 1, "Toys", "Cars", "O-1", -2.0), (2018, 1, "Toys", None, "O-1", math.nan),
        (2018, 1, None, None, "O-2", None), (None, None, "Toys", "Cars", None, 1.0),
    ]
    silver = spark.createDataFrame(rows, "order_year int, order_month int, category string, sub_category string, order_id string, sales double")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in analysis.monthly_sales(silver).collect()}
    assert len(got) == 4 + 3 + 2 + 1
    assert got["sub_category", 2018, 1, "Toys", "Cars"] == (2, 1, 3.0, 0)
    assert got["sub_category", 2018, 1, "Toys", None] == (1, 1, None, 1)
    assert got["category", 2018, 1, "Toys", None] == (3, 1, 3.0, 1)
    assert got["month", 2018, 1, None, None] == (4, 2, 3.0, 2)
    assert got["month", None, None, None, None] == (1, 0, 1.0, 0)
    assert got["all", None, None, None, None] == (5, 2, 4.0, 2)


def test_customer_periods(spark):
    def day(n):
        return DAY + dt.timedelta(n)

    rows = [
        (None, "C", day(0), "Other", "A", "X"), (7, "C", day(0), "Ada", None, "X"), (8, "C", day(2), "Ada", None, "X"),
        (9, "C", day(5), "ADA", None, "X"), (1, "C", day(9), "Ada", None, "X"), (2, None, day(1), "N", "S", "X"), (3, "D", None, "N", "S", "X"),
    ]
    silver = spark.createDataFrame(rows, "row_id bigint, customer_id string, order_date date, customer_name string, segment string, country string")
    got = [tuple(r) for r in analysis.customer_periods(silver).orderBy("valid_from").collect()]
    assert got == [("C", day(0), day(4), "Ada", None, "X"), ("C", day(5), day(8), "ADA", None, "X"), ("C", day(9), None, "Ada", None, "X")]


def test_quality_by_day_and_reconciliation(spark, workdir):
    tables = Deliveries.load(spark, write(workdir))
    trend = {(r.delivery_date.day, r.check_name, r.column_name): r for r in analysis.quality_by_day(tables).collect()}
    assert len(trend) == 4 * 5
    first, second = trend[5, "surplus_row_id", "row_id"], trend[7, "surplus_row_id", "row_id"]
    assert (first.records, first.violations, first.rate, first.rate_before) == (5, 2, 0.4, None)
    assert (second.records, second.violations, second.rate_before) == (3, 1, 0.4)
    sent = dt.datetime(2018, 1, 5)
    notices = spark.createDataFrame([(1, 1, 9, sent), (2, 1, 4, sent), (3, 2, 4, sent), (4, 99, 1, sent)], "notice_id long, delivery_id long, lines_sent long, sent_at timestamp")
    got = sorted(tuple(r) for r in analysis.received_and_announced(tables, notices).collect())
    assert got == [(1, True, 4, 4, 0), (2, True, 4, 3, -1), (3, True, None, 3, None), (4, True, None, 2, None), (99, False, 1, 0, -1)]


def test_faulty_store_files_are_named(spark):
    def feed(*lines):
        return spark.createDataFrame([(7, i + 1, x) for i, x in enumerate(lines)], "delivery_id long, line_no int, line string")

    with pytest.raises(HeaderClashError, match="delivery 7.*Order ID.*order_id"):
        store_csv.read_store_files(feed("Order ID,order_id", "1,2"))
    with pytest.raises(Exception, match="never closed in delivery 7"):
        store_csv.read_store_files(feed("A,B", '1,"2', "3,4"), chunk_lines=2).collect()
