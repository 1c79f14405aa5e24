"""Column expressions on hand-written edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    first_name,
    is_missing_text,
    last_name,
    parse_day_first,
    parse_decimal,
    scrub,
    snake_case,
    snake_case_col,
    standardize_country,
    trim_spaces,
    upper_simple,
)
from strata.functions.names import HeaderClashError, normalized_names


def values(spark, items, expr, dtype="string"):
    df = spark.createDataFrame([(x,) for x in items], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("Row ID", "row_id"),
        ("Sub-Category", "sub_category"),
        ("orderDate", "order_date"),
        ("OrderID", "order_id"),
        ("Q1Sales", "q1_sales"),
        ("HTTPCode", "httpcode"),
        ("Sales ($)", "sales"),
        ("Größe", "gr_e"),
        ("﻿Row ID", "row_id"),
        ("__a__b__", "a_b"),
    ],
)
def test_snake_case(raw, want):
    assert snake_case(raw) == want
    assert snake_case(snake_case(raw)) == want


def test_snake_case_expression_matches_python(spark):
    names = ["Row ID", "Sub-Category", "orderDate", "OrderID", "Q1Sales", "HTTPCode", "Sales ($)", "Größe", "aBcD", "%%"]
    assert values(spark, names, snake_case_col) == [snake_case(n) for n in names]


def test_header_clash_raises():
    with pytest.raises(HeaderClashError):
        normalized_names(["Order ID", "order_id"])
    with pytest.raises(HeaderClashError):
        normalized_names(["%%", "a"])


def test_parse_day_first(spark):
    got = values(spark, ["08/01/2020", "8/1/2020", "31/02/2020", "2020-01-08", " 8/1/2020", "", None, "1/13/2020", "8/1/20201"], parse_day_first)
    d = dt.date(2020, 1, 8)
    assert got == [d, d, None, None, None, None, None, None, None]


def test_parse_decimal(spark):
    got = values(spark, [" 1.5 ", "abc", "1,200.5", "-12.40", "NaN", "1e3", "1.5d", "Infinity", "", None, "+5", ".5"], parse_decimal)
    assert got[:4] == [1.5, None, None, -12.4]
    assert math.isnan(got[4])
    assert got[5:] == [1000.0, None, None, None, None, 5.0, 0.5]


def test_missing_text(spark):
    got = values(spark, [None, "", "NaN", " ", "n/a", "0"], is_missing_text)
    assert got == [True, True, True, False, False, False]


def test_country(spark):
    got = values(spark, [" united states ", "ESPAÑA", " türkiye", "straße", "\tcanada"], standardize_country)
    assert got == ["UNITED STATES", "ESPAÑA", "TÜRKIYE", "STRAßE", "\tCANADA"]
    assert values(spark, ["ǆ", "ﬀ", "ᾳß", "\ue000ß", None], upper_simple) == ["Ǆ", "ﬀ", "ᾼß", "\ue000ß", None]


def test_trim_then_scrub(spark):
    trimmed = values(spark, [" a,b\t", "a, b", "\ta "], lambda c: scrub(trim_spaces(c)))
    assert trimmed == ["a b ", "a  b", " a"]


def test_split_name(spark):
    names = ["Ada Stone", "Ada van Stone", "Ada", " Ada Stone", None, "Stone  Ada", "Stone, Ada", ""]
    firsts = values(spark, names, first_name)
    lasts = values(spark, names, last_name)
    assert list(zip(firsts, lasts)) == [
        ("Ada", "Stone"),
        ("Ada", "van"),
        ("Ada", None),
        ("", "Ada"),
        (None, None),
        ("Stone", ""),
        ("Stone,", "Ada"),
        ("", None),
    ]
    scrubbed = values(spark, ["Stone, Ada"], lambda c: last_name(scrub(c)))
    assert scrubbed == [""]
