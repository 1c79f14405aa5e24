"""Inferred column types against a plain reading of the same store files."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import brute
import tiny
from compare import bag
from strata.functions.names import snake_case
from strata.queries.store import csv_scan_inferred
from strata.sources.inference import fitting_types, type_name, typed


def fits(text, kind):
    whole = re.fullmatch(r"[+-]?[0-9]+", text)
    if kind in ("int", "bigint"):
        return bool(whole) and -(1 << (31 if kind == "int" else 63)) <= int(text) < 1 << (31 if kind == "int" else 63)
    if kind == "double":
        return text.strip(" ") == "NaN" or bool(re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *", text))
    if kind == "boolean":
        return text.lower() in ("true", "false")
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + ("([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?" if kind == "timestamp" else "")
    try:
        return bool(re.fullmatch(shape, text)) and bool(dt.datetime.fromisoformat(text))
    except ValueError:
        return False


def plain_type(values):
    kinds = ("int", "bigint", "double", "date", "timestamp", "boolean")
    return next((k for k in kinds if values and all(fits(v, k) for v in values)), "string")


# Made-up columns: each fits its type but for one that comes near.
CASES = [
    ["1", "-007", "+2147483647"], ["1", "2147483648"], ["9223372036854775808", "1"], ["1", "1.5e3", " 2 ", "NaN"], ["1", "1,5"], ["1\n"],
    ["2020-02-29", "1999-12-31"], ["2021-02-29"], ["2020-02-29", "2020-02-29 23:59:59", "2020-02-29T00:00:00"], ["2020-02-29 24:00:00"],
    ["true", "FALSE"], ["true", "1"], ["", None], [".5", "5."], ["1", "2020-01-01"], ["--1"], ["Infinity"], ["1.5d"],
]


@pytest.mark.parametrize("values", CASES)
def test_types_of_values(spark, values):
    df = spark.createDataFrame([(v, 1) for v in [*values, "", None]], "c string, k int").repartition(3)
    found = fitting_types(df, ["c"], ["k"]).withColumn("type", type_name(F.col("types"))).first()
    filled = [v for v in values if v]
    assert (found.type, found.non_empty) == (plain_type(filled), len(filled))
    assert typed(df, {"c": found.type}).where("c is not null and cast(c as string) != ''").count() == len(filled)


def plain_report(folder):
    headers = {k: [snake_case(h) for h in text.split("\n")[0].split(",")] for k, text in brute.store_files(folder).items()}
    records = brute.store_records(folder)
    rows, over_all = [], {}
    for k, names in headers.items():
        for name in names:
            values = [r[name] for r in records if r["delivery_id"] == k and r[name]]
            over_all.setdefault(name, []).extend(values)
            rows.append((k, name, plain_type(values), len(values)))
    return rows + [(None, name, plain_type(values), len(values)) for name, values in over_all.items()]


@pytest.mark.parametrize("where", ["odd", "tiny"])
def test_store_files(spark, odd, workdir, where):
    folder = odd if where == "odd" else tiny.write(workdir)
    assert bag(csv_scan_inferred(spark, folder).collect()) == bag(plain_report(folder))
