"""Ranking only rows whose key repeats gives the rows of ranking all, and shuffles no others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.repeats import latest_of_stored, mark_repeated

ROWS = [(1, 5, "a"), (2, 1, "b"), (2, 3, "c"), (2, 3, None), (None, 1, "d"), (None, 2, "e"), (-7, None, "f"), (9, 1, "g"), (9, 1, "g")]


@pytest.mark.parametrize("hash_bits", [1, 20, 27])
def test_latest_rows_equal_those_of_ranking_all(spark, hash_bits):
    df = spark.createDataFrame(ROWS + [(k, 0, "x") for k in range(100, 400)], "k long, v int, t string")
    version = [F.col("v").desc_nulls_last()]
    found = latest_of_stored(spark, df, "k", version, hash_bits)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(found.collect(), key=key) == sorted(latest_per_key(df, "k", version).collect(), key=key)


def test_only_repeated_keys_are_marked(spark):
    df = spark.createDataFrame(ROWS, "k long, v int, t string")
    marked = {(r.k, r.repeated) for r in mark_repeated(df, "k", "repeated").collect()}
    assert marked == {(1, False), (2, True), (None, True), (-7, False), (9, True)}
