"""Stacking tables whose column sets differ."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_evolving(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name; a column one side lacks is NULL there.

    Columns come in the left's order, then the right-only ones. Repeats stay.
    """
    return left.unionByName(right, allowMissingColumns=True)
