"""De-duplication by ranking: one survivor per key under a total order.

Every operator here is ``row_number() = 1`` over a window partitioned by the
key. Catalyst plans it with a partial ``WindowGroupLimit`` before the shuffle,
so each map task sends at most one row per key: a key that holds a third of
all rows costs no more shuffle than any other. NULL keys form one group.

The order is total (version, then every other column ascending with NULLs
last), so the survivor does not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANK = "__rank"


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def column_order(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Every orderable column in table order, ascending, NULLs last."""
    skip = set(exclude)
    return [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in skip and _orderable(f.dataType)
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    version: Sequence[Column],
    tie_columns_exclude: Sequence[str] = (),
) -> DataFrame:
    """Newest row per key: ``version`` (descending expressions) first, then the other columns.

    The whole row wins, NULLs included.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(version) + column_order(df, exclude=list(keys) + list(tie_columns_exclude))
    return keep_first(df, keys, order)


def dedup_composite(df: DataFrame, keys: Sequence[str] = ("row_id", "order_id")) -> DataFrame:
    """One row per key pair: the least row when all columns are compared in table order."""
    return keep_first(df, list(keys), column_order(df, exclude=keys))


def dedup_orders(df: DataFrame, key: str = "order_id", by: str = "row_id") -> DataFrame:
    """One line per ``key``: lowest ``by`` (NULL last), then the least row in table order."""
    order = [F.col(by).asc_nulls_last()] + column_order(df, exclude=[key, by])
    return keep_first(df, [key], order)
