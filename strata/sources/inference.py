"""Column types that fit every value of text columns.

Each value is reduced to the set of types that it fits, one bit per type. Sets
are combined by bitwise AND, so partial results merge in any order: over the
tasks that read one file, or over files. NULL and empty text fit every type.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import DECIMAL_SHAPE

#: Types in the order in which they are tried; a column that none of them fits holds strings.
TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = rf"^ *({DECIMAL_SHAPE[1:-1]}|NaN) *\z"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _fits(text: Column) -> list[Column]:
    """For each of ``TYPES`` whether the text is one of its values."""
    real_day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    return [
        text.rlike(_WHOLE) & text.try_cast("int").isNotNull(),
        text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(),
        text.rlike(_DECIMAL),
        text.rlike(rf"^{_DAY}\z") & real_day,
        text.rlike(rf"^{_DAY}([ T]{_TIME})?\z") & real_day,
        F.lower(text).isin("true", "false"),
    ]


def fitting_types(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per value of ``keys`` and column: ``types``, the set that fits all its values (NULL without any), and ``non_empty``, their number."""
    totals, entries = [], []
    for i, c in enumerate(columns):
        text = F.col(c)
        fits = reduce(Column.bitwiseOR, [F.when(x, F.lit(1 << b)).otherwise(0) for b, x in enumerate(_fits(text))])
        totals += [F.bit_and(F.when(text != "", fits)).alias(f"types_{i}"), F.count_if(text != "").alias(f"filled_{i}")]
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"types_{i}").alias("types"), F.col(f"filled_{i}").alias("non_empty")))
    found = df.groupBy(*keys).agg(*totals)
    return found.select(*keys, F.explode(F.array(*entries)).alias("column")).select(*keys, "column.*")


def combined_types(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine results of ``fitting_types`` over all rows with the same ``keys``."""
    return found.groupBy(*keys).agg(F.bit_and("types").alias("types"), F.sum("non_empty").alias("non_empty"))


def type_name(types: Column) -> Column:
    """The first type of a set, or ``string``."""
    chosen = [F.when(types.bitwiseAND(1 << b) != 0, F.lit(t)) for b, t in enumerate(TYPES)]
    return F.coalesce(*chosen, F.lit("string"))


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read text columns as their types; empty text becomes NULL where it is not a string."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if t != "string"})
