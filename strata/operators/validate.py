"""Checking a table's schema against a declared one."""

from __future__ import annotations

from pyspark.sql import types as T


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that are missing or carry another type; extra columns are allowed."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems
