"""Data-quality reports as DataFrames.

Each report is one aggregation over its table (not one action per check),
unpivoted into rows of ``(check_name, column_name, violations, passed)``.
Findings never stop a load and never drop rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_missing_text
from strata.schema import CRITICAL_COLUMNS, KEY_COLUMNS


def _report(agg: DataFrame, checks: list[tuple[str, str | None, str]], keep: list[str]) -> DataFrame:
    """Unpivot aggregate columns into one row per check.

    ``checks`` lists ``(check_name, column_name, aggregate column)``.
    """
    entries = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            F.col(src).cast("bigint").alias("violations"),
        )
        for name, column, src in checks
    ]
    out = agg.select(*keep, F.explode(F.array(*entries)).alias("c")).select(*keep, "c.*")
    return out.withColumn("passed", F.col("violations") == 0)


def bronze_file_report(records: DataFrame, file_widths: DataFrame) -> DataFrame:
    """Bronze checks per delivered file, on its prepared rows before de-duplication.

    * ``surplus_row_id`` on ``row_id``: rows minus distinct non-null ids, so each NULL id counts;
    * ``missing`` on each critical column: NULL, exactly empty or exactly ``NaN``;
    * ``columns``: the file's column count after the load adds lineage and partitions
      (from ``file_widths``: ``delivery_id``, ``columns``); always passes.

    Every file of ``file_widths`` is reported; a file without records has no violations.
    """
    present = [c for c in CRITICAL_COLUMNS if c in records.columns]
    agg = records.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("ids"),
        *[F.count_if(is_missing_text(c)).alias(f"m_{c}") for c in present],
    )
    files = file_widths.join(agg, "delivery_id", "left")
    counts = files.select(
        "delivery_id",
        "columns",
        (F.coalesce("rows", F.lit(0)) - F.coalesce("ids", F.lit(0))).alias("surplus"),
        *[F.coalesce(f"m_{c}", F.lit(0)).alias(f"m_{c}") for c in present],
    )
    checks = [("surplus_row_id", "row_id", "surplus")] + [("missing", c, f"m_{c}") for c in present]
    rows = _report(counts, checks, ["delivery_id"])
    widths = counts.select(
        "delivery_id",
        F.lit("columns").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("columns").cast("bigint").alias("violations"),
        F.lit(True).alias("passed"),
    )
    out = rows.unionByName(widths)
    return out.select("delivery_id", F.lit("bronze").alias("layer"), "check_name", "column_name", "violations", "passed")


def silver_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    """Silver rules as ``(check_name, column_name, broken)``; a NULL comparison is not broken."""
    rules = []
    if {"order_date", "ship_date"} <= set(df.columns):
        rules.append(("ship_before_order", "ship_date", F.col("ship_date") < F.col("order_date")))
    if "sales" in df.columns:
        # NaN is greater than every number in Spark, so NaN sales pass.
        rules.append(("non_positive_sales", "sales", F.col("sales") <= 0))
    for c in KEY_COLUMNS:
        rules.append(("null_key", c, F.col(c).isNull()))
    return rules


def _silver_counts(rules: list[tuple[str, str, Column]]) -> list[Column]:
    return [F.count_if(F.coalesce(b, F.lit(False))).alias(f"v{i}") for i, (_, _, b) in enumerate(rules)]


class SilverObservation:
    """The silver report of rows that are being written, without reading them again.

    ``watch`` adds the counts to a write; after it, ``report`` gives them.
    """

    def watch(self, df: DataFrame) -> DataFrame:
        self.rules, self.observation = silver_rules(df), Observation()
        return df.observe(self.observation, *_silver_counts(self.rules))

    def report(self, spark: SparkSession) -> DataFrame:
        counts = self.observation.get
        return _silver_report(spark.createDataFrame([Row(**counts)]), self.rules)


def silver_report(df: DataFrame) -> DataFrame:
    """Silver checks in one aggregation: dates, sales sign, NULL keys."""
    rules = silver_rules(df)
    return _silver_report(df.agg(*_silver_counts(rules)), rules)


def _silver_report(agg: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    checks = [(n, c, f"v{i}") for i, (n, c, _) in enumerate(rules)]
    out = _report(agg, checks, [])
    return out.select(F.lit("silver").alias("layer"), "check_name", "column_name", "violations", "passed")


def rule_violations(df: DataFrame) -> DataFrame:
    """One row per (rule, row_id) for each row that breaks a silver rule."""
    names = {
        ("ship_before_order", "ship_date"): "ship_before_order",
        ("non_positive_sales", "sales"): "non_positive_sales",
    }
    flags = [
        F.when(F.coalesce(b, F.lit(False)), F.lit(names.get((n, c), f"null_{c}")))
        for n, c, b in silver_rules(df)
    ]
    out = df.select("row_id", F.explode(F.array(*flags)).alias("rule")).where(F.col("rule").isNotNull())
    return out.select("rule", "row_id")


def gold_report(df: DataFrame, scope: str) -> DataFrame:
    """Gold checks: order_id values held by more than one row (NULL is a value), NULL keys.

    Both come from one ``groupBy(order_id)`` with partial aggregation and one
    global aggregate over it.
    """
    null_cond = F.col("order_id").isNull()
    if "customer_id" in df.columns:
        null_cond = null_cond | F.col("customer_id").isNull()
    per_key = df.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(null_cond).alias("nulls"))
    counts = per_key.agg(F.count_if(F.col("n") > 1).alias("repeated"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"))
    out = _report(counts, [("repeated_order_id", None, "repeated"), ("null_key", None, "nulls")], [])
    return out.select(
        F.lit(scope).alias("scope"),
        F.lit("gold").alias("layer"),
        "check_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def missing_values(df: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Rows per (column, kind) where a text value is missing: ``null``, ``empty`` or ``nan``."""
    kinds = ["null", "empty", "nan"]

    def kind_cond(c: str, k: str) -> Column:
        col = F.col(c)
        return {"null": col.isNull(), "empty": col == "", "nan": col == "NaN"}[k]

    present = [c for c in columns if c in df.columns]
    agg = df.agg(*[F.count_if(kind_cond(c, k)).alias(f"{c}|{k}") for c in present for k in kinds])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(k).alias("missing_kind"),
            F.col(f"`{c}|{k}`").cast("bigint").alias("rows"),
        )
        for c in present
        for k in kinds
    ]
    out = agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.where(F.col("rows") > 0)
