"""Jobs that show what each cleaning expression does to the delivered text.

Each job takes the distinct values of a raw column first and applies the
expression once per distinct value; the distinct is a shuffle with partial
aggregation, so repeated values cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import date_parts as date_part_cols
from strata.functions.dates import parse_day_first
from strata.functions.numbers import parse_decimal
from strata.functions.text import first_name, last_name, scrub, trim_spaces
from strata.functions.text import standardize_country as country_standard
from strata.operators.quality import missing_values as missing_report
from strata.schema import CRITICAL_COLUMNS, TRIMMED_COLUMNS
from strata.sources.tables import load_table


def _order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_lines")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and trimmed text of each descriptive column silver trims (spaces only)."""
    ol = _order_lines(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in TRIMMED_COLUMNS])
    values = ol.select(F.explode(entries).alias("e")).select("e.*").where(F.col("raw").isNotNull()).distinct()
    return values.withColumn("trimmed", trim_spaces("raw"))


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct country spelling and its standard form."""
    raw = _order_lines(spark, data_dir).select(F.col("country").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("country", country_standard("raw"))


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct product name and its scrubbed form (no line breaks, tabs or commas)."""
    raw = _order_lines(spark, data_dir).select(F.col("product_name").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("scrubbed", scrub("raw"))


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer name (NULL included) with its first and last name."""
    names = _order_lines(spark, data_dir).select("customer_name").distinct()
    return names.select("customer_name", first_name("customer_name").alias("first_name"), last_name("customer_name").alias("last_name"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order or ship date text with its parsed day-first date."""
    ol = _order_lines(spark, data_dir)
    texts = ol.select(F.explode(F.array("order_date", "ship_date")).alias("date_text"))
    texts = texts.where(F.col("date_text").isNotNull()).distinct()
    return texts.withColumn("parsed", parse_day_first("date_text"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each distinct parsed order date."""
    dates = _order_lines(spark, data_dir).select(parse_day_first("order_date").alias("order_date"))
    dates = dates.where(F.col("order_date").isNotNull()).distinct()
    return dates.withColumns(date_part_cols("order_date"))


def sales_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sales text and its value as a double (NULL when unreadable)."""
    texts = _order_lines(spark, data_dir).select(F.col("sales").alias("sales_text")).where(F.col("sales_text").isNotNull()).distinct()
    return texts.withColumn("sales", parse_decimal("sales_text"))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the webshop table missing a critical field, per column and kind of missing."""
    return missing_report(_order_lines(spark, data_dir), CRITICAL_COLUMNS)


# Expected results stated in DuckDB SQL over the same tables (views named as the tables).

TRIMMED_TEXT_SQL = """
WITH v AS (
  SELECT 'state' AS column_name, state AS raw FROM order_lines
  UNION ALL SELECT 'city', city FROM order_lines
  UNION ALL SELECT 'segment', segment FROM order_lines
  UNION ALL SELECT 'category', category FROM order_lines
  UNION ALL SELECT 'sub_category', sub_category FROM order_lines
  UNION ALL SELECT 'product_name', product_name FROM order_lines)
SELECT DISTINCT column_name, raw, trim(raw, ' ') AS trimmed FROM v WHERE raw IS NOT NULL
"""

STANDARD_COUNTRY_SQL = """
SELECT DISTINCT country AS raw, upper(trim(country, ' ')) AS country
FROM order_lines WHERE country IS NOT NULL
"""

SCRUBBED_TEXT_SQL = r"""
SELECT DISTINCT product_name AS raw, regexp_replace(product_name, '[\n\r\t,]', ' ', 'g') AS scrubbed
FROM order_lines WHERE product_name IS NOT NULL
"""

SPLIT_NAME_SQL = """
SELECT DISTINCT customer_name,
  trim(string_split(customer_name, ' ')[1], ' ') AS first_name,
  trim(string_split(customer_name, ' ')[2], ' ') AS last_name
FROM order_lines
"""

PARSED_DATES_SQL = """
WITH t AS (SELECT order_date AS date_text FROM order_lines UNION SELECT ship_date FROM order_lines)
SELECT date_text,
  CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS parsed
FROM t WHERE date_text IS NOT NULL
"""

DATE_PARTS_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS d
  FROM order_lines)
SELECT DISTINCT d AS order_date, CAST(year(d) AS INTEGER) AS order_year,
  CAST(month(d) AS INTEGER) AS order_month, CAST(day(d) AS INTEGER) AS order_day
FROM p WHERE d IS NOT NULL
"""

SALES_CAST_SQL = r"""
WITH t AS (SELECT DISTINCT sales AS sales_text FROM order_lines WHERE sales IS NOT NULL),
u AS (SELECT sales_text, regexp_replace(sales_text, '^\s+|\s+$', '', 'g') AS s FROM t)
SELECT sales_text,
  CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE)
       WHEN s = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS sales
FROM u
"""

MISSING_VALUES_SQL = """
WITH v AS (
  SELECT 'order_id' AS column_name, order_id AS x FROM order_lines
  UNION ALL SELECT 'customer_id', customer_id FROM order_lines
  UNION ALL SELECT 'product_id', product_id FROM order_lines
  UNION ALL SELECT 'sales', sales FROM order_lines),
k AS (
  SELECT column_name,
    CASE WHEN x IS NULL THEN 'null' WHEN x = '' THEN 'empty' WHEN x = 'NaN' THEN 'nan' END AS missing_kind
  FROM v)
SELECT column_name, missing_kind, CAST(count(*) AS BIGINT) AS rows
FROM k WHERE missing_kind IS NOT NULL GROUP BY column_name, missing_kind
"""
