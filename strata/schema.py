"""Column names and table layouts of the sales layers.

Operators take keys and columns as arguments; the sales-specific names live
here so that the layer jobs compose them in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of an order line, in table order, after header normalization.
DATA_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "channel",
]

LINEAGE_COLUMNS = ["file_path", "execution_datetime"]
DATE_PARTITIONS = ["order_year", "order_month", "order_day"]

# Bronze and silver share this layout (25 columns).
LAYER_COLUMNS = DATA_COLUMNS + LINEAGE_COLUMNS + DATE_PARTITIONS

# Columns that silver trims of edge spaces (country is trimmed and upper-cased).
TRIMMED_COLUMNS = ["state", "city", "segment", "category", "sub_category", "product_name"]

# Fields whose absence makes a raw line unusable.
CRITICAL_COLUMNS = ["order_id", "customer_id", "product_id", "sales"]

# Keys that must never be NULL in silver.
KEY_COLUMNS = ["order_id", "customer_id", "product_id"]

# Order-level columns of the gold orders table.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "order_year",
    "order_month",
    "order_day",
    "ship_date",
    "ship_mode",
    "city",
    "file_path",
    "execution_datetime",
]

CUSTOMER_GROUP = ["customer_id", "customer_first_name", "customer_last_name", "segment", "country"]

CUSTOMER_COUNTS = [
    "orders_last_month",
    "orders_last_6_months",
    "orders_last_12_months",
    "orders_all_time",
]

# Trailing windows of the customer table, in days, and the default as-of date.
DEFAULT_WINDOWS = (30, 180, 365)
DEFAULT_AS_OF = "2018-12-30"

# The raw webshop schema: ids are bigint, everything else is text as in the CSV.
WEBSHOP_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in DATA_COLUMNS[1:]]
    + [T.StructField("delivery_id", T.LongType())]
)

# Bronze types: dates parsed, the rest kept as delivered text.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
    ]
    + [T.StructField(c, T.StringType()) for c in DATA_COLUMNS[4:]]
    + [
        T.StructField("file_path", T.StringType()),
        T.StructField("execution_datetime", T.TimestampType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_day", T.IntegerType()),
    ]
)

LAYERS = ("bronze", "silver", "gold_sales", "gold_customers")
