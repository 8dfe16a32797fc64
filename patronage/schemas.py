"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the operational purchase table and of the purchase CSV files.
PURCHASE_COLUMNS = (
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Character limits of the text columns of the purchase table.
TEXT_LIMITS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}

# The operational purchase table as held by the shop's database.
PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(8, 3)),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

# The purchase table as staged to CSV and read back by the metric job:
# the price becomes a 32-bit float, which is what the metric multiplies.
STAGED_PURCHASE = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.FloatType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

# Column definitions of the typed purchase table, with the text limits.
PURCHASE_DDL_COLUMNS = (
    "invoice_number VARCHAR(10), stock_code VARCHAR(20), detail VARCHAR(1000), "
    "quantity INT, invoice_date TIMESTAMP_NTZ, unit_price DECIMAL(8,3), "
    "customer_id INT, country VARCHAR(20)"
)

CLASSIFIED_REVIEW = T.StructType(
    [T.StructField("cid", T.StringType()), T.StructField("positive_review", T.IntegerType(), False)]
)

USER_BEHAVIOR_METRIC = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("amount_spent", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("insert_date", T.TimestampType()),
    ]
)

METRIC_COLUMNS = ("customer_id", "amount_spent", "review_count", "review_score", "insert_date")
