"""The user behavior metric: golden rows, options, and agreement with DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from patronage.operators.reviews import classify_reviews

AS_OF = dt.datetime(2024, 1, 1)


def _golden(spark):
    purchases = spark.createDataFrame(
        [(1, 6, "2.55"), (1, -2, "1.25"), (2, 4, "0.50"), (4, None, "3.00"), (None, 1, "10.00"), (None, 2, "10.00")],
        "customer_id int, quantity int, price string",
    ).select("customer_id", "quantity", F.col("price").cast("decimal(8,3)").alias("unit_price"))
    reviews = spark.createDataFrame(
        [("1", "GOOD!"), ("1", "goodness"), ("1", "not good"), ("01", "feel-good"), ("3", "good good"),
         ("4", "good_movie"), ("4", None), ("abc", "bad"), (None, "good")],
        "cid string, review_str string",
    )
    return purchases, classify_reviews(reviews)


def _rows(df):
    return sorted(
        (tuple(r[c] for c in ("customer_id", "amount_spent", "review_count", "review_score")) for r in df.collect()),
        key=repr,
    )


def test_classification_preserves_row_count(spark, odd):
    from patronage.sources.tables import read_table

    feed = read_table(spark, odd, "review_feed")
    assert classify_reviews(feed).count() == feed.count()
