"""What customers are likely to buy next: products new to them, and common orders of purchases."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ranking import rank_desc
from patronage.operators.sequences import purchase_sequences
from patronage.session import stage
from patronage.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2023, 10, 1)

#: Settings of the factor model.
FACTORS = {"rank": 4, "maxIter": 10, "regParam": 0.1, "alpha": 1.0}


def recommend_products(lines: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, k: int = 10) -> DataFrame:
    """``customer_id, recommendation_rank, stock_code``: for each customer, ``k`` products they have not bought.

    A factor model learns from who bought what before ``cutoff``; nothing later has any
    influence.  Customers get fewer rows only when fewer products are new to them.  Lines without
    customer, date or product, and returns, are no purchases.
    """
    spark = lines.sparkSession
    bought = stage(
        lines.where("customer_id IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0")
        .where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))
        .groupBy("customer_id", "stock_code").agg(F.countDistinct(F.to_date("invoice_date")).alias("days")),
        "bought-products",
    )
    products = stage(rank_desc(bought.select("stock_code").distinct(), "stock_code", rank_col="product"), "products")
    ratings = stage(
        bought.join(products, "stock_code").select("customer_id", "product", F.log1p("days").cast("float").alias("rating")),
        "product-ratings",
    )
    # Customers who bought much need longer lists, as what they have is taken out again.
    owned = stage(
        ratings.groupBy("customer_id").agg(F.collect_list("product").alias("owned"))
        .withColumn("digits", F.length(F.bin(F.size("owned")))),
        "owned-products",
    )
    sizes = sorted(row["digits"] for row in owned.select("digits").distinct().collect())
    if not sizes:
        return spark.createDataFrame([], "customer_id int, recommendation_rank int, stock_code string")
    model = ALS(
        userCol="customer_id", itemCol="product", ratingCol="rating", implicitPrefs=True, seed=7, **FACTORS
    ).fit(ratings)
    lists = reduce(DataFrame.union, [
        model.recommendForUserSubset(owned.where(F.col("digits") == digits), k + 2**digits) for digits in sizes
    ])
    new = F.slice(F.array_except("recommendations.product", "owned"), 1, k)
    return (
        lists.join(owned, "customer_id").select("customer_id", F.posexplode(new).alias("place", "product"))
        .join(products, "product")
        .select("customer_id", (F.col("place") + 1).alias("recommendation_rank"), "stock_code")
    )


def product_recommendations_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                k: int = 10) -> DataFrame:
    """The ``k`` products that each customer is most likely to buy for the first time after ``cutoff``."""
    return recommend_products(read_table(spark, data_dir, "invoice_lines"), cutoff, k)


def next_purchase_sequences_report(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """Orders of purchases that at least ``min_share`` of all customers follow."""
    return purchase_sequences(read_table(spark, data_dir, "invoice_lines"), min_share)
