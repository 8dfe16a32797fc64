"""Orders in which many customers buy products on successive days.

Sequences grow by one product at a time.  For each customer and sequence only the
earliest day on which it can end is kept, because any later purchase that could follow
another ending can follow that one too.  A longer sequence is looked for only where both
its beginning and its end are frequent.  Products and sequences go by numbers, and a
customer's days per common product lie in one row, so that little moves between tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import stage

SCHEMA = "sequence array<string>, customers long, share double"


def purchase_sequences(lines: DataFrame, min_share: float = 0.1) -> DataFrame:
    """``sequence, customers, share`` of every sequence of two or more products that enough customers follow.

    A customer follows a sequence by buying its products in that order, each on a later
    calendar day than the one before; other purchases may lie between.  ``share`` is taken of
    all customers with a purchase, and is at least ``min_share``.  Lines without customer,
    date or product, and returns, are no purchases.
    """
    history = stage(
        lines.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0")
        .groupBy("customer_id", "stock_code")
        .agg(F.array_sort(F.collect_set(F.to_date("invoice_date"))).alias("days")),
        "purchase-days",
    )
    everyone = history.select("customer_id").distinct().count()

    def enough(reached: DataFrame, key: str) -> DataFrame:
        counted = reached.groupBy(key).agg(F.count(F.lit(1)).alias("customers"))
        return counted.withColumn("share", F.col("customers") / F.lit(everyone)).where(F.col("share") >= min_share)

    number = F.monotonically_increasing_id()  # staged at once, so that it stays the same
    products = stage(enough(history, "stock_code").select("stock_code", number.alias("product")), "common-products")
    visits = stage(
        history.join(F.broadcast(products), "stock_code").groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("product", "days"))).alias("visits")),
        "common-purchase-days",
    )
    reached = visits.select("customer_id", F.explode("visits").alias("number", "days")).select(
        "customer_id", "number", F.get("days", F.lit(0)).alias("day")
    )
    found = products.select(F.col("product").alias("number"), F.array("stock_code").alias("sequence"))
    results = []
    while not found.isEmpty():
        if not results:
            longer = found.crossJoin(products)
        else:
            # Without its first product, a frequent sequence is frequent as well.
            ends = found.select(
                F.slice("sequence", 1, F.size("sequence") - 1).alias("shared"), F.element_at("sequence", -1).alias("stock_code")
            )
            begun = found.select("number", "sequence", F.slice("sequence", 2, F.size("sequence") - 1).alias("shared"))
            longer = begun.join(ends, "shared").join(products, "stock_code")
        candidates = stage(
            longer.select("number", "product", F.concat("sequence", F.array("stock_code")).alias("sequence"), number.alias("next")),
            "candidate-sequences",
        )
        next_day = F.get(F.filter(F.col("visits")[F.col("product")], lambda d: d > F.col("day")), F.lit(0))
        reached = stage(
            reached.join(visits, "customer_id").join(F.broadcast(candidates.drop("sequence")), "number")
            .select("customer_id", F.col("next").alias("number"), next_day.alias("day")).where(F.col("day").isNotNull()),
            "followed-sequences",
        )
        found = stage(
            enough(reached, "number").join(candidates.select(F.col("next").alias("number"), "sequence"), "number"), "sequences"
        )
        results.append(found.select("sequence", "customers", "share"))
    return reduce(DataFrame.union, results, lines.sparkSession.createDataFrame([], SCHEMA))
