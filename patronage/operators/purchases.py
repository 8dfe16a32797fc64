"""Aggregates over purchase lines.

Every aggregate here is a plain ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so a customer or product holding a large share
of the lines is reduced map-side and never lands in one task as raw rows.
Distinct counts are planned by Spark as a second, finer aggregation keyed on
the distinct value, which spreads hot groups as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.keys import country_key, exact_line_amount, line_amount, month_of
from patronage.schemas import PURCHASE_COLUMNS


def _amount(exact: bool = False) -> Column:
    if exact:
        return exact_line_amount(F.col("quantity"), F.col("unit_price"))
    return line_amount(F.col("quantity"), F.col("unit_price"))


def summed_amount(exact: bool = False) -> Column:
    """Sum of line amounts: float32 products summed in double, or exact decimals.

    NULL products are skipped and a group whose products are all NULL gets
    NULL.  The exact sum is converted to the nearest double at the end.
    """
    total = F.sum(_amount(exact))
    return total.cast("double") if exact else total


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Purchase lines with the float32 amount of each line, repeats kept."""
    return lines.select(
        "invoice_number", "stock_code", "customer_id", "quantity", "unit_price",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("line_amount"),
    )


def spend_per_customer(lines: DataFrame, exact: bool = False) -> DataFrame:
    """Amount spent per customer id; guest lines form one NULL row."""
    return lines.groupBy("customer_id").agg(summed_amount(exact).alias("amount_spent"))


def spend_per_customer_country(lines: DataFrame) -> DataFrame:
    """Lines and amount per (customer, folded country spelling)."""
    return (
        lines.withColumn("country_key", country_key(F.col("country")))
        .groupBy("customer_id", "country_key")
        .agg(F.count(F.lit(1)).alias("lines"), summed_amount().alias("amount_spent"))
    )


def monthly_spend(lines: DataFrame) -> DataFrame:
    """Lines, invoices, customers and amount per invoice month."""
    return (
        lines.withColumn("month", month_of(F.col("invoice_date")))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_number").alias("invoices"),
            F.countDistinct("customer_id").alias("customers"),
            summed_amount().alias("amount"),
        )
    )


def customer_returns(lines: DataFrame) -> DataFrame:
    """Return lines, units and amount, and cancelled invoices, per customer with a return."""
    is_return = F.col("quantity") < 0
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.when(is_return, F.lit(1))).alias("return_lines"),
            (-F.sum(F.when(is_return, F.col("quantity").cast("long")))).alias("returned_units"),
            (-F.sum(F.when(is_return, amount))).alias("returned_amount"),
            F.countDistinct(
                F.when(F.col("invoice_number").startswith("C"), F.col("invoice_number"))
            ).alias("cancelled_invoices"),
        )
    )
    return per_customer.where(F.col("return_lines") > 0)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Lines, units, amount, smallest customer id and earliest date per invoice number."""
    return lines.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        summed_amount().alias("amount"),
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units, amount, invoices and customers per stock code."""
    return lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        summed_amount().alias("amount"),
        F.countDistinct("invoice_number").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
    )


def country_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Amount by (country, month), per country, and in total, in one rollup."""
    level = F.grouping_id()
    return (
        lines.withColumn("country_key", country_key(F.col("country")))
        .withColumn("month", month_of(F.col("invoice_date")))
        .rollup("country_key", "month")
        .agg(
            level.alias("gid"),
            F.count(F.lit(1)).alias("lines"),
            summed_amount().alias("amount"),
        )
        .select(
            F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
            .cast("int").alias("grouping_level"),
            "country_key", "month", "lines", "amount",
        )
    )


def customer_purchase_span(lines: DataFrame) -> DataFrame:
    """First and last purchase, active days and invoices per known customer."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            F.countDistinct(F.to_date("invoice_date")).alias("active_days"),
            F.countDistinct("invoice_number").alias("invoices"),
        )
    )


def invoice_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per set of exact duplicate lines, with the number of copies.

    Grouping treats NULL as equal to NULL and compares text exactly.
    """
    return lines.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def purchase_activity(lines: DataFrame) -> DataFrame:
    """Lines, amount and first/last purchase per known customer."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            summed_amount().alias("amount_spent"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def known_customers(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of the purchase lines."""
    return lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that share most invoices with each product.

    A basket is the set of products with a positive quantity on one invoice.
    Each unordered pair of a basket is counted once and mirrored after the
    count, which halves the rows that the join emits and the shuffle moves.
    ``share`` is the part of the product's baskets that hold the other one.
    Equal counts are ranked by the other product's code.
    """
    baskets = (
        lines.where("invoice_number IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0")
        .select("invoice_number", "stock_code").distinct()
    )
    counted = (
        baskets.join(baskets.withColumnRenamed("stock_code", "other_code"), "invoice_number")
        .where(F.col("stock_code") < F.col("other_code"))
        .groupBy("stock_code", "other_code").agg(F.count(F.lit(1)).alias("invoices_together"))
    )
    both_ways = counted.select(
        F.explode(F.array(
            F.struct("stock_code", "other_code"),
            F.struct(F.col("other_code").alias("stock_code"), F.col("stock_code").alias("other_code")),
        )).alias("pair"),
        "invoices_together",
    ).select("pair.*", "invoices_together")
    best_first = Window.partitionBy("stock_code").orderBy(F.desc("invoices_together"), "other_code")
    ranked = both_ways.withColumn("suggestion_rank", F.row_number().over(best_first)).where(F.col("suggestion_rank") <= k)
    held = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(held, "stock_code").select(
        "stock_code", "other_code", "suggestion_rank", "invoices_together",
        (F.col("invoices_together") / F.col("baskets")).alias("share"),
    )
