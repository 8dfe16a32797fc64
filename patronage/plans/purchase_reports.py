"""Reports over the operational purchase lines, as jobs of ``(spark, data_dir)``.

``data_dir`` holds one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.keys import month_of
from patronage.operators import purchases as P
from patronage.operators.ranking import rank_desc, top_k
from patronage.operators.returns import match_returns
from patronage.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def spend_per_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount spent per customer; guest purchases pooled in one NULL row."""
    return P.spend_per_customer(_lines(spark, data_dir))


def spend_per_customer_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amount per customer and folded country spelling."""
    return P.spend_per_customer_country(_lines(spark, data_dir)).select(
        "customer_id", "country_key", "lines", "amount_spent"
    )


def monthly_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, invoices, customers and amount per invoice month."""
    return P.monthly_spend(_lines(spark, data_dir))


def top_customers_by_spend_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers who spent most, with ties at the boundary kept."""
    spend = P.spend_per_customer(_lines(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("amount_spent").isNotNull()
    )
    return top_k(spend, "amount_spent", k, rank_col="spend_rank").select(
        "customer_id", "amount_spent", "spend_rank"
    )


def customer_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and cancellations per customer."""
    return P.customer_returns(_lines(spark, data_dir))


def invoice_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, amount, customer and date per invoice."""
    return P.invoice_totals(_lines(spark, data_dir))


def product_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, amount, invoices and customers per product code."""
    return P.product_revenue(_lines(spark, data_dir))


def country_revenue_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount by country and month with country subtotals and a grand total."""
    return P.country_revenue_rollup(_lines(spark, data_dir))


def customer_purchase_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, active days and invoices per customer."""
    return P.customer_purchase_span(_lines(spark, data_dir))


def customer_spend_rank_in_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each customer's spend within its (folded) country; ties share a rank."""
    rows = P.spend_per_customer_country(_lines(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("amount_spent").isNotNull()
    )
    ranked = rank_desc(rows, "amount_spent", ["country_key"], rank_col="country_rank")
    return ranked.select("country_key", "customer_id", "amount_spent", "country_rank")


def purchase_line_amount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase line with its float32 amount."""
    return P.with_line_amount(_lines(spark, data_dir))


def invoice_line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per set of exact duplicate purchase lines, with its number of copies."""
    return P.invoice_line_dedup(_lines(spark, data_dir))


# Approximate reports --------------------------------------------------------------------------

# DataSketches HLL precision: 2^12 buckets, about 1.6% relative error, and
# exact counting (coupon list and set modes) while a group is small.
HLL_LG_K = 12


def approx_distinct_customers_per_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an HLL estimate of distinct customers per invoice month.

    The sketch is a mergeable aggregate, so each task ships a few kilobytes
    per month instead of its customer ids.
    """
    lines = _lines(spark, data_dir).withColumn("month", month_of(F.col("invoice_date")))
    return lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)), F.lit(0)
        ).cast("long").alias("customers"),
    )


QUANTILES = (0.5, 0.9, 0.99)
# Rank error of percentile_approx is 1/accuracy of the population size.
QUANTILE_ACCURACY = 10_000


def approx_spend_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-customer spend."""
    spend = P.spend_per_customer(_lines(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("amount_spent").isNotNull()
    )
    qs = spend.agg(
        F.percentile_approx("amount_spent", list(QUANTILES), QUANTILE_ACCURACY).alias("q")
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return qs.select(F.posexplode("q").alias("i", "amount_spent")).select(
        F.element_at(ps, F.col("i") + 1).cast("double").alias("p"),
        F.col("amount_spent").cast("double").alias("amount_spent"),
    )


def approx_top_products_by_lines_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k product codes on most lines, with their line counts.

    Counting per code is one partially aggregated shuffle and yields exact
    counts, well inside the permitted error; the top k is a distributed
    ``TakeOrdered`` that keeps k rows per partition.
    """
    counts = (
        _lines(spark, data_dir).where(F.col("stock_code").isNotNull())
        .groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.orderBy(F.col("lines").desc(), F.col("stock_code")).limit(k)


# DuckDB statements stating the exact answer of the reports above, over the
# tables registered as views under their own names.  Tests compare the Spark
# jobs with them.

_LINE_AMOUNT_SQL = "CAST(quantity AS FLOAT) * CAST(CAST(unit_price AS DOUBLE) AS FLOAT)"
_COUNTRY_KEY_SQL = "upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g'))"

SPEND_PER_CUSTOMER_SQL = f"""
SELECT customer_id, SUM({_LINE_AMOUNT_SQL}) AS amount_spent
FROM invoice_lines GROUP BY customer_id
"""

SPEND_PER_CUSTOMER_COUNTRY_SQL = f"""
SELECT customer_id, {_COUNTRY_KEY_SQL} AS country_key, COUNT(*) AS lines,
       SUM({_LINE_AMOUNT_SQL}) AS amount_spent
FROM invoice_lines GROUP BY 1, 2
"""

MONTHLY_SPEND_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(DISTINCT invoice_number) AS invoices, COUNT(DISTINCT customer_id) AS customers,
       SUM({_LINE_AMOUNT_SQL}) AS amount
FROM invoice_lines GROUP BY 1
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH spend AS (
  SELECT customer_id, SUM({_LINE_AMOUNT_SQL}) AS amount_spent FROM invoice_lines GROUP BY 1
), ranked AS (
  SELECT customer_id, amount_spent, CAST(RANK() OVER (ORDER BY amount_spent DESC) AS INTEGER) AS spend_rank
  FROM spend WHERE customer_id IS NOT NULL AND amount_spent IS NOT NULL
)
SELECT * FROM ranked WHERE spend_rank <= 100
"""

CUSTOMER_RETURNS_SQL = f"""
SELECT customer_id,
       COUNT(*) FILTER (WHERE quantity < 0) AS return_lines,
       -SUM(CAST(quantity AS BIGINT)) FILTER (WHERE quantity < 0) AS returned_units,
       -SUM({_LINE_AMOUNT_SQL}) FILTER (WHERE quantity < 0) AS returned_amount,
       COUNT(DISTINCT invoice_number) FILTER (WHERE starts_with(invoice_number, 'C')) AS cancelled_invoices
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) FILTER (WHERE quantity < 0) > 0
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_number, COUNT(*) AS lines, SUM(CAST(quantity AS BIGINT)) AS units,
       SUM({_LINE_AMOUNT_SQL}) AS amount, MIN(customer_id) AS customer_id, MIN(invoice_date) AS invoice_date
FROM invoice_lines GROUP BY invoice_number
"""

PRODUCT_REVENUE_SQL = f"""
SELECT stock_code, COUNT(*) AS lines, SUM(CAST(quantity AS BIGINT)) AS units, SUM({_LINE_AMOUNT_SQL}) AS amount,
       COUNT(DISTINCT invoice_number) AS invoices, COUNT(DISTINCT customer_id) AS customers
FROM invoice_lines GROUP BY stock_code
"""

COUNTRY_REVENUE_ROLLUP_SQL = f"""
WITH l AS (
  SELECT {_COUNTRY_KEY_SQL} AS country_key, strftime(invoice_date, '%Y-%m') AS month,
         {_LINE_AMOUNT_SQL} AS amt
  FROM invoice_lines
)
SELECT 0 AS grouping_level, country_key, month, COUNT(*) AS lines, SUM(amt) AS amount FROM l GROUP BY 2, 3
UNION ALL
SELECT 1, country_key, NULL, COUNT(*), SUM(amt) FROM l GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, COUNT(*), SUM(amt) FROM l
"""

CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase,
       COUNT(DISTINCT CAST(invoice_date AS DATE)) AS active_days, COUNT(DISTINCT invoice_number) AS invoices
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SPEND_RANK_IN_COUNTRY_SQL = f"""
WITH s AS (
  SELECT customer_id, {_COUNTRY_KEY_SQL} AS country_key, SUM({_LINE_AMOUNT_SQL}) AS amount_spent
  FROM invoice_lines GROUP BY 1, 2
)
SELECT country_key, customer_id, amount_spent,
       CAST(RANK() OVER (PARTITION BY country_key ORDER BY amount_spent DESC) AS INTEGER) AS country_rank
FROM s WHERE customer_id IS NOT NULL AND amount_spent IS NOT NULL
"""

PURCHASE_LINE_AMOUNT_SQL = f"""
SELECT invoice_number, stock_code, customer_id, quantity, unit_price, {_LINE_AMOUNT_SQL} AS line_amount
FROM invoice_lines
"""

INVOICE_LINE_DEDUP_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       COUNT(*) AS copies
FROM invoice_lines GROUP BY ALL
"""


def customer_cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month since.

    Every month up to the latest purchase has a row, also when nobody of the
    cohort bought.  Purchases are lines with a customer, a date and a quantity
    above 0.
    """
    bought = read_table(spark, data_dir, "invoice_lines").where(
        "customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0"
    )
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = bought.select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = active.join(first, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    latest = active.agg(F.coalesce(F.max("month"), F.lit(0))).first()[0]
    cohorts = first.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    months = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("cohort"))))
    found = F.coalesce("active_customers", F.lit(0))
    return months.join(counts, ["cohort", "months_since"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_customers", found.alias("active_customers"),
        (found / F.col("cohort_customers")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
), firsts AS (SELECT customer_id, min(m) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1),
grid AS (
    SELECT cohort, n, unnest(range(date_diff('month', cohort, (SELECT max(m) FROM bought)) + 1)) AS k FROM sizes
), active AS (
    SELECT cohort, date_diff('month', cohort, m) AS k, count(*) AS a FROM bought JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(k AS INT) AS months_since, n AS cohort_customers,
       coalesce(a, 0) AS active_customers, coalesce(a, 0) / n AS retention
FROM grid LEFT JOIN active USING (cohort, k)
"""


def products_bought_together_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products found on most of the same invoices.

    See :func:`patronage.operators.purchases.bought_together`.
    """
    return P.bought_together(_lines(spark, data_dir), k)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (
    SELECT DISTINCT invoice_number, stock_code FROM invoice_lines
    WHERE invoice_number IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0
), pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, COUNT(*) AS invoices_together
    FROM basket a JOIN basket b ON a.invoice_number = b.invoice_number AND a.stock_code <> b.stock_code
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY invoices_together DESC, other_code) AS INT)
        AS suggestion_rank
    FROM pairs
), held AS (SELECT stock_code, COUNT(*) AS baskets FROM basket GROUP BY 1)
SELECT stock_code, other_code, suggestion_rank, invoices_together, invoices_together / baskets AS share
FROM ranked JOIN held USING (stock_code) WHERE suggestion_rank <= 10
"""


def returns_matched_to_purchases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each return, the purchases it takes back, oldest first.

    See :func:`patronage.operators.returns.match_returns`.
    """
    return match_returns(_lines(spark, data_dir))
