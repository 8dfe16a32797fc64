"""Which customers will buy again soon, learned from how earlier customers behaved.

The purchase history is looked at from several past dates.  From each date,
only earlier purchases describe a customer, and the purchases of the following
``HORIZON_DAYS`` say whether the customer came back.  The model learned from these
views then scores every customer as of the cut-off, so it never sees a later row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.tables import read_table

HORIZON_DAYS = 90
#: How many days before the cut-off the model looks at the history from.
LOOK_BACK_DAYS = (90, 135, 180, 225, 270)
DEFAULT_CUTOFF = dt.datetime(2023, 10, 1)

FEATURES = ("recency", "tenure", "days", "recent_days", "last_days", "pace")


def buying_days(lines: DataFrame) -> DataFrame:
    """``customer_id, invoice_date`` of every purchase, once per instant."""
    return (
        lines.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0")
        .select("customer_id", "invoice_date").distinct()
    )


def views(purchases: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """One row per moment and customer with an earlier purchase: habits before it, return after it.

    ``returned`` is 1 if the customer bought from the moment on and within the horizon.
    """
    moment = F.col("moment")
    seen = purchases.withColumn("moment", F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in moments])))
    seen = seen.where(F.col("invoice_date") < moment + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"))
    age = F.datediff(moment, "invoice_date")
    before = F.col("invoice_date") < moment
    day = F.to_date("invoice_date")
    per_day = seen.groupBy("moment", "customer_id", day.alias("day"), before.alias("before")).agg(F.min(age).alias("age"))
    bought = lambda since: F.sum(F.when(F.col("before") & (F.col("age") <= since), 1).otherwise(0))
    habits = per_day.groupBy("moment", "customer_id").agg(
        F.min(F.when(F.col("before"), F.col("age"))).alias("last_age"),
        F.max(F.when(F.col("before"), F.col("age"))).alias("first_age"),
        bought(10**6).alias("all"), bought(180).alias("half_year"), bought(HORIZON_DAYS).alias("quarter"),
        F.max((~F.col("before")).cast("int")).alias("returned"),
    ).where(F.col("last_age").isNotNull())
    return habits.select(
        "moment", "customer_id", "returned",
        F.log1p("last_age").alias("recency"), F.log1p("first_age").alias("tenure"),
        F.log1p("all").alias("days"), F.log1p("half_year").alias("recent_days"), F.log1p("quarter").alias("last_days"),
        (F.col("all") / (F.least("first_age", F.lit(730)) + 30)).alias("pace"),
    )


def repurchase_scores(lines: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """``customer_id, repurchase_probability, bought_again`` of every customer who bought before ``cutoff``.

    The probability comes from rows before the cut-off only; ``bought_again`` tells
    what then happened.  Without both outcomes in the past there is nothing to learn,
    and every customer gets the share seen so far (one half if none was seen).
    """
    purchases = buying_days(lines)
    past = purchases.where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))
    examples = views(past, [cutoff - dt.timedelta(days=d) for d in LOOK_BACK_DAYS]).withColumn(
        "label", F.col("returned").cast("double")
    ).checkpoint()
    share, least, most = examples.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    now = views(purchases, [cutoff])
    if share is None or least == most:
        scored = now.withColumn("repurchase_probability", F.lit(0.5 if share is None else float(share)))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]).fit(examples)
        scored = model.transform(now).withColumn("repurchase_probability", vector_to_array("probability")[1])
    return scored.select("customer_id", "repurchase_probability", F.col("returned").alias("bought_again"))


def customer_repurchase_model_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How likely each customer is to buy again within 90 days of the cut-off, and whether they did."""
    return repurchase_scores(read_table(spark, data_dir, "invoice_lines"), cutoff)
