"""How many customers bought, reviewed or did both, estimated from small monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.keys import customer_key, month_of

#: Sketches keep at most 2**14 ids: exact up to there, then within about 1% of the union.
LG_ENTRIES = 14


def monthly_audience(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """One Theta sketch of buyers and one of reviewers per month: ``month``, ``buyers``, ``reviewers``.

    These summaries are all that :func:`audience_overlap` needs, so they can be stored
    and combined over any months without the purchases and reviews.
    """
    bought = lines.where("quantity > 0").select(month_of(F.col("invoice_date")).alias("month"), F.col("customer_id").alias("buyer"), F.lit(None).cast("int").alias("reviewer"))
    reviewed = feed.select(month_of(F.col("delivered_at")).alias("month"), F.lit(None).cast("int"), customer_key(F.col("cid")))
    known = bought.union(reviewed).where("month is not null and (buyer is not null or reviewer is not null)")
    return known.groupBy("month").agg(
        F.theta_sketch_agg("buyer", LG_ENTRIES).alias("buyers"), F.theta_sketch_agg("reviewer", LG_ENTRIES).alias("reviewers")
    )


def audience_overlap(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated numbers of customers for each value of ``by``, or over all given months.

    Returns ``buyers``, ``reviewers``, ``buyers_and_reviewers`` and ``buyers_or_reviewers``.
    """
    merged = summaries.groupBy(*by).agg(*(F.theta_union_agg(c, LG_ENTRIES).alias(c) for c in ("buyers", "reviewers")))
    estimates = {
        "buyers": F.col("buyers"), "reviewers": F.col("reviewers"),
        "buyers_and_reviewers": F.theta_intersection("buyers", "reviewers"),
        "buyers_or_reviewers": F.theta_union("buyers", "reviewers", LG_ENTRIES),
    }
    return merged.select(*by, *(F.theta_sketch_estimate(sketch).alias(name) for name, sketch in estimates.items()))
