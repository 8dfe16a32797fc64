"""Which purchases a return takes back.

Returned units use up the oldest units of the same customer and product that were
bought by then and not returned yet.  Counting units along time turns each purchase
and each return into a range of unit numbers; ranges that overlap belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.running import over_earlier

PRODUCT = ["customer_id", "stock_code"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Match every returned unit with the purchase it takes back, oldest first.

    One row per return and purchase with the number of ``units``; units for which
    no bought unit is left make one more row per return, with a null purchase.
    Lines without customer, product or date take no part, and repeated lines count
    each time.  Purchases at the very time of a return can be taken back; equal
    times go by invoice number, null first.

    With B(i) units bought by return i and R(i) units returned up to it, the units
    matched so far are ``R(i) + min(0, B(j) - R(j) for all j up to i)``: each time returns
    ran ahead of purchases, the excess stays unmatched for good.
    """
    known = lines.where("customer_id is not null and stock_code is not null and invoice_date is not null and quantity <> 0")
    units = F.abs(F.col("quantity").cast("long"))
    # What a customer never returned needs no counting.
    returned = known.where("quantity < 0").select(*PRODUCT).distinct()
    moves = known.join(returned, PRODUCT, "left_semi").groupBy(
        *PRODUCT, "invoice_date", (F.col("quantity") < 0).alias("is_return"), "invoice_number"
    ).agg(F.sum(units).alias("units"))

    in_time = ["invoice_date", "is_return", "invoice_number"]
    counted = over_earlier(
        moves, PRODUCT, in_time,
        bought=("sum", F.expr("if(is_return, 0, units)")), returned=("sum", F.expr("if(is_return, units, 0)")),
    ).na.fill(0, ["bought", "returned"])
    counted = over_earlier(counted, PRODUCT, in_time, lowest=("min", F.expr("if(is_return, bought - returned - units, null)")))

    # Purchases number the units they bring; returns number the ones they take.
    start = F.when(F.col("is_return"), F.col("returned") + F.least(F.lit(0), "lowest")).otherwise(F.col("bought"))
    ranges = counted.withColumn("start", start)
    end = F.when(F.col("is_return"), F.least(F.col("start") + F.col("units"), "bought")).otherwise(F.col("start") + F.col("units"))
    ranges = ranges.withColumn("end", end)

    # Two ranges that overlap do so from the later start on, where the other one is the latest begun.
    own = F.struct("start", "end", "invoice_number", "invoice_date")
    met = over_earlier(
        ranges.where("start < end"), PRODUCT, ["start", "is_return"],
        purchase=("max", F.when(~F.col("is_return"), own)), taken=("max", F.when(F.col("is_return"), own)),
    )
    taken = F.when(F.col("is_return"), own).otherwise(F.col("taken"))
    purchase = F.when(F.col("is_return"), F.col("purchase")).otherwise(own)
    pairs = met.select(*PRODUCT, "start", taken.alias("taken"), purchase.alias("purchase"))
    matched = pairs.withColumn("units", F.least("taken.end", "purchase.end") - F.col("start")).where("taken is not null and purchase is not null and units > 0")
    missing = F.col("units") - (F.col("end") - F.col("start"))
    return matched.select(
        *PRODUCT, F.col("taken.invoice_number").alias("return_invoice"), F.col("taken.invoice_date").alias("returned_at"),
        F.col("purchase.invoice_number").alias("purchase_invoice"), F.col("purchase.invoice_date").alias("bought_at"), "units",
    ).union(ranges.where("is_return").select(
        *PRODUCT, "invoice_number", "invoice_date", F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), missing.alias("units")
    ).where("units > 0"))
