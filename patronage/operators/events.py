"""Operators over the shop's web events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.running import over_earlier
from patronage.session import stage


def shopping_sessions(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Split each user's events into visits with no pause longer than ``gap_minutes``.

    One row per visit: ``user_id``, ``session_start``, ``session_end``, ``events``,
    ``purchases`` and ``purchase_value`` (null without a priced purchase).  Rows equal in
    all columns are one event; events without user or time are left out.  A pause of
    exactly the limit does not end a visit.
    """
    bought = F.col("event_type") == "purchase"
    moments = events.where("user_id is not null and ts is not null").distinct().groupBy("user_id", F.col("ts").cast("timestamp_ntz").alias("ts")).agg(
        F.count("*").alias("events"), F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("value"))).alias("purchase_value")
    )
    gap = F.make_dt_interval(secs=F.lit(gap_minutes * 60))
    paused = over_earlier(moments, ["user_id"], ["ts"], previous=("max", F.col("ts")))
    begins = F.col("previous").isNull() | (F.col("ts") > F.col("previous") + gap)
    begun = over_earlier(paused.withColumn("begins", begins), ["user_id"], ["ts"], start=("max", F.when(F.col("begins"), F.col("ts"))))
    return begun.groupBy("user_id", F.when(F.col("begins"), F.col("ts")).otherwise(F.col("start")).alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum("purchase_value").alias("purchase_value")
    )


#: A property name with a dot, written as such or escaped (other text may match too).
DOTTED = r'"(?:[^"\\]|\\.)*(?:\.|\\u002[eE])(?:[^"\\]|\\.)*"\s*:'


def property_profile(events: DataFrame) -> DataFrame:
    """Which properties the JSON objects in ``props`` have: ``property``, ``value_type``, ``events``.

    Members of nested objects are named by their path, joined by dots; what is inside
    arrays is not looked at.  Two rows without a property count texts that are
    ``malformed`` (no single JSON object, or with a name given twice) or ``missing``.
    Nothing about the properties has to be known beforehand.
    """
    spark = events.sparkSession
    # The parser stops after the first value.  What follows it cannot fit both of these frames.
    listed = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"":'), "props", F.lit("}")))
    whole = F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
    kind = F.schema_of_variant("value")
    # Two members can have one path only where a name has a dot; such events are told apart.
    own = F.when(F.col("props").rlike(DOTTED), F.monotonically_increasing_id())
    parsed = events.select("props", own.alias("event"), whole.alias("value")).select("*", kind.startswith("OBJECT").alias("is_object"))
    bad = parsed.where("is_object is not true").groupBy(
        F.lit(None).cast("string").alias("property"), F.when(F.col("props").isNull(), "missing").otherwise("malformed").alias("value_type")
    ).agg(F.count("*").alias("events"))

    types = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    value_type = F.lit("number")
    for start, name in types.items():
        value_type = F.when(kind.startswith(start), name).otherwise(value_type)
    objects = parsed.where("is_object").select("event", F.lit(None).cast("string").alias("path"), "value")
    found = []
    while not objects.isEmpty():  # once for each level of nesting
        inside = objects.select("event", "path", F.col("value").alias("object"))
        members = inside.lateralJoin(spark.tvf.variant_explode(F.col("object").outer())).select(
            "event", F.concat_ws(".", "path", "key").alias("path"), "value", value_type.alias("value_type")
        )
        found.append(members.select("event", "path", "value_type"))
        objects = stage(members.where("value_type = 'object'").select("event", "path", "value"), "nested-objects")
    if not found:
        return bad
    members = reduce(DataFrame.union, found)
    once = members.where("event is null").union(members.where("event is not null").distinct())
    return once.groupBy(F.col("path").alias("property"), "value_type").agg(F.count("*").alias("events")).union(bad)
