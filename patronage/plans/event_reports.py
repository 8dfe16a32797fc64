"""Reports over the shop's web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import events as E
from patronage.sources.tables import read_table


def shopping_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user: how long they lasted and what was bought."""
    return E.shopping_sessions(read_table(spark, data_dir, "events"))


def event_properties_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The properties that events carry, with their types and how often they occur."""
    return E.property_profile(read_table(spark, data_dir, "events"))


SHOPPING_SESSIONS_SQL = """
WITH own AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM own WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(begins::int) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts)::timestamp AS session_start, max(ts)::timestamp AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(value) FILTER (event_type = 'purchase') AS purchase_value
FROM numbered GROUP BY user_id, visit
"""
