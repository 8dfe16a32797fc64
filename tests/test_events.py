"""Visits and event properties, compared with plain loops.  Events are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from patronage.operators.audience import audience_overlap, monthly_audience
from patronage.operators.events import property_profile, shopping_sessions

COLUMNS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def test_a_pause_of_exactly_the_limit_does_not_end_a_visit(spark):
    draw, start = random.Random(4), dt.datetime(2024, 3, 1)
    rows, at = [], {}
    for i in range(2500):
        user = draw.choice([None, 7, 7, 7, *range(20)])  # user 7 has a large share
        pause = draw.choice([0, 1, 60, 1799, 1800, 1800, 1801, 90_000])
        at[user] = at.get(user, start) + dt.timedelta(seconds=pause, microseconds=draw.choice([0, 0, 0, 1]))
        rows.append((i, at[user], user, draw.choice(["purchase", "view", None, "Purchase"]), draw.choice([None, 1.5, 2.0]), None))
    rows += rows[:100] + [(1, None, 1, "view", 1.0, "x")]
    expected = []
    for user in {r[2] for r in rows} - {None}:
        visit = []
        for row in sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]):
            if visit and row[1] - visit[-1][1] > dt.timedelta(minutes=30):
                expected.append(visit)
                visit = []
            visit.append(row)
        expected.append(visit)
    summary = lambda visit, bought: (
        visit[0][2], visit[0][1], visit[-1][1], len(visit), len(bought), sum(v for v in bought if v is not None) if any(v is not None for v in bought) else None
    )
    expected = [summary(v, [r[4] for r in v if r[3] == "purchase"]) for v in expected]
    draw.shuffle(rows)
    found = shopping_sessions(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def plain_profile(texts):
    found = Counter()

    def pairs(members):
        if len({name for name, _ in members}) < len(members):
            raise ValueError
        return ("object", members)

    def members_of(value, path, seen):
        for name, inner in value[1]:
            own = [*path, name]
            is_object = isinstance(inner, tuple)
            kind = "object" if is_object else {bool: "boolean", str: "string", list: "array", type(None): "null"}.get(type(inner), "number")
            seen.add((".".join(own), kind))
            if is_object:
                members_of(inner, own, seen)

    for text in texts:
        if text is None:
            found[None, "missing"] += 1
            continue
        try:
            value = json.loads(text, object_pairs_hook=pairs, parse_constant=lambda _: 1 / 0)
            if not isinstance(value, tuple):
                raise ValueError
        except (ValueError, ZeroDivisionError):
            found[None, "malformed"] += 1
            continue
        seen: set = set()
        members_of(value, [], seen)
        found.update(seen)
    return dict(found)


def test_properties_are_found_at_any_depth(spark):
    texts = [
        '{"k": 69}', ' { "k" : 6.5e3 } ', '{"k":"x","o":{"p":{"q":[{"no":1}],"r":null},"k":true}}', '{"a.b":1,"a":{"b":2}}', r'{"a.b":1,"a":{"b":"s"}}',
        '{"a":{"b":2}}', '{}', '{"o":{}}', "", " ", "1", "[]", "null", '"k"', '{"k":1', '{"k":1} x', '{"k":1}] [', '{"k":1}} {', '{"k":1},{"k":2}', '{"k":1},"z":2',
        '{"k":1,"k":1}', '{"o":{"x":1,"x":2}}', "{'k':1}", '{"k":NaN}', None, None, '{"":1}', '{"é ü":false}', '{"k":12345678901234567890123456789012345678901234567890}',
    ]
    rows = spark.createDataFrame([(t,) for t in texts * 3], "props string").repartition(4)
    assert {(r[0], r[1]): r[2] for r in property_profile(rows).collect()} == plain_profile(texts * 3)
    assert property_profile(rows.where("false")).count() == 0


def test_properties_of_the_shop(spark, odd):
    events = spark.read.parquet(f"{odd}/events.parquet")
    assert {(r[0], r[1]): r[2] for r in property_profile(events).collect()} == plain_profile([r[0] for r in events.select("props").collect()])


def test_overlap_of_many_customers_is_close(spark):
    at = F.lit("2024-01-05").cast("timestamp_ntz")
    lines = spark.range(60_000).select(F.col("id").cast("int").alias("customer_id"), F.lit(1).alias("quantity"), at.alias("invoice_date"))
    feed = spark.range(40_000, 100_000).select(F.col("id").cast("string").alias("cid"), (at + F.expr("interval 40 days")).alias("delivered_at"))
    summaries = monthly_audience(lines, feed)
    both = audience_overlap(summaries).first()
    for estimate, true in zip(both, (60_000, 60_000, 20_000, 100_000)):
        assert abs(estimate - true) < 0.05 * 100_000
    assert audience_overlap(summaries, "month").count() == 2
