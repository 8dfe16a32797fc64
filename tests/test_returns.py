"""Returns matched to purchases, and aggregates over earlier rows, compared with plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from patronage.operators.returns import match_returns


def plain_matches(lines):
    """One queue of bought units per customer and product."""
    groups = defaultdict(list)
    for customer, product, invoice, at, quantity in lines:
        if None not in (customer, product, at) and quantity:
            groups[customer, product].append((at, quantity < 0, invoice is not None, invoice or "", invoice, abs(quantity)))
    found = Counter()
    for key, moves in groups.items():
        queue = deque()
        for at, is_return, _, _, invoice, units in sorted(moves, key=lambda m: m[:4]):
            if not is_return:
                queue.append([units, invoice, at])
                continue
            while units and queue:
                used = min(units, queue[0][0])
                found[(*key, invoice, at, queue[0][1], queue[0][2])] += used
                units -= used
                queue[0][0] -= used
                if not queue[0][0]:
                    queue.popleft()
            if units:
                found[(*key, invoice, at, None, None)] += units
    return dict(found)


def rows_of(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[:-1] for r in rows}) == len(rows)
    return {r[:-1]: r[-1] for r in rows}


@pytest.mark.parametrize("partitions", [3, 40])
def test_returns_take_back_the_oldest_units(spark, partitions):
    draw = random.Random(partitions)
    lines = []
    for _ in range(3000):
        hot = draw.random() < 0.4  # one customer and product with a large share of the lines
        lines.append((
            1 if hot else draw.choice([None, 1, 2, 3]), "A" if hot else draw.choice([None, "A", "a", "B"]), draw.choice([None, "C1", "c1", "9", "10", "é"]),
            draw.choice([None, *(dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(2000)) for _ in range(9))]),
            draw.choice([None, 0, 1, 2, 3, 50, 10**9, -1, -2, -5, -60, -(2**31)]) if draw.random() < 0.3 else draw.choice([1, 2, 3, -1, -2, -4]),
        ))
    lines += lines[:50]
    frame = spark.createDataFrame(lines, "customer_id int, stock_code string, invoice_number string, invoice_date timestamp_ntz, quantity int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that groups are really cut
    try:
        assert rows_of(match_returns(frame)) == plain_matches(lines)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert match_returns(frame.where("quantity = 7")).count() == 0


def test_returns_of_the_shop(spark, odd):
    lines = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    columns = "customer_id", "stock_code", "invoice_number", "invoice_date", "quantity"
    assert rows_of(match_returns(lines)) == plain_matches([tuple(r) for r in lines.select(*columns).collect()])


def test_products_never_returned_are_not_counted(spark, monkeypatch):
    from patronage.operators import returns

    counted, count = [], returns.over_earlier

    def watch(rows, *args, **wanted):
        counted.append({r.stock_code for r in rows.select("stock_code").distinct().collect()})
        return count(rows, *args, **wanted)

    monkeypatch.setattr(returns, "over_earlier", watch)
    lines = spark.createDataFrame(
        [(1, "kept", 5, "A"), (1, "back", 3, "A"), (1, "back", -2, "C1"), (2, "back", 4, "B")],
        "customer_id int, stock_code string, quantity int, invoice_number string",
    ).selectExpr("*", "timestamp_ntz'2023-01-01 09:00:00' invoice_date")
    assert [(r.purchase_invoice, r.units) for r in returns.match_returns(lines).collect()] == [("A", 2)]
    assert set().union(*counted) == {"back"}
