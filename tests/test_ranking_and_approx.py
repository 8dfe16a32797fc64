"""Distributed ranking against brute force, and the approximate reports within their bounds."""

from __future__ import annotations

import math
import random


from compare import duck_rows
from patronage.operators.ranking import rank_desc, top_k
from patronage.plans import purchase_reports as PR


def _brute_rank(rows):
    out = {}
    for key, group, value in rows:
        out[key] = 1 + sum(1 for _, g, v in rows if g == group and v > value)
    return out


def test_rank_matches_brute_force_with_a_hot_group_and_ties(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        group = "HOT" if i % 3 == 0 else rng.choice(["A", "B", None])
        rows.append((i, group, float(rng.randint(0, 60))))
    df = spark.createDataFrame(rows, "k int, g string, v double")
    got = {r["k"]: r["rank"] for r in rank_desc(df, "v", ["g"], partitions=16).collect()}
    assert got == _brute_rank(rows)


def test_equal_values_are_spread_over_slices_and_share_a_rank(spark):
    rows = [(i, None if i % 7 == 0 else 5.0 if i % 3 else float(i % 4)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, v double")
    ranked = rank_desc(df, "v", partitions=16)
    values = [v for _, v in rows if v is not None]
    ranks = {v: 1 + sum(1 for other in values if other > v) for v in set(values)} | {None: len(values) + 1}
    assert {(r["k"], r["rank"]) for r in ranked.collect()} == {(k, ranks[v]) for k, v in rows}
    only_ties = spark.createDataFrame([(i, None) for i in range(500)], "k int, v double")
    assert {r["rank"] for r in rank_desc(only_ties, "v", partitions=8).collect()} == {1}


def test_top_k_keeps_ties_at_the_cut(spark):
    rows = [(i, float(v)) for i, v in enumerate([10, 9, 9, 9, 8, 7, 7, 1])]
    df = spark.createDataFrame(rows, "k int, v double")
    got = sorted((r["k"], r["rank"]) for r in top_k(df, "v", 2).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 2)]
    assert top_k(df, "v", 0).count() == 0


def test_approx_distinct_customers_within_bounds(spark, sf001):
    got = {r["month"]: (r["lines"], r["customers"]) for r in PR.approx_distinct_customers_per_month_report(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT strftime(invoice_date, '%Y-%m'), COUNT(*), COUNT(DISTINCT customer_id) "
                                "FROM invoice_lines GROUP BY 1")
    assert len(got) == len(exact)
    for month, lines, customers in exact:
        g_lines, g_customers = got[month]
        assert g_lines == lines
        if customers <= 100:
            assert g_customers == customers
        else:
            assert abs(g_customers - customers) <= 0.1 * customers


def test_approx_quantiles_within_rank_error(spark, sf001):
    _, spend = duck_rows(sf001, PR.SPEND_PER_CUSTOMER_SQL)
    values = sorted(v for c, v in spend if c is not None and v is not None)
    n = len(values)
    for r in PR.approx_spend_quantiles_report(spark, sf001).collect():
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["amount_spent"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_top_products_within_bounds(spark, sf001):
    _, counts = duck_rows(sf001, "SELECT stock_code, COUNT(*) FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY 1")
    exact = dict(counts)
    n = sum(exact.values())
    e = 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r["stock_code"]: r["lines"] for r in PR.approx_top_products_by_lines_report(spark, sf001).collect()}
    assert len(got) <= 20
    for code, lines in got.items():
        assert abs(lines - exact[code]) <= e and exact[code] >= twentieth - 2 * e
    for code, c in exact.items():
        if c > twentieth + 2 * e:
            assert code in got


def test_scale_settings_size_partitions_by_input():
    from patronage.session import scale_settings

    small = scale_settings(1 << 30, 64)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
