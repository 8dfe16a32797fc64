"""Product recommendations and purchase sequences, against plain loops on small made-up purchases."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from patronage.operators.sequences import purchase_sequences
from patronage.plans.recommendations import recommend_products

SCHEMA = "customer_id int, stock_code string, invoice_date timestamp_ntz, quantity int"
START = dt.datetime(2023, 1, 1, 9)


def purchases(spark, rows):
    """Lines of ``(customer, product, day, quantity)``; a day of None has no date."""
    return spark.createDataFrame(
        [(c, p, None if day is None else START + dt.timedelta(days=day), q) for c, p, day, q in rows], SCHEMA
    )


def follows(visits, sequence):
    last = -1
    for product in sequence:
        later = [day for bought, day in visits if bought == product and day > last]
        if not later:
            return False
        last = min(later)
    return True


@pytest.mark.parametrize("min_share", [0.3, 0.5])
def test_sequences_equal_a_plain_search(spark, min_share):
    rng = random.Random(3)
    rows = [(rng.randrange(10), rng.choice("abcA"), rng.randrange(6), 1) for _ in range(70)]
    odd = [(None, "a", 1, 1), (3, None, 1, 1), (3, "a", None, 1), (3, "b", 9, -1), (77, "a", 2, 0), (50, "z", 1, 1)]
    visits = {}
    for customer, product, day, _ in [*rows, odd[-1]]:
        visits.setdefault(customer, []).append((product, day))
    expected = {}
    for length in range(2, 7):
        for sequence in itertools.product("abcA", repeat=length):
            n = sum(follows(v, sequence) for v in visits.values())
            if n / len(visits) >= min_share:
                expected[sequence] = (n, n / len(visits))
    found = purchase_sequences(purchases(spark, rows + odd + rows[:9]), min_share).collect()
    assert len(found) == len(expected) > 0
    assert {tuple(r.sequence): (r.customers, r.share) for r in found} == expected


def test_no_purchases_give_no_rows(spark):
    nothing = purchases(spark, [(1, "a", 3, -2)])
    assert purchase_sequences(nothing).count() == 0
    assert recommend_products(nothing).count() == 0


def test_recommendations_stay_within_the_products_of_similar_customers(spark):
    rng = random.Random(5)
    rows = [
        (customer, f"{'left' if customer % 2 else 'right'}-{rng.randrange(40)}", rng.randrange(200), 1)
        for customer in range(300) for _ in range(12)
    ]
    everything = [(999, f"{side}-{n}", 5, 1) for side in ("left", "right") for n in range(39)]
    later = [(1, "only-later", 300, 1)]
    cutoff = START + dt.timedelta(days=250)
    found = recommend_products(purchases(spark, rows + everything + later), cutoff, 5).collect()
    owned = {(c, p) for c, p, _, _ in rows + everything}
    assert not owned & {(r.customer_id, r.stock_code) for r in found}
    assert "only-later" not in {r.stock_code for r in found}
    ranks = {}
    for r in found:
        ranks.setdefault(r.customer_id, []).append(r.recommendation_rank)
    products = {p for _, p in owned}
    for customer in {c for c, _ in owned}:
        new = len(products) - len({p for c, p in owned if c == customer})
        assert sorted(ranks.get(customer, [])) == list(range(1, min(5, new) + 1))
    similar = [r for r in found if r.customer_id != 999]
    own = sum(r.stock_code.startswith("left" if r.customer_id % 2 else "right") for r in similar)
    assert own >= 0.9 * len(similar)


def test_lists_are_at_most_twice_as_long_as_needed(spark, monkeypatch):
    from pyspark.ml.recommendation import ALSModel

    asked, recommend = [], ALSModel.recommendForUserSubset

    def watch(model, customers, length):
        asked.append(length)
        return recommend(model, customers, length)

    monkeypatch.setattr(ALSModel, "recommendForUserSubset", watch)
    rows = [(customer, f"p{(customer + n) % 30}", n, 1) for customer in range(20) for n in range(17)]
    assert recommend_products(purchases(spark, rows), START + dt.timedelta(days=90), 5).count() == 20 * 5
    assert max(asked) <= 5 + 2 * 17


def test_followed_sequences_move_as_numbers(spark, monkeypatch):
    from patronage.operators import sequences

    kinds, stage = {}, sequences.stage

    def watch(df, label):
        kinds.setdefault(label, set()).update(kind for _, kind in df.dtypes)
        return stage(df, label)

    monkeypatch.setattr(sequences, "stage", watch)
    rows = [(customer, product, day, 1) for customer in range(4) for day, product in enumerate("abc")]
    assert {tuple(r.sequence) for r in purchase_sequences(purchases(spark, rows)).collect()} == {tuple(s) for s in ("ab", "ac", "bc", "abc")}
    assert kinds["followed-sequences"] == {"int", "bigint", "date"}
