"""Exact and near duplicates against brute force.  Texts are made up."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from compare import assert_same_rows
from patronage.llm import queries, simhash_dedup
from patronage.llm.components import connected_components
from patronage.llm.exact_dedup import duplicate_decisions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_duplicates_match_the_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(queries.exact_duplicate_decisions(spark, data_dir), data_dir, queries.EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_texts(spark):
    long = "x" * 5000
    texts = [None, "", "A", "a", "É", "é", long, long.upper(), long[:-1] + "y", long + "z", "b" * 64, "B" * 64]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, group string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in duplicate_decisions(docs).collect()}
    pairs = {0: 1, 2: 3, 6: 7, 10: 11}
    expected = {i: (i, 1, True) for i in range(len(texts))}
    for low, high in pairs.items():
        expected |= {low: (high, 2, False), high: (high, 2, True)}
    assert got == expected
    assert duplicate_decisions(docs.where("false")).count() == 0


def plain_fingerprint(text: str) -> int:
    words = bytes(text, "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("group", [1 << 15, 2])
def test_near_duplicates_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(simhash_dedup, "GROUP", group)  # 2: every larger group is split by quarters
    draw = random.Random(3)
    texts = [None, "", " \n", "One", "one", "two words", "a\xa0b c d"]
    for _ in range(25):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([40, 400]))]
        for _ in range(draw.choice([1, 2, 8])):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed" + str(draw.randrange(50))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 5, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_dedup.fingerprint_groups(docs).collect()}
    prints = {i + 5: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(linked) > 20
    label = smallest_reachable(prints, linked)
    assert got == {i: (prints[i], label[i]) for i in prints}
    assert simhash_dedup.near_duplicates(docs.where("false")).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    monkeypatch.setattr(simhash_dedup, "BLOCK", 50)
    assert simhash_dedup.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_components_of_chains_and_hubs(spark):
    draw = random.Random(4)
    order = draw.sample(range(100, 160), 60)
    links = list(zip(order, order[1:])) + [(1, n) for n in range(2, 40)] + [(50, 50), (39, 60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    label = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: c for n, c in label.items() if n != c}
