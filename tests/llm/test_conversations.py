"""Conversation repair, compared with a search over all states that keeps whole edit lists."""

from __future__ import annotations

import hashlib
import random

import pytest

from patronage.llm import conversations
from patronage.llm.conversations import repair_conversations, repair_report

SPACE = " \t\n\x0b\f\r"


def plain(rows):
    """Expected report of one conversation from its (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    follow = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    whole = {"user": "u", "assistant": "a"}

    def insert(ways):
        for _ in range(3):
            for state, (cost, audit, lines) in list(ways.items()):
                for role, initial in whole.items():
                    if initial in follow[state]:
                        new = cost + 2, audit + "I", lines + (f"{role}:",)
                        ways[initial] = min(ways.get(initial, new), new)
        return ways

    ways = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        found: dict = {}

        def offer(state, way):
            found[state] = min(found.get(state, way), way)

        for state, (cost, audit, lines) in insert(ways).items():
            offer(state, (cost + 3, audit + "D", lines))
            if fault in ("b", "d"):
                continue
            late = fault == "t"
            if role[:1] in follow[state]:
                offer(role[:1], (cost + late, audit + "K", lines + (f"{role}:{text}",)))
            for other, initial in whole.items():
                if initial in follow[state]:
                    offer(initial, (cost + late + 2, audit + "R", lines + (f"{other}:{text}",)))
        ways = found
    cost, audit, lines = min(way for state, way in insert(ways).items() if state in ("", "a"))
    count = faults.count
    return gaps, count("b"), count("d"), count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up():
    """Made-up conversations with blank, repeated and cut messages, odd roles, and nulls."""
    rng = random.Random(3)
    texts = ["Yes.", "No", "Why? ", "", " \n", None, "Fine!\t", "and so", "ß\x1c", "Good."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "sys"]
    rows = {}
    for conv in range(300):
        turns = [rng.choice([None, *range(-1, 9)]) if conv % 3 else t for t in range(rng.randint(1, 9))]
        rows[conv] = [(t, rng.choice(roles[: rng.choice([2, 9])]), f"{rng.choice(texts)}" if rng.random() < 0.5 else f"{t} {rng.random()}.") for t in turns]
        rows[conv] += rows[conv][:1] * rng.choice([0, 0, 0, 4])
    rows[1000] = [(t, rng.choice(roles), f"{t}" + rng.choice(["", ".", "!"])) for t in range(700)]
    rows[1001] = [(None, None, None)]
    return rows


@pytest.mark.parametrize("bits", [conversations.STRETCH_BITS, 3])
def test_equals_the_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "STRETCH_BITS", bits)
    rows = made_up()
    data = [(conv, *row, "x") for conv, own in rows.items() for row in own] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, place string").repartition(7)
    names = spark.createDataFrame([(c,) for c in [*rows, *rows, 5000]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair_report(table, names).collect()}
    assert found.pop(5000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    expected = {conv: plain(own) for conv, own in rows.items()}
    wrong = {conv: (found[conv], expected[conv], rows[conv]) for conv in rows if found[conv] != expected[conv]}
    assert not wrong and found.keys() == expected.keys(), list(wrong.items())[:2]


def test_repaired_messages_alternate(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Yes."), (2, 0, "assistant", "")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("place", "part").collect()
    assert [(r.conv_id, r.role, r.text, r.edit) for r in found] == [
        (1, "user", "Hello.", "keep"), (1, "assistant", "", "insert"), (1, "user", "Anyone?", "keep"), (1, "assistant", "Yes.", "keep"),
    ]
    assert repair_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).isEmpty()
