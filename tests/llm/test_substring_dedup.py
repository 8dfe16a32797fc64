"""Removal of repeated passages, compared with a plain version."""

from __future__ import annotations

import random
import re

import pytest

from patronage.llm import substring_dedup
from patronage.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window=13):
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (name, _), own in zip(rows, words):
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, name), name)
    found = []
    for (name, _), own in zip(rows, words):
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < name:
                gone.update(range(i, i + window))
        found.append((name, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)))
    return sorted(found)


def texts():
    """Made-up texts with shared passages, copies, odd white space and repeats within a text."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3)
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 40, 60)]
    rows = []
    for name in range(200):
        parts = [rng.choice([rng.choice(passages), " ".join(word() for _ in range(rng.randint(0, 30)))]) for _ in range(rng.randint(0, 6))]
        rows.append((name * 3 - 50, rng.choice([" ", "\n", "\t \r\n", "\x0b\x0c"]).join(parts)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "é\x1cé x " * 20), (1004, rows[7][1]), (1005, " ".join(["same"] * 5000))]
    return rows + [(1006, " ".join(["same"] * 13)), (1004, rows[7][1]), (1007, "  " + rows[9][1] + " ")]


@pytest.mark.parametrize("small", [False, True])
def test_equals_the_plain_version(spark, monkeypatch, small):
    if small:  # a crowded sketch and many groups and blocks change nothing
        for name, value in (("CELLS", 1 << 10), ("SLICE", 1 << 8), ("WINDOWS", 1 << 9), ("BLOCK", 1 << 10)):
            monkeypatch.setattr(substring_dedup, name, value)
    rows = texts()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, windows string").repartition(5)
    if small:  # the functions sent to tasks carry the changed sizes only if the module does
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(substring_dedup)
    try:
        found = sorted(tuple(row) for row in remove_repeats(docs).collect())
    finally:
        if small:
            cloudpickle.unregister_pickle_by_value(substring_dedup)
    assert found == plain(rows)


def test_rows_without_an_id_and_an_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    assert {tuple(row) for row in remove_repeats(docs).collect()} == {(None, text, 20, 0), (5, text, 20, 0)}
    assert remove_repeats(docs.where("doc_id = 1")).count() == 0
