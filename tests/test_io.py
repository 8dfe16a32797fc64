"""Files, catalog tables, publication and JDBC: round trips and failure behavior."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from patronage.schemas import PURCHASE
from patronage.sources import files


def _odd_purchases(spark):
    # Purchase rows made up for the test: quotes, commas, line breaks, padding, NULL vs empty.
    rows = [
        ("C1001", "A1", 'say "hi", ok', 6, dt.datetime(2023, 1, 2, 10, 0, 0, 123456), Decimal("2.550"), 17, "  France "),
        ("1002", "B2", "two\nlines", -2, None, Decimal("0.000"), None, ""),
        (None, "", None, None, dt.datetime(2022, 12, 31, 23, 59, 59), None, 18, "Ünïcode 中"),
        ("1002", "B2", "two\nlines", -2, None, Decimal("0.000"), None, ""),
    ]
    return spark.createDataFrame(rows, PURCHASE)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parquet_write_modes(spark, tmp_path):
    df = spark.createDataFrame([("1", 1), (None, 0)], "cid string, positive_review int")
    path = str(tmp_path / "reviews")
    files.write_parquet(df, path)
    with pytest.raises(Exception):
        files.write_parquet(df, path)
    assert files.read_parquet(spark, path).count() == 2
    files.write_parquet(df, path, mode="append")
    assert files.read_parquet(spark, path).count() == 4
    files.write_parquet(df, path, mode="replace")
    assert files.read_parquet(spark, path).count() == 2


def test_glob_scan_reads_each_matching_file_once(spark, tmp_path):
    df = spark.createDataFrame([(1, "2023-03-01"), (2, "2023-03-02"), (3, "2023-04-01")], "id int, day string")
    df.write.partitionBy("day").parquet(str(tmp_path / "reviews"))
    got = files.read_parquet_globs(spark, str(tmp_path), ["reviews/day=2023-03-*/*.parquet", "reviews/day=2023-03-01/*"])
    assert sorted(r["id"] for r in got.collect()) == [1, 2]
