"""Files that one task reads must not grow with the table.  Rows are made up."""

from __future__ import annotations

import glob

import pytest
from patronage.sources import files


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path, monkeypatch, line_end):
    # Fields made up for the test: line breaks, commas and quotes in quoted fields, and quotes where none belong.
    odd = ['"two\nlines, ""quoted"""', '5" nail', '"a"b', ' "c', '""', "", '"\n\n"', "é", '"x\n""y"" z\n,"']
    records = [f"{n},{odd[n % 9]},{odd[n % 7]}".replace("\n", line_end) for n in range(2000)]
    path = tmp_path / "reviews.csv"
    path.write_bytes(line_end.join(["review_id,cid,the text", *records[:900], "", *records[900:], ""]).encode())
    whole = files.read_csv_header(spark, str(path))
    expected = sorted(map(repr, whole.collect()))
    assert len(expected) == 2000 and whole.rdd.getNumPartitions() == 1

    monkeypatch.setattr(files, "ONE_TASK_BYTES", 1000, raising=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        spread = files.read_csv_header(spark, str(path))
        assert spread.columns == ["review_id", "cid", "the text"]
        assert sorted(map(repr, spread.collect())) == expected
        assert spread.rdd.getNumPartitions() > 1
        typed = files.read_csv_typed(spark, str(path), whole.select(whole.review_id.cast("int"), "cid", "the text").schema)
        assert sorted(row.review_id for row in typed.collect()) == list(range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_csv_file_with_bare_carriage_returns_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ONE_TASK_BYTES", 10)
    path = tmp_path / "reviews.csv"
    path.write_bytes(b"review_id,cid\r1,2\r3,4\r")
    with pytest.raises(Exception, match="not in .*alone"):
        files.read_csv_header(spark, str(path)).collect()
