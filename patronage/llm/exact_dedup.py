"""Exact duplicates by radix partitioning from the first byte on.

Documents are split by length, then by successive stretches of bytes.  A
document that is alone in its group is done, and so is a group whose texts have
ended: they are equal.  Only the others go on, so after the first stretch little
more than true copies is left.  No digest decides about equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shared import lower_ascii, possibly_in, stage

#: Bytes of the first stretch; each later one is eight times as long.
FIRST = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The groups of rows whose texts are equal but for the case of A-Z.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group) and
    ``group_size`` for every row that has an equal; others have no row.  Null
    counts as an empty text.  Rows with a null ``doc_id`` take no part.
    Repeated rows are equal to each other and come back once for each.
    """
    text = F.encode(lower_ascii(F.coalesce("text", F.lit(""))), "UTF-8")
    bytes_of = docs.where("doc_id is not null").select("doc_id", text.alias("rest"))

    # First split, on short columns only: no text moves for documents without an equal beginning.
    heads = bytes_of.select(
        "doc_id", F.octet_length("rest").cast("long").alias("bytes"), F.substring("rest", 1, FIRST).alias("stretch")
    )
    state = split(heads.withColumn("group", F.col("bytes")), "duplicate-heads")
    done = [state.where(f"bytes <= {FIRST}").select("doc_id", "keep_id", "group_size")]
    going = state.where(f"bytes > {FIRST}").select("doc_id", "group", "bytes").distinct()

    # The texts of the documents that go on, without their first stretch.
    likely = possibly_in(bytes_of, "doc_id", going).where("filter_hit").drop("filter_hit")
    rest = F.expr(f"substring(rest, {FIRST + 1})").alias("rest")
    state = stage(likely.join(going, "doc_id").select("doc_id", "group", "bytes", rest), "duplicate-texts")
    width, seen = 8 * FIRST, FIRST
    while not state.isEmpty():
        seen += width
        found = split(state.withColumn("stretch", F.substring("rest", 1, width)), "duplicate-texts", width)
        done.append(found.where(f"bytes <= {seen}").select("doc_id", "keep_id", "group_size"))
        state = found.where(f"bytes > {seen}").select("doc_id", "group", "bytes", "rest")
        width *= 8
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def split(rows: DataFrame, label: str, width: int | None = None) -> DataFrame:
    """Split groups by their next stretch; rows left alone go.

    Adds ``keep_id`` and ``group_size``, and names each new group by its
    smallest document.  Counting is aggregated before it is shuffled, and the
    join back can be split by Spark where one group holds many rows.
    """
    groups = (
        rows.groupBy("group", "stretch")
        .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"), F.min("doc_id").alias("next"))
        .where("group_size > 1")
    )
    found = rows.join(groups, ["group", "stretch"]).withColumn("group", F.col("next")).drop("stretch", "next")
    if width:
        found = found.withColumn("rest", F.expr(f"substring(rest, {width + 1})"))
    return stage(found, label)


def duplicate_decisions(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows without an equal keep themselves.  The digest of the compared text is
    for readers of the result only.
    """
    text = F.encode(lower_ascii(F.coalesce("text", F.lit(""))), "UTF-8")
    own = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    groups = exact_duplicates(docs).distinct()
    keep = F.coalesce("keep_id", "doc_id")
    return own.join(groups, "doc_id", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep.eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )
