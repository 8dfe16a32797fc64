"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import fresh_dir

#: Words in the filter that :func:`possibly_in` broadcasts: 2**20 rows of 64 bits, at most 16 MB.
FILTER_WORDS = 1 << 20


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share, and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def possibly_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add the column ``filter_hit``: false for rows whose ``key`` is surely not in ``keys``.

    The filter is a fixed number of
    64-bit words whatever the size of ``keys``, so it is always safe to
    broadcast.  Rows without a hit need not take part in the exact join that follows.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_WORDS * 64))
    words = (
        keys.select(slot(F.col(key)).alias("slot"))
        .groupBy((F.col("slot") / 64).cast("int").alias("filter_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("filter_bits"))
    )
    joined = df.withColumn("filter_slot", slot(F.col(key))).withColumn(
        "filter_word", (F.col("filter_slot") / 64).cast("int")
    )
    joined = joined.join(F.broadcast(words), "filter_word", "left")
    test = F.coalesce(F.expr("getbit(filter_bits, cast(filter_slot % 64 as int)) = 1"), F.lit(False))
    return joined.withColumn("filter_hit", test).drop("filter_word", "filter_slot", "filter_bits")
