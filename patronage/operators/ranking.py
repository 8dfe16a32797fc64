"""Exact competition ranking without gathering a group in one task.

``rank() over (partition by g order by v desc)`` sorts each group inside a
single task, which fails when one group (a country, say) holds a large share
of the rows.  Here rows are range-partitioned on ``(g, v desc)`` instead, so a
hot group is cut across many partitions, and so are rows with equal values.
Each partition ranks its own slice.  A small table with one row per (slice,
group) then gives the number of rows in earlier slices, and, where a slice
begins with a value that earlier ones hold too, the rank that value has there.
The range bounds come from a seeded sample of the input, so a recomputed
task (after an executor is lost) puts every row in the same slice again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import stage


def rank_desc(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    *,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows in the same group with a larger ``value``.

    NULL group values form a group of their own.  Rows with a NULL ``value``
    are ranked after all others.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).desc_nulls_last()]
    # The hash lets a cut fall between rows of one value.
    sliced = df.repartitionByRange(n, *order, F.xxhash64(*df.columns)).withColumn("_slice", F.spark_partition_id())

    within = Window.partitionBy("_slice", *groups).orderBy(F.col(value).desc_nulls_last())
    whole_slice = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = sliced.select(
        "*",
        F.rank().over(within).alias("_local"),
        F.count(F.lit(1)).over(whole_slice).alias("_n"),
        F.first(value).over(whole_slice).alias("_top"),
        F.last(value).over(whole_slice).alias("_bottom"),
    )

    # The slice table comes from the ranked rows themselves, so both sides
    # of the final join share one range-partitioning exchange.
    slices = local.groupBy("_slice", *groups).agg(
        F.first("_n").alias("_n"), F.first("_top").alias("_top"), F.first("_bottom").alias("_bottom"),
        F.max("_local").alias("_bottom_local"),
    )
    by_slice = Window.partitionBy(*groups).orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    slices = slices.withColumn("_continues", (F.col("_offset") > 0) & F.lag("_bottom").over(by_slice).eqNullSafe(F.col("_top")))
    # The rank of the slice's last value, unless that value began in an earlier slice.
    begun_before = F.col("_continues") & F.col("_top").eqNullSafe(F.col("_bottom"))
    slices = slices.withColumn("_begins", F.when(~begun_before, F.col("_offset") + F.col("_bottom_local")))
    slices = slices.select(
        F.col("_slice").alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_offset",
        F.when(F.col("_continues"), F.last("_begins", ignorenulls=True).over(earlier)).alias("_tied_rank"),
    )
    cond = [local["_slice"] == slices["_o_slice"]] + [local[g].eqNullSafe(slices[f"_o_{g}"]) for g in groups]
    rank = F.when(F.col("_local") == 1, F.col("_tied_rank"))
    return local.join(slices, cond).select(
        *[local[c] for c in df.columns],
        F.coalesce(rank, F.col("_offset") + F.col("_local")).cast("int").alias(rank_col),
    )


def top_k(df: DataFrame, value: str, k: int, *, rank_col: str = "rank") -> DataFrame:
    """Rows whose descending competition rank is at most ``k``; ties at the cut are kept.

    The k-th largest value is found with a distributed top-k (each partition
    keeps k rows), then only rows at or above it are ranked, so the ranking
    works on about k rows whatever the size of the input.  The rows are staged
    first: sums computed twice could differ in the last digit at the cut.
    """
    if k <= 0:
        return rank_desc(df.limit(0), value, rank_col=rank_col)
    df = stage(df, "ranked-values")
    kth = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    floor_rows = kth.agg(F.min(value).alias("_floor"), F.count(F.lit(1)).alias("_n")).collect()
    if not floor_rows or floor_rows[0]["_n"] == 0:
        return rank_desc(df.limit(0), value, rank_col=rank_col)
    floor = floor_rows[0]["_floor"]
    head = df.where(F.col(value) >= F.lit(floor))
    return rank_desc(head, value, rank_col=rank_col)
