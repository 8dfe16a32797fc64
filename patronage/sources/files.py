"""Reading and writing staged files: Parquet and CSV.

CSV is written and read with one dialect in both directions: fields are
quoted with ``"`` and embedded quotes doubled, leading and trailing spaces are
kept, and quoted fields may span lines.  Staging CSV marks NULL as ``\\N`` so
that an empty string survives the round trip as an empty string; text that
itself starts with a backslash gets one more, which reading takes off again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import fresh_dir

# The table's timestamps keep microseconds in staged CSV.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
STAGING_NULL = "\\N"

#: Rows in one CSV file, so that one task can read it whole: quoted fields may span lines.
ROWS_PER_FILE = 100_000

#: CSV with a larger file than this is cut into blocks, which many tasks read.
ONE_TASK_BYTES = 128 << 20

WRITE_MODES = {"error": "errorifexists", "errorifexists": "errorifexists", "replace": "overwrite",
               "overwrite": "overwrite", "append": "append"}


def _mode(mode: str) -> str:
    try:
        return WRITE_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown write mode {mode!r}; use error, replace or append") from None


def _csv_dialect(null_value: str | None) -> dict[str, str]:
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": CSV_TIME_FORMAT,
        "timestampFormat": CSV_TIME_FORMAT,
    }
    if null_value is not None:
        opts["nullValue"] = null_value
    return opts


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet; ``error`` refuses an existing path, ``replace`` and ``append`` do what they say."""
    df.write.mode(_mode(mode)).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet files at ``path``; no rows when nothing has been written there yet.

    Only a missing path counts as empty.  Any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in df.schema])


def _mark_backslash(df: DataFrame, null_value: str | None) -> DataFrame:
    if null_value != STAGING_NULL:
        return df
    return _text_columns(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unmark_backslash(df: DataFrame, null_value: str | None) -> DataFrame:
    if null_value != STAGING_NULL:
        return df
    return _text_columns(df, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def read_parquet_globs(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """Read only the Parquet files under ``root`` matching any of ``patterns``.

    The patterns are Hadoop globs relative to ``root``.  The matching files
    are listed first (file metadata only, through the ``binaryFile`` source
    without its content column), so a file matched by several patterns is
    read once; nothing outside the matches is read.
    """
    if not patterns:
        raise ValueError("give at least one pattern")
    globs = [f"{root.rstrip('/')}/{p.lstrip('/')}" for p in patterns]
    listed = spark.read.format("binaryFile").load(globs).select("path").distinct().collect()
    return spark.read.parquet(*sorted(r["path"] for r in listed))


LINE_SCHEMA = "file_name string, line_number long, line string"


def list_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """``file_name, path`` of the files anywhere under ``folder`` with a matching name.

    ``file_name`` is the path as Spark reports it in ``_metadata``; ``path`` is the plain one.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern)
        .load(folder).select(F.col("_metadata.file_path").alias("file_name"), "path")
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of text files as ``file_name, line_number, line``, numbered from 1 per file.

    Files are read in blocks by many tasks.  A block's lines carry rising ids
    without gaps, so a line's number is its place in the block plus the lines of the
    file's earlier blocks.  The lines are staged once, because ids may differ between reads.
    """
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]  # names may hold glob characters
    staged = fresh_dir(spark, "text-lines")
    (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(exact)
        .select(
            F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
        )
        .write.parquet(staged)
    )
    lines = spark.read.parquet(staged)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first_id"), F.count("*").alias("lines")).select(
        "file_name", "block", "first_id", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before")
    )
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("id") - F.col("first_id") + F.col("lines_before") + 1).alias("line_number"), "line"
    )


def write_csv(df: DataFrame, path: str, mode: str = "error", null_value: str | None = STAGING_NULL) -> None:
    """Write CSV with a header in the staging dialect (doubled quotes, no trimming).

    ``path`` is a folder of files with at most ``ROWS_PER_FILE`` rows each, however few tasks write them.
    """
    writer = _mark_backslash(df, null_value).write.mode(_mode(mode)).options(**_csv_dialect(null_value))
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def _spread_large_files(rows: DataFrame, path: str, null_value: str | None) -> DataFrame:
    """The ``rows`` of the multi-line CSV at ``path``, read by many tasks if one of its files is large."""
    spark = rows.sparkSession
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if (largest or 0) <= ONE_TASK_BYTES:
        return rows
    from patronage.sources.large_csv import read_large_csv  # needs pandas

    return read_large_csv(spark, path, rows.schema, _csv_dialect(null_value))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   null_value: str | None = STAGING_NULL, multiline: bool = True) -> DataFrame:
    """Read CSV with a header by position into ``schema``; unreadable fields become NULL."""
    rows = (
        spark.read.options(**_csv_dialect(null_value))
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multiline).lower())
        .schema(schema)
        .csv(path)
    )
    if multiline:
        rows = _spread_large_files(rows, path, null_value)
    return _unmark_backslash(rows, null_value)


def read_csv_header(spark: SparkSession, path: str, multiline: bool = True,
                    null_value: str | None = None) -> DataFrame:
    """Read CSV naming columns from the header, every value as text.

    Without a ``null_value`` marker, empty fields, quoted or not, come back
    as NULL; with one, only the marker is NULL and ``""`` stays empty.
    """
    rows = (
        spark.read.options(**_csv_dialect(null_value))
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )
    if multiline:
        rows = _spread_large_files(rows, path, null_value)
    return _unmark_backslash(rows, null_value)
