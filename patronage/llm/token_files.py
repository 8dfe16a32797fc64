"""Token ids as ORC files in document order.

ORC stores integers run-length encoded in stripes, each with a row index and a
Bloom filter on ``doc_id``.  Readers take stripes in parallel and skip those
that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.pieces import PieceEncoder

SCHEMA = "doc_id long, file_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Rows hold ``doc_id``, ``file_start`` (ids before it in its file),
    ``n_tokens`` and ``ids``, closed by ``end_id``.  Files follow one another in
    the order of their names.  A null text counts as empty; repeated rows are
    written repeatedly; other columns are ignored.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        encoder = PieceEncoder(tokenizer_path)
        end = np.array([end_id], np.int32)
        start = 0
        for batch in batches:
            names, own, rows, held = batch.column("doc_id").to_pylist(), [], [], 0
            for i, ids, last in encoder.encode_column(batch.column("text")):
                own.append(ids.view(np.int32))
                if last:
                    rows.append((names[i], np.concatenate([*own, end])))
                    own, held = [], held + len(rows[-1][1])
                if rows and (held > 1 << 22 or last and i == len(names) - 1):
                    sizes = np.array([len(ids) for _, ids in rows])
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name for name, _ in rows], pa.int64()),
                            pa.array(start + ends - sizes, pa.int64()),
                            pa.array(sizes, pa.int64()),
                            pa.ListArray.from_arrays(
                                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate([ids for _, ids in rows]), pa.int32())
                            ),
                        ],
                        ["doc_id", "file_start", "n_tokens", "ids"],
                    )
                    start, rows, held = start + int(ends[-1]), [], 0

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(run, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it.  Only one total per
    file is gathered to know where each file begins.
    """
    rows = spark.read.schema(SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_name"))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Documents of token files with a checksum in place of their ids."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(np.ascontiguousarray(values[a:b])) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
