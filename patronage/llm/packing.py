"""Pack tokenized documents into training sequences by powers of two.

Each document is cut into full sequences and, for the rest, into pieces whose
lengths are the powers of two that make up its length.  Every piece is a
sequence of its own, so none crosses documents or needs padding, and equal
lengths can be batched together (``length`` is the bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.pieces import BLOCK, TABLE_PIECES, PieceEncoder


def binary_lengths(tokens: int, sequence: int) -> list[int]:
    """Piece lengths of a document: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, sequence)
    return [sequence] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, sequence: int = 4096,
                   table_pieces: int = TABLE_PIECES, block: int = BLOCK) -> DataFrame:
    """Cut every document into power-of-two pieces of at most ``sequence`` tokens.

    ``sequence`` must be a power of two.  Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence (always 0).  ``end_id`` closes each document, so
    a null or empty text makes one piece of one token.  Repeated rows are
    packed repeatedly; other columns are ignored.  ``table_pieces`` bounds the words
    that each Python worker remembers, ``block`` the bytes of text it encodes at a
    time; less of them takes less memory and more time.
    """
    if sequence < 1 or sequence & (sequence - 1):
        raise ValueError("sequence must be a power of two")

    def run(batches):
        import pyarrow as pa

        encoder = PieceEncoder(tokenizer_path, table_pieces, block)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            rows, held, own = [], 0, []
            for i, ids, last in encoder.encode_column(batch.column("text")):
                own.append(ids.tobytes())
                if not last:
                    continue
                whole, own = b"".join([*own, end]), []
                tokens, at = len(whole) // 4, 0
                for length in binary_lengths(tokens, sequence):
                    rows.append((names[i], at, length, whole[4 * at : 4 * (at + length)], tokens))
                    at += length
                held += len(whole)
                if held > 4 * block:
                    yield to_batch(pa, rows)
                    rows, held = [], 0
            yield to_batch(pa, rows)

    def to_batch(pa, rows):
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "ids", "doc_tokens"]
        )

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces to one folder per length, ready for batches without padding."""
    pieces.write.partitionBy("length").parquet(path)


def packing_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
