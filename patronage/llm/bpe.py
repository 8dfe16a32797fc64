"""Byte-pair encoding as a stream, and decoding back to text.

Encoding is a transducer with bounded lookahead: text goes in window by window,
and a token comes out as soon as no later text can change it.  How far later
text can reach back follows from the merge list (:func:`merge_lookahead`).
Decoding turns ids into bytes and bytes into text with an incremental state
machine, so neither direction holds more than a window.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from patronage.llm.pieces import PieceEncoder, byte_letters, load

#: Characters of a window in a piece without a safe cut.
WINDOW = 1 << 14


def merge_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Characters after a token that can decide whether it stands.

    Two texts with a common beginning are merged alike until some merge
    ``(a, b)`` finds its ``b`` in one text only.  The texts then differ from the
    start of ``a`` on.  The difference moves further left only by a later merge
    ``(c, x)`` where ``x`` grew from that ``a``.  The longest such chain, summed
    over its left parts, bounds the reach.
    """
    reach: dict[str, int] = {}  # by left part: the longest chain that ends with it
    grown_from: dict[str, str] = {}  # a token's left part
    longest = 1
    for left, right in merges:
        chain, token = 0, right
        while token is not None:
            chain = max(chain, reach.get(token, 0))
            token = grown_from.get(token)
        chain += len(left)
        reach[left] = max(reach.get(left, 0), chain)
        grown_from.setdefault(left + right, left)
        longest = max(longest, chain + len(left + right))
    return longest


class StreamEncoder(PieceEncoder):
    """Encodes any text in bounded memory; long unbroken pieces go through windows."""

    def __init__(self, path: str, window: int = WINDOW, **options):
        super().__init__(path, **options)
        spec = json.loads(self.tokenizer.to_str())
        special = max((len(t["content"]) for t in spec["added_tokens"]), default=0)
        # Three characters decide a contraction, one the end of white space.
        self.lookahead = merge_lookahead(map(tuple, spec["model"]["merges"])) + max(special, 3)
        self.window = max(window, 4 * self.lookahead)

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(self.windows(piece)) if len(piece) > self.window else super().encode_piece(piece)

    def windows(self, piece: str) -> Iterator[bytes]:
        """Ids of a piece, window by window, each token once it is stable."""
        import numpy as np

        start, size = 0, self.window
        while True:
            text = piece[start : start + size]
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            if start + size >= len(piece):
                yield np.array(encoding.ids, "<u4").tobytes()
                return
            count, end = self._stable(encoding.offsets, text)
            if not count:  # no place to stop in this window
                size *= 2
                continue
            yield np.array(encoding.ids[:count], "<u4").tobytes()
            start, size = start + end, self.window

    def _stable(self, offsets: list[tuple[int, int]], text: str) -> tuple[int, int]:
        """Number of stable tokens and of characters they cover."""
        for k in range(len(offsets) - 1, 0, -1):
            at = offsets[k][0]
            if at > len(text) - self.lookahead or at < offsets[k - 1][1]:
                continue  # may still change, or lies within a character
            if text[at] == "'" and text[at + 1].isalpha() or text[at - 1] == "'" and text[at].isalpha():
                continue  # a contraction would be read differently from here
            return k, at
        return 0, 0


class StreamDecoder:
    """Ids to text, one block of ids at a time."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load(tokenizer_path)
        letters = byte_letters()
        self.bytes: list[bytes] = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        for token, i in tokenizer.get_vocab().items():
            known = all(c in letters for c in token)
            self.bytes[i] = bytes(letters[c] for c in token) if known else token.encode()
        self.restart()

    def restart(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def decode(self, ids: Iterable[int], last: bool = True) -> str:
        return self.state.decode(b"".join(map(self.bytes.__getitem__, ids)), last)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``part``, ``ids``.

    A long document has several parts, in order from 0, so no row grows with
    the text.  A null text counts as empty and has one part without ids.
    Repeated rows come back repeated; other columns are ignored.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        encoder = StreamEncoder(tokenizer_path)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            part = dict.fromkeys(range(len(names)), 0)
            for i, ids, _ in encoder.encode_column(batch.column("text")):
                values = ids.astype(np.int32)
                rows = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i]], pa.int64()), pa.array([part[i]], pa.int32()), rows], ["doc_id", "part", "ids"]
                )
                part[i] += 1

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, part int, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text, and return digests of both results.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded text
    in UTF-8).  A null text counts as empty.  Both streams are digested as they
    flow, so memory does not grow with a text.
    """

    def run(batches):
        import pyarrow as pa

        encoder = StreamEncoder(tokenizer_path)
        decoder = StreamDecoder(tokenizer_path)
        digits = [f",{i}" for i in range(len(decoder.bytes))]
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
            for _, ids, last in encoder.encode_column(batch.column("text")):
                values = ids.tolist()
                written = "".join(map(digits.__getitem__, values))
                ids_digest.update((written if count else written[1:]).encode())
                text_digest.update(decoder.decode(values, last).encode())
                count += len(values)
                if last:
                    counts.append(count)
                    of_ids.append(ids_digest.hexdigest())
                    of_text.append(text_digest.hexdigest())
                    count, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
                    decoder.restart()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
