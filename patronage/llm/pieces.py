"""Encode columns of text with a tokenizer file, each distinct word once.

Texts are split into words by Arrow and the ids of a word are looked up in a
bounded table.  A new word is cut where the tokenizer always cuts too, whatever
stands around: after characters that are no white space, and between a Latin
word and the punctuation that ends it.  The ids of such a piece depend on the
piece alone.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Letters of the Latin blocks, without the one whose lower case is two characters.
LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-įı-ɏ"
PIECE = re.compile(
    f" ?[{LATIN}]++(?=[ .,;:!?\n]|$)"
    "|[.,;:!?]++(?=[ \n]|$)"
    f"|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
LATIN_WORD = re.compile(f" ?[{LATIN}]+")
#: A place inside a text where one piece surely ends and another begins.
CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
#: A space next to other white space, in the pattern language of Arrow.
WIDE_SPACE = "(?:{0} )|(?: {0})".format(
    r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

#: Pieces remembered per Python worker (about 200 MB), then the table starts afresh.
TABLE_PIECES = 1_000_000
#: Bytes of text handled at a time.
BLOCK = 1 << 22


def load(path: str):
    """The tokenizer of a file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others, in order, are
    the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def blocks(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that encode independently."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceEncoder:
    """Texts to ids, equal to the library's own encoding without added special tokens."""

    def __init__(self, path: str, table_pieces: int = TABLE_PIECES, block: int = BLOCK):
        self.tokenizer = load(path)
        self.letters = {b: letter for letter, b in byte_letters().items()}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids("a \n A") == ids("a a")  # and case
        self.table: dict[str, bytes] = {}
        self.table_pieces = table_pieces
        self.block = block

    def encode_column(self, texts) -> Iterator[tuple[int, object, bool]]:
        """For an Arrow column: number of the text, its next ids (uint32), and whether they are its last.

        Null counts as empty.  A text longer than a block comes in several parts.
        """
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = pc.fill_null(texts, "")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        start = 0
        while start < len(texts):
            count = int(np.searchsorted(np.cumsum(sizes[start : start + 10_000]), self.block, "right"))
            if count:
                for i, ids in enumerate(self.encode(texts.slice(start, count))):
                    yield start + i, ids, True
            else:
                count, parts = 1, list(blocks(texts[start].as_py(), self.block))
                for k, part in enumerate(parts):
                    yield start, self.encode(pa.array([part]))[0], k == len(parts) - 1
            start += count

    def encode(self, texts) -> list:
        """The ids of each text of an Arrow array that fits in memory."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(self.table) > self.table_pieces:
            self.table.clear()
        if self.drops_space:
            words = pc.ascii_split_whitespace(texts)
        else:
            # With single spaces only, each word but the first begins with one.
            wide = pc.match_substring_regex(texts, WIDE_SPACE)
            if pc.any(wide).as_py():
                return [
                    np.frombuffer(b"".join(self.lookup(PIECE.findall(text.as_py()))), "<u4")
                    if w
                    else self.encode(pa.array([text.as_py()], texts.type))[0]
                    for text, w in zip(texts, wide.to_pylist())
                ]
            words = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        coded = words.flatten().dictionary_encode()
        index, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        if not self.drops_space:
            first = ends - sizes
            begins = [distinct[i] for i in index[first]]
            index = index.copy()
            index[first] = len(distinct) + np.arange(len(first))
            distinct = [f" {word}" for word in distinct] + begins
        found = self.lookup(distinct)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, starts = np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths
        counts = lengths[index]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = ids[np.repeat(starts[index] - before[:-1], counts) + np.arange(before[-1])]
        return np.split(ids, before[ends[:-1]])

    def lookup(self, words: list[str]) -> list[bytes]:
        """Little-endian ids of words that encode independently."""
        table, found = self.table, []
        for word in words:
            ids = table.get(word)
            if ids is None:
                ids = b""
                for piece in PIECE.findall(word):
                    own = table.get(piece)
                    if own is None:
                        own = table[piece] = self.encode_piece(piece)
                    ids += own
            found.append(ids)
        return found

    def encode_piece(self, piece: str) -> bytes:
        if LATIN_WORD.fullmatch(piece) and len(piece) < 1000:
            # One token group that no normalizer changes: the merges alone decide.
            word = piece.strip().lower() if self.drops_space else piece
            letters = word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
