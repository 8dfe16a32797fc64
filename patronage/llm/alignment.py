"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE file, tokenizer B a SentencePiece model.  Byte
offsets at which tokens of both end cut a text into groups; tokens of a group
that overlap are linked.  Counting in how many documents each pair of ids is
linked gives a map from one vocabulary to the other.

Most groups are one token of A and the token of B with the same bytes.  Such
pairs are known from the vocabularies, so they are counted in a vector as long
as A's vocabulary; only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.pieces import LATIN, byte_letters, load
from patronage.llm.shared import stage

#: A Latin word, marks that end it, or else a space and what follows up to the next
#: space after a word.  Both tokenizers cut between such units, whatever stands there.
UNIT = re.compile(rf" [{LATIN}]++(?=[ .,;:!?]|$)|(?<=[{LATIN}])[.,;:!?]++(?= |$)| ?(?:[^ ]++|(?<=\s) )++| ")
#: The same for a tokenizer B with tokens of a letter and a mark.
WIDE_UNIT = re.compile(r" (?:[^ ]++|(?<=\s) )*+")
#: A place inside a text where one unit surely ends.
CUT = re.compile(r"(?<=\S) ")
#: Characters handled at a time.
BLOCK = 1 << 20
#: Aligned units remembered per Python worker (about 400 MB), then the table starts afresh.
TABLE_UNITS = 500_000

#: Pairs of ids whose counts are broadcast (about 100 MB); more of them are joined by shuffling.
BROADCAST_PAIRS = 1 << 21

PER_DOCUMENT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_links array<int>, other array<long>, other_links array<int>"
)


class Aligner:
    """Aligns units of text with two tokenizers, each distinct unit once."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = load(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        letters, vocabulary = byte_letters(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(c in letters for c in token)
            self.a_bytes[i] = bytes(letters[c] for c in token) if known else token.encode()
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        by_bytes = {}
        for i, own in enumerate(self.b_bytes):
            if own not in by_bytes or self.b.is_byte(by_bytes[own]):
                by_bytes[own] = i
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = [by_bytes.get(own, -1) for own in self.a_bytes]
        mixed = re.compile(rf"[{LATIN}][.,;:!?]|.\n|\n.", re.S)
        self.unit = WIDE_UNIT if any(mixed.search(own.decode("utf-8", "replace")) for own in self.b_bytes) else UNIT
        self.letters = str.maketrans({chr(b): letter for letter, b in letters.items()})
        self.table: dict[str, tuple] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, unit: str) -> tuple[list[int], list[int]]:
        """The ids of A and of B for a unit, as they are inside a text."""
        if unit[1:].isalpha() and len(unit) < 1000:  # one word: A's merges alone decide
            a = [token.id for token in self.a.model.tokenize(unit.encode().decode("latin-1").translate(self.letters))]
        else:
            a = self.a.encode(unit, add_special_tokens=False).ids
        if unit == " ":
            return a, [self.b.piece_to_id("▁")]
        # B puts a space before a text.  A line break in between keeps it apart.
        return a, self.b.encode(unit[1:]) if unit[0] == " " else self.b.encode(f"\n{unit}")[2:]

    def align(self, unit: str) -> tuple[int, int, int, tuple, str]:
        """Numbers of tokens of A and B and of groups, the links, and the groups as text.

        Links of ids with the same bytes are given by A's id, the others by
        ``-1 - (a * size of B + b)``.  Where a tokenizer loses bytes there are no groups.
        """
        a, b = self.encode(unit)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        whole = unit.encode()
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return 0, 0, 0, (), ""
        links, groups, i, j, a_from, b_from = [], [], 0, 0, 0, 0
        a_end, b_end = len(a_parts[0]), len(b_parts[0])
        while True:
            links.append(a[i] if self.same[a[i]] == b[j] else -1 - (a[i] * len(self.b_bytes) + b[j]))
            step = a_end - b_end
            if step <= 0:
                i += 1
            if step >= 0:
                j += 1
            if step == 0:
                groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
                if i == len(a):
                    return len(a), len(b), len(groups), tuple(links), ";".join(groups)
                a_from, b_from = i, j
            if step <= 0:
                a_end += len(a_parts[i])
            if step >= 0:
                b_end += len(b_parts[j])

    def align_text(self, text: str | None) -> tuple:
        """The fields of :data:`PER_DOCUMENT` after ``doc_id`` for a whole text."""
        n_a = n_b = n_groups = start = 0
        digest, links, text = hashlib.sha256(), {}, f" {text}" if text else ""
        while start < len(text):
            cut = CUT.search(text, start + BLOCK) if len(text) > start + BLOCK else None
            end = cut.start() if cut else len(text)
            if len(self.table) > TABLE_UNITS:
                self.table.clear()
            units = self.unit.findall(text[start:end])
            for unit, times in Counter(units).items():
                found = self.table.get(unit)
                if found is None:
                    found = self.table[unit] = self.align(unit)
                if not found[2]:
                    return 0, 0, 0, 0, "", [], [], [], []
                n_a, n_b, n_groups = n_a + times * found[0], n_b + times * found[1], n_groups + times * found[2]
                for link in found[3]:
                    links[link] = links.get(link, 0) + times
            digest.update((";" * (start > 0) + ";".join([self.table[unit][4] for unit in units])).encode())
            start = end
        same = [link for link in links if link >= 0]
        other = [link for link in links if link < 0]
        return (
            n_a, n_b, n_groups, sum(links.values()), digest.hexdigest() if links else "",
            same, [links[link] for link in same], [-1 - link for link in other], [links[link] for link in other],
        )


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align every whole text and stage what :data:`PER_DOCUMENT` names, with a ``row`` number.

    ``same`` holds the ids of A linked to the token with the same bytes, ``other`` the
    remaining pairs as ``a * size of B + b``, each with its number of links.  Null and
    empty texts, and texts that a tokenizer cannot give back, have no tokens.  Repeated
    rows come back repeated; other columns are ignored.
    """

    def run(batches):
        import pyarrow as pa

        aligner = Aligner(a_path, b_path)
        whole, ids, numbers = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
        kinds = [whole] * 4 + [pa.string(), ids, ids, numbers, ids]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = zip(*(aligner.align_text(text.as_py()) for text in part.column("text")))
                arrays = [part.column("doc_id").cast(whole), *(pa.array(c, k) for c, k in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in PER_DOCUMENT.split(", ")])

    aligned = docs.select("doc_id", "text").mapInArrow(run, PER_DOCUMENT)
    return stage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")


def count_same(aligned: DataFrame, size: int) -> DataFrame:
    """In how many documents each id of A is linked to the token with the same bytes: ``a``, ``documents``."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["a", "documents"])

    return aligned.select("same").mapInArrow(run, "a long, documents long").groupBy("a").agg(F.sum("documents").alias("documents"))


def link_counts(aligned: DataFrame, aligner: Aligner) -> DataFrame:
    """In how many documents each pair of ids is linked.

    Returns ``a``, ``b``, ``documents``, ``same_bytes`` (whether both stand for the
    same bytes) and ``best``: true for the pairs of an A id that are linked in
    the most documents, so these rows map A's vocabulary to B's.
    """
    size = len(aligner.b_bytes)
    partners = aligned.sparkSession.createDataFrame([(a, b) for a, b in enumerate(aligner.same) if b >= 0], "a long, b long")
    same = count_same(aligned, len(aligner.same)).join(partners, "a").select("a", "b", "documents", F.lit(True).alias("same_bytes"))
    other = aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = stage(same.union(other.select(F.expr(f"pair div {size}"), F.expr(f"pair % {size}"), "documents", F.lit(False))), "link-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stage(counts.join(most, "a").withColumn("best", F.col("documents") == F.col("most")).drop("most"), "link-counts")


def score_same(aligned: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` over its links between tokens with the same bytes."""
    import numpy as np

    known = np.zeros((2, size), np.int64)  # as long as A's vocabulary, whatever the corpus
    for row in counts.where("same_bytes").select("a", "documents", "best").collect():
        known[:, row.a] = row.documents, row.best
    shared = aligned.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            ids, links = (batch.column(c).flatten().to_numpy() for c in ("same", "same_links"))
            ends = np.cumsum(batch.column("same").value_lengths().to_numpy())
            sums = np.concatenate([[[0], [0]], np.cumsum(shared.value[:, ids] * links, axis=1)], axis=1)[:, ends]
            own = [pa.array(np.diff(column, prepend=0)) for column in sums]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *own], ["row", "count_sum", "n_best"])

    return aligned.select("row", "same", "same_links").mapInArrow(run, "row long, count_sum long, n_best long")


def alignment_report(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well every document's links agree with those of the whole corpus.

    One row per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to a best partner of their A id), ``count_sum``
    (documents holding each link's pair, summed over the links) and ``groups_sha256``,
    the digest of the groups as ``a1,a2|b1;a3|b2``.  Documents without tokens have
    zeros and an empty digest.
    """
    aligned, aligner = align_documents(docs, a_path, b_path), Aligner(a_path, b_path)
    counts = link_counts(aligned, aligner)
    pair = F.col("a") * len(aligner.b_bytes) + F.col("b")
    other = counts.where("not same_bytes").select(pair.alias("other"), "documents", F.col("best").cast("long").alias("best"))
    if other.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS:
        other = F.broadcast(other)
    linked = aligned.select("row", F.inline(F.arrays_zip("other", "other_links"))).join(other, "other")
    irregular = linked.select("row", F.expr("documents * other_links").alias("count_sum"), F.expr("best * other_links").alias("n_best"))
    sums = score_same(aligned, counts, len(aligner.same)).union(irregular).groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")
    )
    own = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return own.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
