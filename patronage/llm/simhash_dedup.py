"""Near duplicates by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; similar texts
differ in few of them.  To find fingerprints that differ in at most three bits,
each is cut into two halves: one half then differs in at most one bit.  Every
half is indexed once per bit with that bit left out, so such halves share a
signature.  Fingerprints with a common signature are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.shared import stage

MAX_BITS = 3
#: Fingerprints compared directly under one signature; larger groups are split by the other half.
GROUP = 1 << 15
#: Bytes of text whose shingles are hashed at a time.
BLOCK = 1 << 20


def word_blocks(text: bytes, size: int) -> Iterator[list[bytes]]:
    """The words between ASCII white space, for about ``size`` bytes of text at a time."""
    import re

    space, start = re.compile(rb"[\x20\x09-\x0D]"), 0
    while start < len(text):
        cut = space.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes, words: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles.

    Repeated shingles count repeatedly.  A text of fewer words is one shingle; one
    without words has fingerprint 0.
    """
    import numpy as np
    from itertools import repeat
    from xxhash import xxh64_intdigest

    ones, count, carry = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.lower(), BLOCK):
        carry += block
        if len(carry) < words:
            continue
        shingles = map(b" ".join, zip(*(carry[k:] for k in range(words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(carry) - words + 1)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        count += len(hashes)
        carry = carry[len(carry) - words + 1 :]
    if not count:
        return xxh64_intdigest(b" ".join(carry), 42) if carry else 0
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` (as a signed long) for every row; null text counts as empty."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode(), words) for text in batch.column("text")]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), prints], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def half_signatures(value: str, bits: int) -> str:
    """SQL for the signatures of the two halves of ``value``, which has ``bits`` bits.

    A signature is a half with one bit cleared, under the number of half and bit.
    """
    half = bits // 2
    part = f"(shiftrightunsigned({value}, {half} * cast(i / {half} as int)) & {(1 << half) - 1}L)"
    return f"transform(sequence(0, {bits - 1}), i -> shiftleft(cast(i as bigint), {half}) | ({part} & ~shiftleft(1L, i % {half})))"


def differing(a, b):
    """The number of bits in which signed 64-bit numbers differ."""
    import numpy as np

    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it counts the absolute value


def link_groups(keyed: DataFrame, max_bits: int, group: int | None) -> DataFrame:
    """Compare the fingerprints that share a key.

    ``keyed`` has ``key``, ``fingerprint`` and ``node``.  Returns links ``a``,
    ``b`` that connect, within each group, exactly what is linked directly or
    through others of the group: at most one link for each member.  Groups of
    more than ``group`` rows are not compared; their rows come back with
    ``key`` and ``fingerprint`` set and ``b`` null.
    """

    def connect(prints, nodes):
        import numpy as np

        left, out = np.arange(len(prints)), []
        while len(left) > 1:
            todo, left = [left[0]], left[1:]
            root = nodes[todo[0]]
            while todo and len(left):
                near = differing(prints[left], prints[todo.pop()]) <= max_bits
                found, left = left[near], left[~near]
                out += [(root, nodes[i]) for i in found]
                todo += found.tolist()
        return out

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def result(links, over=None):
            a, b = (np.array(links, np.int64).reshape(-1, 2)).T
            columns = [pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64())]
            if over:
                key, prints, nodes = over
                columns = [pa.array(nodes), pa.nulls(len(nodes), pa.int64()), pa.array(np.full(len(nodes), key)), pa.array(prints)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "key", "fingerprint"])

        rest, too_large = [np.zeros(0, np.int64)] * 3, None
        for last, batch in with_end(batches):
            keys, prints, nodes = rest
            if batch is not None:
                columns = [batch.column(c).to_numpy() for c in ("key", "fingerprint", "node")]
                keys, prints, nodes = (np.concatenate(pair) for pair in zip(rest, columns))
            if not len(keys):
                continue
            if too_large is not None:  # the group before goes on in this batch
                more = int(np.searchsorted(keys, too_large, "right"))
                if more:
                    yield result([], (too_large, prints[:more], nodes[:more]))
                if more == len(keys):
                    rest = [np.zeros(0, np.int64)] * 3
                    continue
                keys, prints, nodes, too_large = keys[more:], prints[more:], nodes[more:], None
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            rest = [np.zeros(0, np.int64)] * 3
            if not last:  # the last group may go on
                at = starts[-1]
                if group and len(keys) - at > group:
                    too_large = keys[at]
                    yield result([], (too_large, prints[at:], nodes[at:]))
                else:
                    rest = [keys[at:], prints[at:], nodes[at:]]
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            pairs = starts[size == 2]
            near = pairs[differing(prints[pairs], prints[pairs + 1]) <= max_bits]
            yield result(np.stack([nodes[near], nodes[near + 1]], 1))
            links = []
            for a, b in zip(starts[size > 2].tolist(), ends[size > 2].tolist()):
                if group and b - a > group:
                    yield result([], (keys[a], prints[a:b], nodes[a:b]))
                else:
                    links += connect(prints[a:b], nodes[a:b])
            yield result(links)

    def with_end(batches):
        for batch in batches:
            yield False, batch
        yield True, None

    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(run, "a long, b long, key long, fingerprint long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by up to ``max_bits`` (at most 3) differing bits.

    One row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself
    included.  Texts without words share fingerprint 0 and are linked like any
    others.  Repeated rows come back repeated; a null ``doc_id`` never names a
    group of others.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("two halves find up to three differing bits")
    prints = stage(fingerprints(docs, words), "fingerprints")
    # Equal fingerprints are one node, named by the smallest document.
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    keyed = nodes.select(F.explode(F.expr(half_signatures("fingerprint", 64))).alias("key"), "fingerprint", "node")
    links = stage(link_groups(keyed, max_bits, GROUP), "links")
    # In a large group the halves left differ in up to three bits again.  Split by their
    # quarters, a group holds at most 2**18 different fingerprints.
    large = links.where("b is null")
    if not large.isEmpty():
        other = "shiftrightunsigned(fingerprint, if(key < shiftleft(32L, 32), 32, 0)) & 4294967295L"
        split = large.select(
            F.explode(F.expr(half_signatures(f"({other})", 32))).alias("quarter"), "key", "fingerprint", F.col("a").alias("node")
        ).withColumn("key", F.expr("shiftleft(key, 21) | quarter"))
        links = links.where("b is not null").select("a", "b").union(link_groups(split, max_bits, None).select("a", "b"))
    found = connected_components(links.select("a", "b"))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
