"""Remove passages that an earlier document already holds.

Every run of ``window`` consecutive words is a window.  A word goes if some window
over it also stands in a document with a smaller id.

Most windows stand in one document only, so they are estimated before they are
compared.  Each task counts its windows in a count-min sketch, the sketches are
merged, and the merged one never counts too few.  Only windows that it takes for
repeated are grouped, by 96 bits of hash, and windows that share their task with an
earlier copy are settled there.  The sketch has a fixed size: the more windows there
are, the more of them reach the exact grouping, but none is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters in each of the sketch's two rows.  One bit of each is broadcast: 64 MB in all.
CELLS = 1 << 28
#: Counters that one task merges.
SLICE = 1 << 22
#: Windows handled at a time, and compared in one group.
WINDOWS = 1 << 22
#: Groups at the least, so that small inputs are spread as well.
GROUPS = 64
#: Bytes of text handled at a time.
BLOCK = 1 << 23
#: Odd factors of the two window hashes.
FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def pack(values) -> bytes:
    import zstandard

    return zstandard.compress(values.tobytes(), 1)


def unpack(packed: list[bytes], kind: str):
    import numpy as np
    import zstandard

    return np.frombuffer(b"".join(map(zstandard.decompress, packed)), kind)


def split_words(texts):
    """The words of each text of an Arrow array: all words in order, and how many each text has."""
    import numpy as np
    import pyarrow.compute as pc

    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = parts.flatten()
    found = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty part
    before = np.concatenate([[0], np.cumsum(found.to_numpy(zero_copy_only=False))])
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    return words.filter(found), np.diff(before[ends], prepend=0)


def window_hashes(words, sizes, window: int):
    """Two hashes of the window that starts at each word, and where a text has room for one."""
    import numpy as np
    import pandas as pd

    coded = words.dictionary_encode()
    known = np.array(coded.dictionary.to_pylist(), dtype=object)
    own = pd.util.hash_array(known, categorize=False)[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(own))
    starts = np.flatnonzero(left >= window)
    hashes = np.zeros((2, len(own)), np.uint64)
    for row, factor in zip(hashes, FACTORS):
        for k in range(window if len(starts) else 0):
            row *= np.uint64(factor)
            row[: len(own) - k] += own[k:]
    return hashes[:, starts], starts


def text_slices(batches, *columns: str) -> Iterator:
    """Batches in slices of about :data:`BLOCK` bytes of text, as tuples of their columns."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            count = max(1, int(np.searchsorted(sizes[start:], done + BLOCK, "right")))
            part = batch.slice(start, count)
            yield tuple(part.column(c) for c in columns)
            start += count


def merged_sketch(texts: DataFrame, window: int):
    """The sketch of all windows, one bit for each counter that reached two, and about how many windows there are."""
    import numpy as np

    def count(batches):
        import pyarrow as pa

        held, size = [], 0

        def emit():
            hashes = np.concatenate(held, axis=1)
            for row in (0, 1):
                cells = np.sort((hashes[row] % np.uint64(CELLS)).astype(np.uint32))
                cells = cells[np.concatenate([np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]])]  # two are enough
                names, starts = np.unique(cells // SLICE, return_index=True)
                parts = [np.diff(part, prepend=name * np.uint32(SLICE)) for name, part in zip(names, np.split(cells, starts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names + row * (CELLS // SLICE), pa.int32()), pa.array(map(pack, parts), pa.binary())], ["slice", "cells"]
                )

        for (text,) in text_slices(batches, "text"):
            held.append(window_hashes(*split_words(text), window)[0])
            size += held[-1].shape[1]
            if size > WINDOWS:
                yield from emit()
                held, size = [], 0
        if size:
            yield from emit()

    def merge(table):
        import pyarrow as pa

        once, twice, total = np.zeros(SLICE, bool), np.zeros(SLICE, bool), 0
        for packed in table.column("cells"):
            cells = np.cumsum(unpack([packed.as_py()], "<u4"))
            twice[cells] |= once[cells]
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
            total += len(cells)
        return pa.table({"slice": table.column("slice")[:1], "bits": [np.packbits(twice, bitorder="little").tobytes()], "total": [total]})

    sketches = texts.select("text").mapInArrow(count, "slice int, cells binary")
    merged = sketches.groupBy("slice").applyInArrow(merge, "slice int, bits binary, total long").toArrow()
    bits = np.zeros((2 * CELLS // SLICE, SLICE // 8), np.uint8)
    for name, own in zip(merged.column("slice").to_pylist(), merged.column("bits")):
        bits[name] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits.reshape(2, -1), sum(merged.column("total").to_pylist()) // 2


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """For each document, the windows that an earlier one holds too: ``doc_id`` and ``windows`` (packed hashes)."""
    import numpy as np

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    bits, total = merged_sketch(texts, window)
    sketch = docs.sparkSession.sparkContext.broadcast(bits)
    shards = max(GROUPS, 1 << (total // WINDOWS).bit_length())

    def ask(batches):
        import pyarrow as pa

        held, size = [], 0

        def emit():
            first, second, docs = (np.concatenate(column) for column in zip(*held))
            order = np.lexsort((docs, second, first))
            first, second, docs = first[order], second[order], docs[order]
            new = np.ones(len(first), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            least = docs[new][np.cumsum(new) - 1]
            settled = docs > least  # an earlier copy is right here
            group = int(first[0] % np.uint64(shards))  # any will do
            rows = [(group, pack(first[settled]), None, pack(docs[settled]))]
            first, second, docs = first[new], second[new], docs[new]
            order = np.argsort(first % np.uint64(shards), kind="stable")
            names, starts = np.unique(first[order] % np.uint64(shards), return_index=True)
            for name, part in zip(names.tolist(), np.split(order, starts[1:])):
                rows.append((name, pack(first[part]), pack(second[part]), pack(docs[part])))
            kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "first", "second", "docs"])

        for names, text in text_slices(batches, "doc_id", "text"):
            words, sizes = split_words(text)
            hashes, starts = window_hashes(words, sizes, window)
            cells = hashes % np.uint64(CELLS)
            tests = [row[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 for row, cell in zip(sketch.value, cells)]
            likely = np.flatnonzero(tests[0] & tests[1])
            owner = np.repeat(names.cast(pa.int64()).to_numpy(), sizes)[starts[likely]]
            held.append((hashes[0, likely], (hashes[1, likely] >> np.uint64(32)).astype(np.uint32), owner))
            size += len(likely)
            if size > WINDOWS:
                yield from emit()
                held, size = [], 0
        if size:
            yield from emit()

    def compare(table):
        import pyarrow as pa
        import pyarrow.compute as pc

        asked = table.filter(pc.is_valid(table.column("second")))
        known = table.filter(pc.is_null(table.column("second")))
        first, docs = unpack(asked.column("first").to_pylist(), "<u8"), unpack(asked.column("docs").to_pylist(), "<i8")
        second = unpack(asked.column("second").to_pylist(), "<u4")
        order = np.lexsort((docs, second, first))
        first, second, docs = first[order], second[order], docs[order]
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        later = docs > docs[new][np.cumsum(new) - 1] if len(docs) else new
        first = np.concatenate([first[later], unpack(known.column("first").to_pylist(), "<u8")])
        docs = np.concatenate([docs[later], unpack(known.column("docs").to_pylist(), "<i8")])
        order = np.argsort(docs, kind="stable")
        names, starts = np.unique(docs[order], return_index=True)
        data = pa.py_buffer(first[order].tobytes())
        ends = pa.py_buffer((8 * np.append(starts, len(docs))).astype(np.int32).tobytes())
        return pa.table({"doc_id": names, "windows": pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, ends, data])})

    asked = texts.mapInArrow(ask, "shard int, first binary, second binary, docs binary")
    found = asked.groupBy("shard").applyInArrow(compare, "doc_id long, windows binary")
    return found.groupBy("doc_id").agg(F.collect_list("windows").alias("windows"))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds too.

    Words are runs of anything but ASCII white space, compared as they are.
    Windows are judged on the given texts, not on what is left of them.  One row
    per input row: ``doc_id``, ``text`` (the words kept, joined by one space),
    ``n_words`` and ``n_removed``.  A null text has no words.  Rows that share
    their ``doc_id`` do not count as earlier than each other; rows without one
    keep all their words and remove none elsewhere.  Other columns are ignored.
    """
    import numpy as np

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for names, text, windows in text_slices(batches, "doc_id", "text", "windows"):
            words, sizes = split_words(text)
            ends, keep = np.cumsum(sizes), np.ones(len(words), bool)
            touched = np.flatnonzero(windows.is_valid().to_numpy(zero_copy_only=False))
            for i in touched:
                start, end = ends[i] - sizes[i], ends[i]
                hashes, _ = window_hashes(words.slice(start, end - start), np.array([end - start]), window)
                repeated = np.isin(hashes[0], np.frombuffer(b"".join(windows[i].as_py()), "<u8"))
                steps = np.zeros(end - start + 1, np.int64)
                steps[: len(repeated)] += repeated
                steps[window : window + len(repeated)] -= repeated
                keep[start:end] = np.cumsum(steps)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
            lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep)))
            kept = np.diff(left)
            yield pa.RecordBatch.from_arrays(
                [names.cast(pa.int64()), pc.binary_join(lists, " "), pa.array(sizes, pa.int64()), pa.array(sizes - kept, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    found = docs.select("doc_id", "text").join(repeated_windows(docs, window), "doc_id", "left")
    return found.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")
