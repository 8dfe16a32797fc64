"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams.  A text is ranked in the
same way and compared by how far each n-gram is out of place; the language with
the smallest distance wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.shared import held_out

#: Longest n-gram, and n-grams ranked in a profile and in a text.
LONGEST = 3
RANKS = 300
#: Characters handled at a time.
BLOCK = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str):
    """Distinct n-grams of a text, as codes of 21 bits a character, and their counts.

    Case is ignored; anything but letters separates words, and n-grams do not
    cross from one word into the next.
    """
    import numpy as np

    parts = []
    for start in range(0, max(len(text), 1), BLOCK):
        before = text[max(0, start - LONGEST + 1) : start].lower()
        codes = np.frombuffer((" " + before + text[start : start + BLOCK].lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, place = np.unique(codes, return_inverse=True)
        letters = np.array([chr(c).isalpha() for c in kinds.tolist()])
        codes = np.where(letters, kinds, 32)[place].astype(np.int64)
        codes = codes[(codes != 32) | np.concatenate([[True], codes[:-1] != 32])]
        new = len(codes) if not before else len(codes) - LONGEST  # n-grams that end in the carried part are known
        found, gram = [], codes
        for n in range(1, LONGEST + 1):
            if n > 1:
                gram = (gram[:-1] << 21) | codes[n - 1 :]
            inner = np.ones(len(gram), bool)
            for k in range(1, n - 1):  # a space may only begin or end an n-gram
                inner &= codes[k : k + len(gram)] != 32
            if n < 3:
                inner &= gram != (32 if n == 1 else 32 << 21 | 32)
            found.append(gram[inner][-new:])
        parts.append(np.unique(np.concatenate(found), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def top_ranks(grams, counts):
    """The most frequent n-grams in order of rank; equal counts by code."""
    import numpy as np

    return grams[np.lexsort((grams, -counts))[:RANKS]]


def learn_profiles(docs: DataFrame) -> list[tuple[str, list[int]]]:
    """The profile of each non-null ``lang``, from all documents that are not held out.

    Counts are summed by Spark; only the ranked n-grams reach the driver.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def rows(lang, parts):
            grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            by_lang: dict[str, list] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                by_lang.setdefault(lang, []).append(ngram_counts(text.as_py() or ""))
            for lang, parts in by_lang.items():
                grams, counts = rows(lang, parts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    learnt = docs.where("lang is not null").where(~held_out(F.col("doc_id"))).select("text", "lang")
    counts = learnt.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.withColumn("place", place).where(F.col("place") <= RANKS)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return sorted(profiles.items())


def identify_language(docs: DataFrame, profiles: list[tuple[str, list[int]]] | None = None) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Without ``profiles`` they are learnt from ``docs`` (columns ``text`` and
    ``lang``).  ``lang_pred`` is ``und`` with score 0 if the text is null, has no
    letter, or no language is known.  ``score`` is the share by which the n-grams
    are less out of place than they could be.  Equal distances go to the first
    language by name.  Repeated rows come back repeated.
    """
    known = learn_profiles(docs) if profiles is None else profiles
    model = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        import numpy as np
        import pyarrow as pa

        names = [name for name, _ in model.value]
        codes = np.unique(np.array([g for _, grams in model.value for g in grams] + [0], np.int64))
        places = np.full((len(names), len(codes)), -1, np.int64)
        for i, (_, grams) in enumerate(model.value):
            places[i, np.searchsorted(codes, grams)] = np.arange(len(grams))

        def predict(text):
            grams, counts = ngram_counts(text or "")
            if not names or not len(grams):
                return UNKNOWN, 0.0
            ranked = top_ranks(grams, counts)
            at = np.minimum(np.searchsorted(codes, ranked), len(codes) - 1)
            found = np.where(codes[at] == ranked, places[:, at], -1)
            apart = np.where(found < 0, RANKS, np.abs(found - np.arange(len(ranked)))).sum(1)
            best = int(apart.argmin())
            return names[best], 1 - float(apart[best]) / (RANKS * len(ranked))

        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
