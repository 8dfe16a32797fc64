"""Toxicity by two Kneser-Ney character models, one of toxic and one of ordinary texts.

Both models predict the next character of a word from the ones before it.  They
smooth rare contexts by shorter ones and, at the bottom, by counts that both share.

Most words of a toxic text are ordinary.  So a toxic text is taken to draw each
word from the toxic model with a small chance and else from the ordinary one.  By
how much this explains the whole text better, divided by its length, is
calibrated into a probability.  Every word counts: a few insults no clean text
has weigh as much as many words that clean texts merely use more rarely.

Characters are reduced to 32 symbols, so a model over four of them is a table of
2**20 numbers however much text it was counted from.  Contexts of five characters
are dealt by a hash over as many numbers again.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.shared import held_out, possibly_in, stage

#: Symbols of a context and the character after it.
ORDER = 4
SYMBOLS = 32
#: Symbols of a long context, and the size of the tables of short and of long ones.
LONG = 5
TABLE = SYMBOLS**ORDER
#: Taken from each count for what has not been seen.
DISCOUNT = 0.75
#: Occurrences in toxic texts at which half of a difference between the models is believed.
DOUBT = 5
#: Share of the words of a toxic text that come from the toxic model.
TOXIC_WORDS = 0.005
#: Steps of evidence per word that are calibrated separately; two of them double it.
STEPS = 40
#: Characters handled at a time.
BLOCK = 1 << 20


@cache
def symbol_table():
    """The symbol of each character up to U+FFFF: 0 between words, case is ignored.

    Latin letters with accents and digits share the symbols after z.  Letters and
    marks of other scripts are spread over all symbols but 0.
    """
    import numpy as np

    table = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        char = chr(code).lower()[0]
        if "a" <= char <= "z":
            table[code] = ord(char) - 96
        elif char.isalnum() or unicodedata.category(char)[0] == "M":
            table[code] = 27 + ord(char) % (SYMBOLS - 27) if code < 0x300 else 1 + ord(char) % (SYMBOLS - 1)
    return table


def contexts(text: str) -> Iterator:
    """Codes of each character with the ones before it in its word, for a block of text at a time.

    The first row has the codes of short contexts, the second those of long ones.
    Whatever separates two words counts as one space.  A block ends after a space
    where there is one, so that words stay whole.
    """
    import numpy as np

    table, start = symbol_table(), 0
    while start < len(text) or start == 0:
        end = min(len(text), start + BLOCK)
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        codes = np.frombuffer(text[start:end].encode("utf-32-le", "surrogatepass"), np.uint32)
        known = np.where(codes < 0x10000, table[codes & 0xFFFF], 1 + codes % (SYMBOLS - 1))
        symbols = np.concatenate([[0], known, [0]]).astype(np.int32)
        symbols = symbols[1:][(symbols[1:] > 0) | (symbols[:-1] > 0)]
        padded = np.concatenate([np.zeros(LONG, np.int32), symbols])
        short, context, before = symbols.copy(), np.zeros(len(symbols), np.uint64), True
        for k in range(1, LONG + 1):  # nothing from before the space ahead of the word
            before = np.where(before, padded[LONG - k : len(padded) - k], 0)
            context += before.astype(np.uint64) << np.uint64(5 * (k - 1))
            if k < ORDER:
                short += before * SYMBOLS**k
        bucket = (context * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % (TABLE // SYMBOLS)
        if len(symbols):
            yield np.stack([short, TABLE + bucket * SYMBOLS + symbols])
        start = max(end, 1)


def count_contexts(labelled: DataFrame) -> DataFrame:
    """How often each code occurs in toxic and in ordinary texts: ``code``, ``toxic``, ``n``."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        counts = np.zeros((2, 2 * TABLE), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                for codes in contexts(text.as_py() or ""):
                    np.add.at(counts[toxic], codes, 1)  # touches only the codes of this text
        for toxic in (0, 1):
            seen = np.flatnonzero(counts[toxic])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.int32()), pa.array(np.full(len(seen), toxic), pa.int32()), pa.array(counts[toxic][seen])],
                ["code", "toxic", "n"],
            )

    found = labelled.select("text", "toxic").mapInArrow(run, "code int, toxic int, n long")
    return found.groupBy("code", "toxic").agg(F.sum("n").alias("n"))


def kneser_ney(counts, shared):
    """Probability of each character after each context, from a table of counts.

    Contexts of full length use counts; shorter ones use in how many ways they
    were preceded.  The shortest use the counts of both classes.
    """
    import numpy as np

    found = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(1, ORDER + 1):
        own = counts if length > 1 else shared
        if length < ORDER:
            own = (own.reshape((-1,) + (SYMBOLS,) * length) > 0).sum(0)
        total = own.sum(-1, keepdims=True)
        kinds = (own > 0).sum(-1, keepdims=True)
        smoothed = (np.maximum(own - DISCOUNT, 0) + DISCOUNT * kinds * found) / np.maximum(total, 1)
        found = np.where(total > 0, smoothed, found)
    return found


def model(toxic, ordinary):
    """What :func:`gains` needs of the toxic and the ordinary counts.

    For both: probabilities after short contexts, and after long ones the
    discounted share of each character and the share left to short contexts.
    Then the toxic counts of long contexts, by character and in all.
    """
    import numpy as np

    shape, found = (SYMBOLS,) * ORDER, []
    short = [counts[:TABLE].reshape(shape) for counts in (toxic, ordinary)]
    for counts, own in zip((toxic, ordinary), short):
        seen = counts[TABLE:].reshape(-1, SYMBOLS)
        total = seen.sum(-1, keepdims=True)
        share = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)
        left = np.where(total > 0, DISCOUNT * (seen > 0).sum(-1, keepdims=True) / np.maximum(total, 1), 1)
        found += [kneser_ney(own, short[0] + short[1]), share, left]
    seen = toxic[TABLE:].reshape(-1, SYMBOLS)
    return [a.astype(np.float32).ravel() for a in (*found, seen, seen.sum(-1))]


def gains(codes, model):
    """Toxic over ordinary log-likelihood of each character.

    A difference is believed as far as the character was seen, or should have
    been seen, in toxic texts; chance differences of rare contexts nearly vanish.
    The first character of a word tells little but the language, and counts nothing.
    """
    import numpy as np

    short, long = codes[0], codes[1] - TABLE
    bucket = long // SYMBOLS
    toxic, ordinary = (share[long] + left[bucket] * lower[short] for lower, share, left in (model[:3], model[3:6]))
    seen = model[6][long] + model[7][bucket] * ordinary
    return np.where(short < SYMBOLS, 0, np.log(toxic / ordinary) * seen / (seen + DOUBT))


def evidence(text: str, model) -> float:
    """Log-likelihood by which a toxic text explains the words better, per word."""
    import numpy as np

    total, words = 0.0, 0
    for codes in contexts(text):
        ends = np.flatnonzero(codes[0] % SYMBOLS == 0)  # the space after a word belongs to it
        gain = np.add.reduceat(gains(codes, model), np.concatenate([[0], ends[:-1] + 1]))
        total += float(np.logaddexp(np.log(1 - TOXIC_WORDS), np.log(TOXIC_WORDS) + gain).sum())
        words += len(ends)
    return total / max(words, 1)


def step(value: float) -> int:
    """The calibration step of an amount of evidence; 0 is none."""
    import math

    return 0 if value <= 0 else min(STEPS - 1, max(1, STEPS - 8 + math.ceil(2 * math.log2(value))))


def evidence_steps(docs: DataFrame, shared: Broadcast, extra: str) -> DataFrame:
    """``extra`` (a long column) and the calibration ``step`` of every text, by a broadcast model."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            steps = [step(evidence(text.as_py() or "", shared.value)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(extra).cast(pa.int64()), pa.array(steps, pa.int32())], [extra, "step"])

    return docs.select("text", extra).mapInArrow(run, f"{extra} long, step int")


def calibrate(steps, toxic, total):
    """Probability of a toxic text for each step, never falling as evidence grows."""
    import numpy as np

    toxic_by, total_by = np.zeros(STEPS), np.zeros(STEPS)
    np.add.at(toxic_by, steps, toxic)
    np.add.at(total_by, steps, total)
    share = toxic_by.sum() / max(total_by.sum(), 1)
    pools = []  # neighbours that would fall are pooled
    for a, n in zip(toxic_by + share, total_by + 1):
        pools.append([a, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            a, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + a, pools[-1][1] + n, pools[-1][2] + k]
    return [float(a / n) for a, n, k in pools for _ in range(k)]


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from, with ``toxic`` 0 or 1; held-out documents and null labels are left out."""
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int"))
    texts = possibly_in(docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))), "doc_id", known)
    found = texts.where("filter_hit").drop("filter_hit").join(known.distinct().hint("shuffle_hash"), "doc_id")
    return stage(found, "labelled-texts")


def fit(docs: DataFrame, labels: DataFrame):
    """Learn the models and the calibration from all labelled texts.

    The calibration uses every labelled text with a model of the other half of
    them, so that no text is judged by its own counts.
    """
    import numpy as np

    spark = docs.sparkSession
    texts = labelled_texts(docs, labels).withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    tables = np.zeros((2, 2, 2 * TABLE), np.int64)
    for half in (0, 1):
        rows = count_contexts(texts.where(F.col("half") == half)).toArrow()  # at most 2**23 rows
        code, toxic, n = (column.to_numpy() for column in rows.columns)
        tables[half, toxic, code] = n
        del rows, code, toxic, n  # the driver holds one half at a time
    found = []
    for half in (0, 1):
        other = spark.sparkContext.broadcast(model(tables[1 - half, 1], tables[1 - half, 0]))
        own = texts.where(F.col("half") == half)
        steps = evidence_steps(own, other, "toxic").groupBy("step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        found += steps.collect()
        other.destroy()
    chance = calibrate([r.step for r in found], [r.toxic for r in found], [r.n for r in found])
    return model(tables[:, 1].sum(0), tables[:, 0].sum(0)), chance


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  A null text counts as empty and
    scores like a text without evidence.  Without any labels every score is 0.
    Repeated rows come back repeated.
    """
    learnt, chance = fit(docs, labels)
    learnt = docs.sparkSession.sparkContext.broadcast(learnt)
    scores = F.element_at(F.array(*map(F.lit, chance)), F.col("step") + 1)
    found = evidence_steps(docs, learnt, "doc_id").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scores.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
