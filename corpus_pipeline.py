"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with all their columns; the last returns packed sequences.  :func:`run` writes
every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import exact_dedup, language, packing, simhash_dedup, toxicity
from patronage.llm.queries import tokenizer_file
from patronage.llm.shared import lower_ascii, possibly_in, stage
from patronage.sources.tables import read_table

#: Words that each Python worker remembers and bytes that it encodes at a time while
#: packing; the sequences being written need memory too.
PACKING_MEMORY = {"table_pieces": 100_000, "block": 1 << 20}


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``.

    Documents that a fixed-size filter clears are passed on where they are; only
    the few others are joined.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # whatever the other columns are called
    checked = possibly_in(rows, "doc_id", dropped)
    clear = checked.where("not filter_hit").select("row.*")
    return clear.union(checked.where("filter_hit").join(dropped, "doc_id", "left_anti").select("row.*"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without a letter or without any known n-gram go."""
    found = stage(language.identify_language(docs), "languages")
    return without(docs, found.where("score = 0").select("doc_id"))


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are not predicted to be toxic."""
    found = stage(toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels")), "toxicity")
    return without(docs, found.where("predicted = 1").select("doc_id"))


def once(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with one row for each text of the ``doc_id`` values in ``repeated``."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    checked = possibly_in(rows, "doc_id", repeated)
    copies = checked.where("filter_hit").withColumn("same", lower_ascii(F.coalesce("row.text", F.lit(""))))
    return checked.where("not filter_hit").select("row.*").union(copies.dropDuplicates(["doc_id", "same"]).select("row.*"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the largest id, of each set of equal texts; of repeated rows, one."""
    found = exact_dedup.exact_duplicates(docs)
    repeated = found.where("doc_id = keep_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    return once(without(docs, found.where("doc_id <> keep_id").select("doc_id")), repeated)


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    found = stage(simhash_dedup.near_duplicates(docs), "near-duplicates")
    return without(docs, found.where("doc_id <> component_id").select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of all documents, with their ``ids``."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), **PACKING_MEMORY)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
