"""The training-data operators over the tables of a data folder.

Each function takes ``(spark, data_dir)``, applies one operator to its whole
table and returns the operator's result, with digests in place of long values.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import alignment, bpe, exact_dedup, language, main_text, maxscore, packing, simhash_dedup
from patronage.llm import substring_dedup, token_files, toxicity
from patronage.session import fresh_dir
from patronage.sources.tables import read_table

#: What :func:`exact_duplicate_decisions` returns.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY folded) AS keep_id,
       count(*) OVER (PARTITION BY folded) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY folded) AS kept,
       sha256(folded) AS text_sha256
FROM texts
"""

#: What :func:`embedding_neighbours` returns.
EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(CAST(q.v AS DOUBLE[]), CAST(c.v AS DOUBLE[])) AS BIGINT) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.duplicate_decisions(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with similar fingerprints."""
    return simhash_dedup.fingerprint_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences without padding."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.packing_digests(pieces)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those with a known one."""
    return language.identify_language(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = maxscore.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return maxscore.top_k(vectors, F.col("vec_id") % 100 == 0).withColumn("rank", F.col("rank").cast("int"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.alignment_report(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one holds."""
    kept = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
