"""Operators over the vendor's review feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.keys import customer_key, strip_space
from patronage.functions.text import (
    DEFAULT_KEYWORD,
    ENGLISH_STOP_WORDS,
    contains_any,
    normalize_words,
    remove_words,
    to_flag,
    tokens,
)
from patronage.session import stage


def classify_reviews(
    reviews: DataFrame,
    *,
    key: str = "cid",
    text: str = "review_str",
    keywords: Iterable[str] = (DEFAULT_KEYWORD,),
    stop_words: Iterable[str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Flag every review 1 when a token equals a keyword, else 0; no row is dropped.

    The text is tokenized, stop words are removed (Spark's English list when
    ``stop_words`` is None) and the flag tests the remaining tokens.  A keyword
    that is itself a stop word could never match, so it is rejected.  NULL
    text is flagged 0 and the row is kept.  This is a single projection: no
    shuffle and no Python.
    """
    words = normalize_words(keywords)
    stops = normalize_words(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    blocked = sorted(set(words) & set(stops))
    if blocked:
        raise ValueError(f"keywords on the stop-word list can never match: {blocked}")
    cleaned = remove_words(tokens(F.col(text)), stops)
    return reviews.select(
        *keep, F.col(key).alias("cid"), to_flag(contains_any(cleaned, words)).alias("positive_review")
    )


def review_tokens(feed: DataFrame, stop_words: Iterable[str] | None = ()) -> DataFrame:
    """Tokens of each review, optionally without a stop-word list, order and repeats kept."""
    toks = tokens(F.col("review_str"))
    if stop_words:
        toks = remove_words(toks, stop_words)
    return feed.select("review_id", toks.alias("tokens"))


def clean_word_frame(words: DataFrame) -> DataFrame:
    """The first column as distinct trimmed, lowercased, non-empty words named ``word``."""
    cleaned = F.lower(strip_space(F.col(words.columns[0])))
    return words.select(cleaned.alias("word")).where(F.col("word") != "").distinct()


def numbered(rows: DataFrame) -> DataFrame:
    """Rows with a ``_row`` number, staged: computed twice, a shuffled input would be numbered differently."""
    return stage(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-reviews")


def review_tokens_dropping(feed: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens of each review minus the words of a one-column word DataFrame, order and repeats kept.

    The list may have any size: tokens are exploded, anti-joined with it and
    put together again.  Spark broadcasts a short list and splits frequent
    words otherwise.  Regrouping gathers one review's tokens at a time.
    """
    rows = numbered(feed.select("review_id", "review_str"))
    exploded = rows.select("_row", F.posexplode(tokens(F.col("review_str"))).alias("_pos", "word"))
    kept = exploded.join(clean_word_frame(words), "word", "left_anti")
    regrouped = kept.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "word"))), lambda s: s["word"]).alias("_kept")
    )
    none_left = F.when(F.col("review_str").isNotNull(), F.array().cast("array<string>"))
    return rows.join(regrouped, "_row", "left").select("review_id", F.coalesce("_kept", none_left).alias("tokens"))


def keyword_list_flag(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Flag reviews containing any word of a one-column keyword DataFrame of any size.

    Keywords that are stop words never match.
    """
    rows = numbered(feed.select("review_id", "cid", "review_str"))
    cleaned = F.array_distinct(remove_words(tokens(F.col("review_str")), ENGLISH_STOP_WORDS))
    found = rows.select("_row", F.explode(cleaned).alias("word")).join(clean_word_frame(keywords), "word", "left_semi")
    flagged = rows.join(found.select("_row").distinct().withColumn("_found", F.lit(True)), "_row", "left")
    return flagged.select("review_id", "cid", to_flag(F.col("_found")).alias("positive_review"))


def score_per_cid(classified: DataFrame, key: str = "cid") -> DataFrame:
    """Per raw key: reviews with a non-NULL key, and the number flagged positive.

    The NULL key forms one group whose count is 0 while its score still sums.
    """
    return classified.groupBy(key).agg(
        F.count(key).alias("review_count"),
        F.sum("positive_review").cast("long").alias("review_score"),
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per review id: its earliest delivery, and how many deliveries it had.

    Ties on the time go to the smallest cid, then the smallest text, NULL
    first.  ``min`` over a struct is an ordinary partial aggregate, so a
    review re-delivered many times never gathers its rows in one place.
    """
    best = F.min(F.struct("delivered_at", "cid", "review_str"))
    return (
        feed.groupBy("review_id")
        .agg(best.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "review_id",
            F.col("_first.cid").alias("cid"),
            F.col("_first.review_str").alias("review_str"),
            F.col("_first.delivered_at").alias("delivered_at"),
            "deliveries",
        )
    )


def token_counts(feed: DataFrame) -> DataFrame:
    """Occurrences of each token and the number of reviews holding it, stop words removed.

    Each review is tokenized once and contributes ``(token, 1, 0)`` per token
    and ``(token, 0, 1)`` per distinct token; one aggregation sums both, with
    partial sums before the single shuffle, so frequent words stay cheap.
    """
    toks = remove_words(tokens(F.col("review_str")), ENGLISH_STOP_WORDS)

    def tagged(words, occurrence: int, review: int):
        return F.transform(words, lambda w: F.struct(
            w.alias("token"), F.lit(occurrence).alias("o"), F.lit(review).alias("r")))

    base = feed.select(toks.alias("t"))
    pairs = base.select(F.inline(F.concat(tagged(F.col("t"), 1, 0), tagged(F.array_distinct("t"), 0, 1))))
    return pairs.groupBy("token").agg(
        F.sum("o").cast("long").alias("occurrences"), F.sum("r").cast("long").alias("reviews")
    )


def with_customer_key(reviews: DataFrame, raw: str = "cid") -> DataFrame:
    """Add ``customer_id``, the raw key read as a purchase customer id."""
    return reviews.withColumn("customer_id", customer_key(F.col(raw)))
