"""Reports over the review feed and its link to purchases, as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.keys import customer_key, key_issue, month_of
from patronage.functions.text import ENGLISH_STOP_WORDS, remove_words, tokens
from patronage.operators import purchases as P
from patronage.operators import reviews as R
from patronage.operators.audience import audience_overlap, monthly_audience
from patronage.session import stage
from patronage.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_feed")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists").where(F.col("list_name") == list_name).select("word")


def classified_feed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every review of the feed flagged by the exact token ``good``."""
    return R.classify_reviews(_feed(spark, data_dir), keep=keep)


def review_tokens_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase word tokens of every review."""
    return R.review_tokens(_feed(spark, data_dir))


def review_tokens_without_stop_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens with Spark's default English stop words removed."""
    return R.review_tokens(_feed(spark, data_dir), ENGLISH_STOP_WORDS)


def review_tokens_custom_stop_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens with the maintained stop-word list removed instead."""
    return R.review_tokens_dropping(_feed(spark, data_dir), _word_list(spark, data_dir, "stop"))


def review_keyword_list_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews holding any word of the maintained keyword list."""
    return R.keyword_list_flag(_feed(spark, data_dir), _word_list(spark, data_dir, "keyword"))


def review_score_per_cid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and positive reviews per raw customer key, plus the NULL-key row."""
    return R.score_per_cid(classified_feed(spark, data_dir))


def review_feed_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id: its first delivery and how often it was delivered."""
    return R.first_deliveries(_feed(spark, data_dir))


def review_token_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word across all reviews, and reviews holding it; stop words removed."""
    return R.token_counts(_feed(spark, data_dir))


def positive_review_share_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews received, positive ones and their share per delivery month."""
    classified = classified_feed(spark, data_dir, keep=("delivered_at",))
    return (
        classified.groupBy(month_of(F.col("delivered_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("long").alias("positive"))
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
    )


def cid_customer_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw review key with the customer id it reads as and whether that id bought anything."""
    per_cid = _feed(spark, data_dir).groupBy("cid").agg(F.count(F.lit(1)).alias("reviews"))
    buyers = P.known_customers(_lines(spark, data_dir)).withColumn("_buyer", F.lit(True))
    keyed = per_cid.withColumn("customer_id", customer_key(F.col("cid")))
    return keyed.join(buyers, "customer_id", "left").select(
        "cid", "customer_id", F.coalesce("_buyer", F.lit(False)).alias("has_purchases"), "reviews"
    )


def review_cid_issues_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows counted by the first problem of their customer key.

    Rows are first counted per raw key, so the join with the buyers sees one
    row per distinct key however many reviews a customer wrote.
    """
    buyers = P.known_customers(_lines(spark, data_dir)).withColumn("_buyer", F.lit(True))
    per_cid = (
        _feed(spark, data_dir).groupBy("cid").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("customer_id", customer_key(F.col("cid")))
    )
    tagged = per_cid.join(buyers, "customer_id", "left").withColumn(
        "issue", key_issue(F.col("cid"), F.col("_buyer"))
    )
    return tagged.groupBy("issue").agg(
        F.sum("_rows").cast("long").alias("reviews"), F.count("cid").alias("distinct_cids")
    )


def reviewers_without_purchases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who wrote reviews but never bought: reviews and positive ones per id."""
    classified = R.with_customer_key(classified_feed(spark, data_dir)).where(F.col("customer_id").isNotNull())
    per_id = classified.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("long").alias("positive")
    )
    return per_id.join(P.known_customers(_lines(spark, data_dir)), "customer_id", "left_anti")


def buyers_without_reviews_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought but never wrote a review: lines and amount per id."""
    lines = _lines(spark, data_dir).where(F.col("customer_id").isNotNull())
    per_id = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), P.summed_amount().alias("amount_spent")
    )
    reviewers = (
        _feed(spark, data_dir).select(customer_key(F.col("cid")).alias("customer_id"))
        .where(F.col("customer_id").isNotNull()).distinct()
    )
    return per_id.join(reviewers, "customer_id", "left_anti")


def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known customer combining purchase activity and reviews, keys normalized."""
    activity = P.purchase_activity(_lines(spark, data_dir))
    reviews = (
        R.with_customer_key(classified_feed(spark, data_dir)).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("long").alias("positive_reviews"))
    )
    return activity.join(reviews, "customer_id", "full_outer").select(
        F.col("customer_id").cast("int").alias("customer_id"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "amount_spent",
        "first_purchase",
        "last_purchase",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("positive_reviews", F.lit(0)).cast("long").alias("positive_reviews"),
    )


def keyword_rule_agreement_with_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the ``good`` rule against human labels."""
    first = R.first_deliveries(_feed(spark, data_dir))
    flagged = R.classify_reviews(first, keep=("review_id",))
    labels = read_table(spark, data_dir, "review_labels")
    pairs = labels.join(flagged, "review_id", "inner")
    agree = (F.col("positive_review") == F.col("positive")).cast("int")
    return pairs.agg(
        F.count(F.lit(1)).alias("labeled"),
        F.avg(agree).alias("accuracy"),
        F.avg(F.when(F.col("positive_review") == 1, F.col("positive").cast("double"))).alias("precision"),
        F.avg(F.when(F.col("positive") == 1, F.col("positive_review").cast("double"))).alias("recall"),
    )


# DuckDB statements stating the exact answer of the reports above, over the
# tables registered as views under their own names.  Tests compare the Spark
# jobs with them.

_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_TOKENS_SQL = "regexp_extract_all(lower(review_str), '[a-z0-9_]+')"
_FLAG_SQL = f"CASE WHEN list_contains({_TOKENS_SQL}, 'good') THEN 1 ELSE 0 END"
_CUSTOMER_KEY_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace(cid, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]+$', ''),"
    " '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(cid, '^\\s+|\\s+$', '', 'g'),"
    " '\\.[0-9]+$', '') AS INTEGER) END"
)

REVIEW_TOKENS_SQL = f"SELECT review_id, {_TOKENS_SQL} AS tokens FROM review_feed"

REVIEW_TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
SELECT review_id, list_filter({_TOKENS_SQL}, lambda t: NOT list_contains({_STOP_LIST_SQL}, t)) AS tokens
FROM review_feed
"""

REVIEW_TOKENS_CUSTOM_STOP_WORDS_SQL = f"""
WITH stops AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g'))) AS words
  FROM word_lists WHERE list_name = 'stop'
)
SELECT review_id, list_filter({_TOKENS_SQL}, lambda t: NOT list_contains(stops.words, t)) AS tokens
FROM review_feed, stops
"""

REVIEW_KEYWORD_LIST_FLAG_SQL = f"""
WITH kw AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g'))) AS words
  FROM word_lists WHERE list_name = 'keyword'
)
SELECT review_id, cid,
       CASE WHEN len(list_filter(list_filter({_TOKENS_SQL}, lambda t: NOT list_contains({_STOP_LIST_SQL}, t)),
                                 lambda t: list_contains(kw.words, t))) > 0 THEN 1 ELSE 0 END AS positive_review
FROM review_feed, kw
"""

REVIEW_SCORE_PER_CID_SQL = f"""
SELECT cid, COUNT(cid) AS review_count, CAST(SUM({_FLAG_SQL}) AS BIGINT) AS review_score
FROM review_feed GROUP BY cid
"""

REVIEW_FEED_DEDUP_SQL = """
SELECT review_id,
       arg_min_null(cid, (delivered_at, cid IS NOT NULL, cid, review_str IS NOT NULL, review_str)) AS cid,
       arg_min_null(review_str, (delivered_at, cid IS NOT NULL, cid, review_str IS NOT NULL, review_str)) AS review_str,
       MIN(delivered_at) AS delivered_at,
       COUNT(*) AS deliveries
FROM review_feed GROUP BY review_id
"""

REVIEW_TOKEN_COUNTS_SQL = f"""
WITH t AS (
  SELECT list_filter({_TOKENS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, x)) AS toks FROM review_feed
), every AS (SELECT unnest(toks) AS token FROM t),
   once AS (SELECT unnest(list_distinct(toks)) AS token FROM t)
SELECT e.token, e.occurrences, o.reviews
FROM (SELECT token, COUNT(*) AS occurrences FROM every GROUP BY 1) e
JOIN (SELECT token, COUNT(*) AS reviews FROM once GROUP BY 1) o USING (token)
"""

POSITIVE_REVIEW_SHARE_BY_MONTH_SQL = f"""
SELECT strftime(delivered_at, '%Y-%m') AS month, COUNT(*) AS reviews,
       CAST(SUM({_FLAG_SQL}) AS BIGINT) AS positive,
       SUM({_FLAG_SQL}) / COUNT(*) AS positive_share
FROM review_feed GROUP BY 1
"""

CID_CUSTOMER_MATCH_SQL = f"""
WITH c AS (SELECT cid, COUNT(*) AS reviews, {_CUSTOMER_KEY_SQL} AS customer_id FROM review_feed GROUP BY cid)
SELECT cid, customer_id,
       customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)
         AS has_purchases,
       reviews
FROM c
"""

REVIEWERS_WITHOUT_PURCHASES_SQL = f"""
SELECT {_CUSTOMER_KEY_SQL} AS customer_id, COUNT(*) AS reviews, CAST(SUM({_FLAG_SQL}) AS BIGINT) AS positive
FROM review_feed
WHERE {_CUSTOMER_KEY_SQL} IS NOT NULL
  AND {_CUSTOMER_KEY_SQL} NOT IN (SELECT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)
GROUP BY 1
"""

BUYERS_WITHOUT_REVIEWS_SQL = """
SELECT customer_id, COUNT(*) AS lines,
       SUM(CAST(quantity AS FLOAT) * CAST(CAST(unit_price AS DOUBLE) AS FLOAT)) AS amount_spent
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT k FROM (SELECT {key} AS k FROM review_feed) WHERE k IS NOT NULL)
GROUP BY customer_id
""".replace("{key}", _CUSTOMER_KEY_SQL)

CUSTOMER_PROFILE_SQL = f"""
WITH p AS (
  SELECT customer_id, COUNT(*) AS lines,
         SUM(CAST(quantity AS FLOAT) * CAST(CAST(unit_price AS DOUBLE) AS FLOAT)) AS amount_spent,
         MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT {_CUSTOMER_KEY_SQL} AS customer_id, COUNT(*) AS reviews, CAST(SUM({_FLAG_SQL}) AS BIGINT) AS positive_reviews
  FROM review_feed WHERE {_CUSTOMER_KEY_SQL} IS NOT NULL GROUP BY 1
)
SELECT COALESCE(p.customer_id, r.customer_id) AS customer_id, COALESCE(lines, 0) AS lines, amount_spent,
       first_purchase, last_purchase, COALESCE(reviews, 0) AS reviews, COALESCE(positive_reviews, 0) AS positive_reviews
FROM p FULL OUTER JOIN r ON p.customer_id = r.customer_id
"""

REVIEW_CID_ISSUES_SQL = f"""
WITH k AS (
  SELECT cid, regexp_replace(cid, '^\\s+|\\s+$', '', 'g') AS trimmed, {_CUSTOMER_KEY_SQL} AS customer_id
  FROM review_feed
), tagged AS (
  SELECT cid, CASE
    WHEN cid IS NULL THEN 'null'
    WHEN trimmed = '' THEN 'empty'
    WHEN customer_id IS NULL THEN 'non_numeric'
    WHEN trimmed <> cid THEN 'padded'
    WHEN regexp_matches(trimmed, '\\.[0-9]+$') THEN 'decimal_form'
    WHEN starts_with(regexp_replace(trimmed, '^[+-]', ''), '0') THEN 'leading_zeros'
    WHEN customer_id NOT IN (SELECT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL) THEN 'no_purchases'
    ELSE 'ok' END AS issue
  FROM k
)
SELECT issue, COUNT(*) AS reviews, COUNT(DISTINCT cid) AS distinct_cids FROM tagged GROUP BY issue
"""

KEYWORD_RULE_AGREEMENT_WITH_LABELS_SQL = f"""
WITH first AS (
  SELECT review_id, arg_min_null(review_str, (delivered_at, cid IS NOT NULL, cid, review_str IS NOT NULL, review_str)) AS review_str
  FROM review_feed GROUP BY review_id
), j AS (
  SELECT l.positive, {_FLAG_SQL} AS flag FROM review_labels l JOIN first f USING (review_id)
)
SELECT COUNT(*) AS labeled, AVG(CAST(flag = positive AS DOUBLE)) AS accuracy,
       AVG(CAST(positive AS DOUBLE)) FILTER (WHERE flag = 1) AS precision,
       AVG(CAST(flag AS DOUBLE)) FILTER (WHERE positive = 1) AS recall
FROM j
"""

CLASSIFIED_MOVIE_REVIEW_SQL = f"SELECT cid, {_FLAG_SQL} AS positive_review FROM review_feed"


def keyword_candidates_from_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, how often judges found the reviews containing it positive.

    Each judged review counts once, with the text of its first delivery.  Helps
    to decide which words belong on the keyword list.
    """
    judged = R.first_deliveries(_feed(spark, data_dir)).join(read_table(spark, data_dir, "review_labels"), "review_id")
    words = F.array_distinct(remove_words(tokens(F.col("review_str")), ENGLISH_STOP_WORDS))
    counts = judged.select(F.explode(words).alias("token"), "positive").groupBy("token").agg(
        F.count("*").alias("reviews"), F.sum("positive").cast("long").alias("positive_reviews")
    )
    keywords = R.clean_word_frame(_word_list(spark, data_dir, "keyword")).select(
        F.col("word").alias("token"), F.lit(True).alias("listed")
    )
    return counts.join(keywords, "token", "left").select(
        "token", "reviews", "positive_reviews", (F.col("positive_reviews") / F.col("reviews")).alias("positive_share"),
        F.coalesce("listed", F.lit(False)).alias("is_keyword"),
    )


KEYWORD_CANDIDATES_FROM_LABELS_SQL = f"""
WITH firsts AS (
  SELECT review_id,
         arg_min_null(review_str, (delivered_at, cid IS NOT NULL, cid, review_str IS NOT NULL, review_str)) AS review_str
  FROM review_feed GROUP BY review_id
), words AS (
  SELECT positive, unnest(list_distinct(list_filter({_TOKENS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, x)))) AS token
  FROM firsts JOIN review_labels USING (review_id)
)
SELECT token, COUNT(*) AS reviews, CAST(SUM(positive) AS BIGINT) AS positive_reviews,
       SUM(positive) / COUNT(*) AS positive_share,
       token IN (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) FROM word_lists WHERE list_name = 'keyword') AS is_keyword
FROM words GROUP BY token
"""


def buyer_reviewer_overlap_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, estimated numbers of customers who bought, reviewed, did both or either.

    The monthly summaries are stored first; the estimates come from them alone.
    """
    summaries = monthly_audience(read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "review_feed"))
    return audience_overlap(stage(summaries, "monthly-audience"), "month")


BUYER_REVIEWER_OVERLAP_BY_MONTH_SQL = """
WITH keyed AS (
    SELECT strftime(delivered_at, '%Y-%m') AS month, regexp_replace(regexp_replace(cid, '^\\s+|\\s+$', '', 'g'), '\\.[0-9]+$', '') AS core
    FROM review_feed
), buyers AS (
    SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month, customer_id AS id FROM invoice_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
), reviewers AS (
    SELECT DISTINCT month, TRY_CAST(core AS INT) AS id FROM keyed
    WHERE regexp_full_match(core, '[+-]?[0-9]+') AND TRY_CAST(core AS INT) IS NOT NULL
)
SELECT coalesce(b.month, r.month) AS month, count(b.id) AS buyers, count(r.id) AS reviewers,
       count(*) FILTER (b.id IS NOT NULL AND r.id IS NOT NULL) AS buyers_and_reviewers, count(*) AS buyers_or_reviewers
FROM buyers b FULL JOIN reviewers r ON b.month = r.month AND b.id = r.id GROUP BY 1
"""
