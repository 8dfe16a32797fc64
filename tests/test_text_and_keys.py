"""Tokens, stop words, the keyword flag and customer keys on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from patronage.functions.keys import customer_key, key_issue, line_amount
from patronage.functions.text import ENGLISH_STOP_WORDS, positive_flag, remove_stop_words, tokens
from patronage.operators.reviews import classify_reviews

TEXT_CASES = [
    ("GOOD!", ["good"], ["good"], 1),
    ("not good", ["not", "good"], ["good"], 1),
    ("good good", ["good", "good"], ["good", "good"], 1),
    ("good's", ["good", "s"], ["good"], 1),
    ("goodé", ["good"], ["good"], 1),
    ("feel-good<br />film", ["feel", "good", "br", "film"], ["feel", "good", "br", "film"], 1),
    ("goodness", ["goodness"], ["goodness"], 0),
    ("good_movie", ["good_movie"], ["good_movie"], 0),
    ("good2", ["good2"], ["good2"], 0),
    ("This isn't a bad film", ["this", "isn", "t", "a", "bad", "film"], ["isn", "bad", "film"], 0),
    ("!!!", [], [], 0),
    ("", [], [], 0),
    (None, None, None, 0),
]


def test_default_stop_words_are_sparks(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert "not" in ENGLISH_STOP_WORDS and "good" not in ENGLISH_STOP_WORDS


def test_text_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TEXT_CASES], "text string")
    rows = df.select(
        tokens(F.col("text")).alias("t"),
        remove_stop_words(tokens(F.col("text"))).alias("s"),
        positive_flag(F.col("text")).alias("f"),
    ).collect()
    for (text, toks, kept, flag), row in zip(TEXT_CASES, rows):
        assert row["t"] == toks, text
        assert row["s"] == kept, text
        assert row["f"] == flag, text


def test_tokens_match_spark_ml_on_generated_text(spark):
    # Random strings mixing ASCII, punctuation, accents, CJK and emoji, made up for the test.
    import random

    rng = random.Random(7)
    alphabet = "abcXYZ019_ '-.,!<>/\nàéÉßİ中文😀\t\"K"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "review_str string")
    ml = RegexTokenizer(inputCol="review_str", outputCol="ml", pattern="\\W")
    remover = StopWordsRemover(inputCol="ml", outputCol="ml_clean")
    out = remover.transform(ml.transform(df)).select(
        "ml", "ml_clean", tokens(F.col("review_str")).alias("mine"),
        remove_stop_words(tokens(F.col("review_str"))).alias("mine_clean"),
    ).collect()
    for r in out:
        assert r["mine"] == [t for t in r["ml"] if t], r
        assert r["mine_clean"] == [t for t in r["ml_clean"] if t], r


def test_classification_keeps_every_row_and_rejects_stop_keywords(spark):
    df = spark.createDataFrame([("1", "good"), ("1", "good"), (None, None), ("x", "bad")], "cid string, review_str string")
    out = classify_reviews(df)
    assert out.count() == 4
    assert sorted(r["positive_review"] for r in out.collect()) == [0, 0, 1, 1]
    with pytest.raises(ValueError):
        classify_reviews(df, keywords=("not",))


KEY_CASES = [
    ("7", 7), (" 7", 7), ("7 ", 7), ("007", 7), ("7.0", 7), ("7.", None), ("+7", 7), ("-7", -7),
    ("\t7\n", 7), ("abc", None), ("", None), ("   ", None), (".5", None), (None, None),
    ("99999999999", None), ("1e3", None), ("7.0.0", None),
]


def test_customer_key_cases(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEY_CASES], "cid string")
    got = [r[0] for r in df.select(customer_key(F.col("cid"))).collect()]
    assert got == [v for _, v in KEY_CASES]


def test_key_issue_order(spark):
    rows = [(None, False), ("", False), ("abc", False), (" 12", True), ("12.0", True), ("012", True),
            ("13", False), ("12", True)]
    df = spark.createDataFrame(rows, "cid string, buyer boolean")
    got = [r[0] for r in df.select(key_issue(F.col("cid"), F.col("buyer"))).collect()]
    assert got == ["null", "empty", "non_numeric", "padded", "decimal_form", "leading_zeros", "no_purchases", "ok"]


def test_line_amount_is_float32_product(spark):
    df = spark.createDataFrame([(6, "2.550"), (-2, "1.250"), (None, "1.000"), (3, None), (4, "0.000")],
                               "q int, p string").select("q", F.col("p").cast("decimal(8,3)").alias("p"))
    got = [r[0] for r in df.select(line_amount(F.col("q"), F.col("p")).cast("double")).collect()]
    assert got[0] == pytest.approx(15.299999237060547, abs=0)
    assert got[1] == -2.5 and got[2] is None and got[3] is None and got[4] == 0.0


def test_word_lists_of_any_size_work(spark):
    from patronage.operators import reviews as R

    feed = spark.createDataFrame(
        [(1, "a", "The cat and THE dog"), (2, "b", None), (3, "c", ""), (4, "d", "and and cat"), (4, "d", "and and cat")],
        "review_id long, cid string, review_str string",
    )
    few = spark.createDataFrame([(" the",), ("AND ",), ("",), ("and",)], "word string")
    many = few.union(spark.range(120_000).selectExpr("concat('word', id)"))
    for words in (few, many):
        got = sorted((r["review_id"], r["tokens"]) for r in R.review_tokens_dropping(feed, words).collect() if r["review_id"] != 2)
        assert got == [(1, ["cat", "dog"]), (3, []), (4, ["cat"]), (4, ["cat"])]
        assert R.review_tokens_dropping(feed, words).where("review_id = 2").first()["tokens"] is None
    keywords = many.union(spark.createDataFrame([(" Dog",)], "word string"))
    flags = sorted((r["review_id"], r["positive_review"]) for r in R.keyword_list_flag(feed, keywords).collect())
    assert flags == [(1, 1), (2, 0), (3, 0), (4, 0), (4, 0)]  # "and" and "the" are stop words


def test_a_final_dot_without_digits_is_no_number(spark):
    df = spark.createDataFrame([("7.",), ("7.0",), ("7",)], "cid string")
    assert [r[0] for r in df.select(customer_key(F.col("cid"))).collect()] == [None, 7, 7]


def test_word_lists_fit_reviews_that_were_shuffled(spark):
    """Rows keep their own tokens and flags, whatever order a shuffle gives them."""
    from patronage.operators.reviews import keyword_list_flag, review_tokens_dropping

    rows = [(i, f"c{i}", f"word{i} the {'good' if i % 3 == 0 else 'fair'}") for i in range(3000)]
    feed = spark.createDataFrame(rows, "review_id long, cid string, review_str string")
    words = spark.createDataFrame([("the",)], "word string")
    keywords = spark.createDataFrame([("good",)], "word string")
    for shuffled in (feed.repartition(7), feed.groupBy("review_id", "cid").agg({"review_str": "max"}).toDF("review_id", "cid", "review_str")):
        found = {r.review_id: r.tokens for r in review_tokens_dropping(shuffled, words).collect()}
        assert found == {i: [f"word{i}", text.split()[2]] for i, _, text in rows}
        flags = {r.review_id: r.positive_review for r in keyword_list_flag(shuffled, keywords).collect()}
        assert flags == {i: int(i % 3 == 0) for i, *_ in rows}
