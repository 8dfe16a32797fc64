"""Learned review sentiment and customer segments.

Sentiment: a Spark ML pipeline (hashed word presence, multinomial naive Bayes) trained on human labels.  Training, scoring and
evaluation are distributed Spark jobs; the model is saved with Spark ML's
writer so that it can score later deliveries.

Segments: customers are placed by spend tier (cut at approximate spend
quantiles) and by review activity.  The two quantile cut points are the only
values taken to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.text import positive_flag, tokens
from patronage.operators import reviews as R
from patronage.plans.review_reports import customer_profile_report
from patronage.session import fresh_dir
from patronage.sources.tables import read_table

HOLDOUT_SHARE = 0.2
WORD_SLOTS = 1 << 18
# Small, because it is added for every slot, used or not.
SMOOTHING = 0.01


@dataclass
class SentimentResult:
    scores: DataFrame
    model_path: str
    metrics: dict[str, float]


def _with_words(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("words", F.coalesce(tokens(F.col("review_str")), F.array().cast("array<string>")))


def sentiment_pipeline() -> Pipeline:
    """Which words a review uses, fed to a multinomial naive Bayes classifier.

    Every word counts: it is hashed to one of ``WORD_SLOTS`` features, so no
    vocabulary is gathered.  The classifier fits in one distributed pass over
    per-class totals.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=SMOOTHING, modelType="multinomial"),
    ])


def train_sentiment(spark: SparkSession, feed: DataFrame, labels: DataFrame, model_path: str) -> SentimentResult:
    """Train on four fifths of the labels, report held-out accuracy, score every review.

    The held-out fifth is chosen by a hash of the review id and never trained on.  Every distinct review id gets one score, from the text
    of its first delivery; NULL or empty text is scored like any other.
    """
    first = _with_words(R.first_deliveries(feed))
    labeled = labels.join(first, "review_id", "inner").withColumn("label", F.col("positive").cast("double"))
    in_holdout = F.pmod(F.xxhash64("review_id"), F.lit(100)) < round(100 * HOLDOUT_SHARE)
    train, held_out = labeled.where(~in_holdout), labeled.where(in_holdout)
    model: PipelineModel = sentiment_pipeline().fit(train)
    model.write().overwrite().save(model_path)

    def predicted(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        return out.withColumn("positive_probability", vector_to_array("probability")[1]).withColumn(
            "predicted", (F.col("positive_probability") >= 0.5).cast("int")
        )

    check = predicted(held_out).withColumn("rule", positive_flag(F.col("review_str")))
    m = check.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("positive")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("rule") == F.col("positive")).cast("double")).alias("rule_accuracy"),
    ).first()
    metrics = {"held_out": float(m["n"]), "model_accuracy": m["model_accuracy"], "rule_accuracy": m["rule_accuracy"]}
    spark.createDataFrame([metrics]).write.mode("overwrite").json(f"{model_path}_metrics")
    scores = predicted(first).select("review_id", "positive_probability", "predicted")
    return SentimentResult(scores, model_path, metrics)


def review_sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn sentiment from the labels and score every distinct review."""
    result = train_sentiment(
        spark, read_table(spark, data_dir, "review_feed"), read_table(spark, data_dir, "review_labels"),
        fresh_dir(spark, "sentiment-model"),
    )
    return result.scores


# Segments -------------------------------------------------------------------------------------

SPEND_CUTS = (0.5, 0.9)


def customer_segments(profile: DataFrame) -> DataFrame:
    """Place each customer by spend tier and review activity.

    spend tier: ``none`` (no or non-positive spend), ``low``, ``mid``, ``top``
    cut at the approximate median and 90th percentile of positive spend;
    review activity: ``silent`` (no reviews), ``fan`` (at least half of the
    reviews positive) or ``critic``.
    """
    spend = F.col("amount_spent")
    cuts = profile.where(spend > 0).agg(F.percentile_approx(spend, list(SPEND_CUTS), 10_000).alias("q")).first()["q"]
    mid, top = (cuts or [None, None])
    tier = F.when(spend.isNull() | (spend <= 0), F.lit("none"))
    if top is not None:
        tier = tier.when(spend >= F.lit(top), F.lit("top")).when(spend >= F.lit(mid), F.lit("mid"))
    tier = tier.otherwise(F.lit("low"))
    share = F.col("positive_reviews") / F.col("reviews")
    activity = (
        F.when(F.col("reviews") == 0, F.lit("silent"))
        .when(share >= 0.5, F.lit("fan"))
        .otherwise(F.lit("critic"))
    )
    return profile.select(
        "customer_id", "lines", "amount_spent", "reviews", "positive_reviews",
        tier.alias("spend_tier"), activity.alias("review_activity"),
    ).withColumn("segment", F.concat_ws("_", "spend_tier", "review_activity"))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavior segment of every known customer."""
    return customer_segments(customer_profile_report(spark, data_dir))


def sentiment_by_customer(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Per customer: distinct reviews, and how many the model and the ``good`` rule call positive.

    Each vendor review counts once (its first delivery) and belongs to the
    customer its key reads as; reviews whose key reads as no id are left out.
    """
    from patronage.functions.keys import customer_key

    first = R.first_deliveries(feed).select(
        "review_id", customer_key(F.col("cid")).alias("customer_id"),
        positive_flag(F.col("review_str")).alias("rule_positive"),
    ).where(F.col("customer_id").isNotNull())
    joined = first.join(scores.select("review_id", "predicted"), "review_id")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("predicted").cast("long").alias("model_positive"),
        F.sum("rule_positive").cast("long").alias("rule_positive"),
    ).withColumn("model_share", F.col("model_positive") / F.col("reviews")).withColumn(
        "rule_share", F.col("rule_positive") / F.col("reviews")
    )


def review_sentiment_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned sentiment per customer next to the keyword rule's view of the same reviews."""
    feed = read_table(spark, data_dir, "review_feed")
    result = train_sentiment(spark, feed, read_table(spark, data_dir, "review_labels"),
                             fresh_dir(spark, "sentiment-model"))
    return sentiment_by_customer(result.scores, feed)
