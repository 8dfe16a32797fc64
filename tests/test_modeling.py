"""The learned sentiment model and the customer segments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from patronage.plans import modeling as MOD
from patronage.plans.review_reports import customer_profile_report
from patronage.sources.tables import read_table


def test_model_beats_the_rule_on_held_out_labels(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "review_feed")
    result = MOD.train_sentiment(spark, feed, read_table(spark, sf001, "review_labels"), str(tmp_path / "model"))
    assert result.metrics["held_out"] > 0
    assert result.metrics["model_accuracy"] >= 0.80
    assert result.metrics["model_accuracy"] >= result.metrics["rule_accuracy"]
    scores = result.scores
    assert scores.count() == feed.select("review_id").distinct().count()
    assert scores.where("positive_probability < 0 OR positive_probability > 1").count() == 0
    assert scores.where("(positive_probability >= 0.5) != (predicted = 1)").count() == 0
    assert PipelineModel.load(result.model_path) is not None


def test_every_profiled_customer_gets_one_segment(spark, sf001):
    profile = customer_profile_report(spark, sf001)
    seg = MOD.customer_segments(profile)
    assert seg.count() == profile.count() == seg.select("customer_id").distinct().count()
    tiers = {r[0] for r in seg.select("spend_tier").distinct().collect()}
    assert tiers <= {"none", "low", "mid", "top"}
    assert seg.where("reviews = 0 AND review_activity != 'silent'").count() == 0
    assert seg.where("amount_spent IS NULL AND spend_tier != 'none'").count() == 0


def test_sentiment_by_customer_counts_each_review_once(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from patronage.functions.keys import customer_key

    feed = read_table(spark, sf001, "review_feed")
    result = MOD.train_sentiment(spark, feed, read_table(spark, sf001, "review_labels"), str(tmp_path / "m"))
    out = MOD.sentiment_by_customer(result.scores, feed)
    keyed = feed.dropDuplicates(["review_id"]).select(customer_key(F.col("cid")).alias("c")).where("c IS NOT NULL")
    assert out.agg(F.sum("reviews")).first()[0] == keyed.count()
    assert out.where("model_share < 0 OR model_share > 1 OR rule_share < 0 OR rule_share > 1").count() == 0
    assert out.select("customer_id").distinct().count() == out.count()


def test_repurchase_model_beats_the_overall_share_and_never_sees_later_rows(spark, sf001):
    from patronage.plans.repurchase import DEFAULT_CUTOFF, repurchase_scores

    lines = read_table(spark, sf001, "invoice_lines")
    scores = repurchase_scores(lines)
    error = F.avg((F.col("repurchase_probability") - F.col("bought_again")) ** 2)
    n, share, mean_error = scores.agg(F.count("*"), F.avg("bought_again"), error).first()
    assert n == scores.select("customer_id").distinct().count() >= 300
    assert mean_error < 0.97 * share * (1 - share)
    earlier = repurchase_scores(lines.where(F.col("invoice_date") < F.lit(DEFAULT_CUTOFF).cast("timestamp_ntz")))
    pairs = scores.join(earlier.withColumnRenamed("repurchase_probability", "again"), "customer_id")
    gap = pairs.agg(F.count("*"), F.max(F.abs(F.col("again") - F.col("repurchase_probability")))).first()
    assert gap[0] == n and gap[1] < 1e-6


def test_repurchase_model_without_history(spark):
    from patronage.plans.repurchase import repurchase_scores
    from patronage.schemas import PURCHASE

    assert repurchase_scores(spark.createDataFrame([], PURCHASE)).count() == 0
