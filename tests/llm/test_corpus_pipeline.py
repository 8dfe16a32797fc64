"""The document pipeline, stage by stage.  Documents are made up."""

from __future__ import annotations

import corpus_pipeline as P


def test_stages_keep_clean_documents_and_all_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    body = " ".join(f"nter{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    extra = [(10**6, body, "en", "s", 1), (10**6 + 1, body.upper(), "en", "s", 1), (10**6 + 2, body + " end", "en", "s", 1), (10**6 + 3, "123", None, None, None)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    kept = {}
    for name, apply in P.STAGES[:-1]:
        docs = P.stage(apply(spark, docs, odd), "test-stage")
        assert docs.columns == columns
        kept[name] = {r[0] for r in docs.where("doc_id >= 1000000").select("doc_id").collect()}
    assert kept["language"] == kept["toxicity"] == {10**6, 10**6 + 1, 10**6 + 2}
    assert kept["exact duplicates"] == {10**6 + 1, 10**6 + 2}
    assert kept["near duplicates"] == {10**6 + 1}
    tokens = P.STAGES[-1][1](spark, docs, odd)
    assert tokens.select("doc_id").distinct().count() == docs.count()
    assert tokens.where("length(ids) <> 4 * length").isEmpty()  # whole ids, ready to train on


def test_columns_of_any_name_and_empty_tables_pass(spark, odd):
    docs = spark.createDataFrame([(1, "ein text", "de", 1), (2, None, None, 2)], "doc_id long, text string, lang string, filter_hit int")
    assert [r["doc_id"] for r in P.known_language(spark, docs, odd).collect()] == [1]
    for _, apply in P.STAGES:
        assert apply(spark, docs.where("false"), odd).count() == 0


def test_texts_in_an_unlearnt_script_have_no_known_language(spark, odd):
    rows = [(i, "ein kurzer text", "de") for i in range(8)] + [(8, "σκύλος και γάτα", None), (9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in P.known_language(spark, docs, odd).collect()} == set(range(8))


def test_a_row_given_many_times_is_kept_once(spark, odd):
    rows = [(1, "one Text")] * 3 + [(2, "another")] * 2 + [(3, "One text"), (4, None), (4, None), (5, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = P.distinct_texts(spark, docs, odd)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]
    assert sorted(r["doc_id"] for r in P.distinct_content(spark, kept, odd).collect()) == [2, 3, 4, 5]
