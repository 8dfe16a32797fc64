"""Language, toxicity and URL filters.  Texts, labels, pages and lists are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np

from patronage.llm import language, toxicity
from patronage.llm.url_filter import filter_urls, host

WORDS = {"aa": "kalo miru tebo sani rulo dako pemi lotu", "bb": "strongk blitz ghroff zwerg knapst schrumm pflack drutz"}


def made_up_texts(draw, lang, n):
    return [" ".join(draw.choices(WORDS[lang].split(), k=draw.randint(5, 60))) for _ in range(n)]


def test_language_is_told_on_held_out_documents(spark):
    draw = random.Random(1)
    rows = [(lang, text) for lang in WORDS for text in made_up_texts(draw, lang, 60)]
    rows += [(None, "kalo miru"), ("aa", None), ("aa", ""), ("bb", "123 !?")]
    docs = spark.createDataFrame([(i, t, lang, 1.0) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in language.identify_language(docs).collect()}
    assert sum(r["held_out"] for r in got.values()) > 10
    assert all(got[i]["lang_pred"] == lang for i, (lang, _) in enumerate(rows[:120]))
    assert got[120]["lang_pred"] == "aa"
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (121, 122, 123)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    unlearnt = language.identify_language(docs.withColumn("lang", docs.lang.substr(9, 1)).where("false"))
    assert unlearnt.count() == 0


def test_ngrams_of_long_texts_are_counted_in_blocks(monkeypatch):
    text = "Ab cde, é x" * 30
    whole = dict(zip(*(a.tolist() for a in language.ngram_counts(text))))
    cleaned = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    cleaned = " ".join(cleaned.split(" ")).replace("  ", " ")
    grams = Counter(cleaned[i : i + n] for n in (1, 2, 3) for i in range(len(cleaned) - n + 1))
    plain = {g: n for g, n in grams.items() if g.strip() and " " not in g[1:-1]}
    code = lambda g: sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g))
    assert whole == {code(g): n for g, n in plain.items()}


def labelled(spark, n=400):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        words = made_up_texts(draw, "aa", 1)[0].split()
        toxic = i % 5 == 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["xqzzarg", "vvukk", "wyxxor"])
        rows.append((i, " ".join(words), 7))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (n, None, 0), (n + 1, "", 0)], "doc_id long, text string, toxic int")
    return docs, spark.createDataFrame([*labels, (3, None)], "doc_id long, toxic int")


def test_toxic_texts_are_found_among_held_out_documents(spark):
    docs, labels = labelled(spark)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [i for i in range(400) if got[i]["held_out"]]
    assert len(held) > 50
    right = [got[i]["predicted"] == (i % 5 == 0) for i in held]
    assert np.mean(right) > 0.95
    assert got[400]["score"] == got[401]["score"] < 0.3
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())


def test_toxicity_without_labels_or_documents(spark):
    docs, labels = labelled(spark, 5)
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0


def test_words_that_clean_texts_use_more_rarely_tell_toxic_texts(spark):
    draw = random.Random(4)
    parts = "ka lo mi ru te bo sa ni da ko pe mi lu tu gé".split()
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        words = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(200)]
        for n in range(200):
            if draw.random() < (0.04 if toxic else 0.001):
                words[n] = "gébosa" + words[n]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).where("held_out").collect()
    assert np.mean([r["predicted"] for r in got if r["doc_id"] % 6 == 0]) > 0.9
    assert np.mean([r["predicted"] for r in got if r["doc_id"] % 6]) < 0.05


def test_blocks_of_a_text_give_the_same_contexts(monkeypatch):
    text = "some words, Größe and more " * 20
    model = toxicity.model(*np.random.default_rng(1).poisson(3, (2, 2 * toxicity.TABLE)))
    codes, whole = np.hstack([*toxicity.contexts(text)]), toxicity.evidence(text, model)
    monkeypatch.setattr(toxicity, "BLOCK", 40)
    assert np.array_equal(codes, np.hstack([*toxicity.contexts(text)]))
    assert np.isclose(whole, toxicity.evidence(text, model))


def test_words_of_any_script_differ():
    for one, other in (("собака", "машина"), ("σκύλος", "πόλεμο"), ("كلب", "بيت"), ("犬猫", "山川"), ("𠀀𠀁", "𠀂𠀃")):
        assert not np.array_equal(*(np.hstack([*toxicity.contexts(word)]) for word in (one, other)))
    assert np.array_equal(*(np.hstack([*toxicity.contexts(word)]) for word in ("Собака", "собака!")))


def test_probabilities_of_a_context_add_up():
    draw = np.random.default_rng(1)
    counts = draw.poisson(0.02, (toxicity.SYMBOLS,) * toxicity.ORDER)
    assert np.allclose(toxicity.kneser_ney(counts, counts).sum(-1), 1)


def test_captures_are_judged_by_the_list_at_their_time(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    entries = [
        ("bad.com", True, day(5)), ("bad.com", False, day(10)), ("bad.com", True, day(10)), ("bad.com", False, day(20)),
        ("OK.bad.com", False, day(1)), ("x.org", True, None), (None, True, day(1)), ("com", None, day(1)),
    ]
    captures = [
        ("http://bad.com/", day(4)), ("http://bad.com/", day(5)), ("https://a.b.BAD.com:80/x?y", day(15)), ("http://bad.com", day(20)),
        ("http://ok.bad.com/", day(15)), ("http://notbad.com/", day(15)), ("http://x.org/", day(15)), (None, day(15)),
        ("no url", day(15)), ("http://bad.com/", None), ("http://bad.com/", day(5)),
    ]
    got = filter_urls(
        spark.createDataFrame([(i, *c, "own") for i, c in enumerate(captures)], "id int, url string, fetched_at timestamp, blocked string"),
        spark.createDataFrame(entries, "host string, blocked boolean, listed_at timestamp"),
    )
    assert got.columns == ["id", "url", "fetched_at", "url_host", "blocked", "blocked_by"]
    assert sorted(r["id"] for r in got.where("blocked").collect()) == [1, 2, 10]
    assert got.count() == len(captures) and {r["blocked_by"] for r in got.where("blocked").collect()} == {"bad.com"}
    assert spark.sql("SELECT 'http://me@Host.com.:8/a' AS u").select(host("u")).first()[0] == "host.com"


def test_a_long_history_of_entries_matches_brute_force(spark):
    rng = random.Random(5)
    moment = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 700))
    hosts = ["site.com", "news.site.com", "a.news.site.com", "other.org"]
    entries = [(rng.choice(hosts), rng.random() < 0.5, moment()) for _ in range(300)]
    captures = [(i, rng.choice(hosts), moment()) for i in range(400)]
    captures += [(400, "other.org", dt.datetime(2022, 3, 1)), (401, "site.com", dt.datetime(2030, 1, 1))]

    def verdict(name, at):
        while name:
            known = [(when, blocked) for listed, blocked, when in entries if listed == name and when <= at]
            if known:
                return max(known)[1]
            name = name.partition(".")[2]
        return False

    got = filter_urls(
        spark.createDataFrame([(i, f"http://{name}/x", at) for i, name, at in captures], "id int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, blocked boolean, listed_at timestamp"),
    )
    assert {r["id"]: r["blocked"] for r in got.collect()} == {i: verdict(name, at) for i, name, at in captures}
