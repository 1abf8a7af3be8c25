"""Enrichment jobs compared with their reference SQL, and properties of the models."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchlens.operators import sentiment, topic_model, topics
from branchlens.plans import enrich
from tests.oracle import assert_same

CASES = [
    (enrich.fit_language_model, enrich.FIT_LANGUAGE_MODEL_SQL),
    (enrich.detect_review_language, enrich.DETECT_REVIEW_LANGUAGE_SQL),
    (enrich.language_model_holdout_accuracy, enrich.LANGUAGE_MODEL_HOLDOUT_ACCURACY_SQL),
    (enrich.tokenize_comments, enrich.TOKENIZE_COMMENTS_SQL),
    (enrich.build_vocabulary, enrich.BUILD_VOCABULARY_SQL),
    (enrich.bag_of_words, enrich.BAG_OF_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_holdout_accuracy_is_high(spark, sf01):
    rows = enrich.language_model_holdout_accuracy(spark, sf01).collect()
    correct = sum(r["correct"] for r in rows)
    total = sum(r["samples"] for r in rows)
    assert correct / total >= 0.9


def test_sentiment_rules(spark):
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("slow", -1.4)], "token string, valence double")
    # Made-up review texts for the test.
    df = spark.createDataFrame([
        (1, "good"), (2, "not good"), (3, "very good"), (4, "good!!"), (5, "GOOD service here"),
        (6, "slow but good"), (7, ""), (8, None), (9, "nothing to report"),
    ], "id long, commentaire string")
    got = {r["id"]: (r["score"], r["sentiment"]) for r in sentiment.score_sentiment(df, lexicon).collect()}
    assert got[1][1] == "Positive"
    assert got[2][1] == "Negative"
    assert got[3][0] > got[1][0]
    assert got[4][0] > got[1][0]
    assert got[5][0] > got[1][0]
    assert got[6][1] == "Positive"
    assert got[7] == (0.0, "Neutral") and got[8] == (0.0, "Neutral") and got[9] == (0.0, "Neutral")
    assert all(-1 <= s <= 1 for s, _ in got.values())


def test_topics_separate_planted_vocabularies(spark):
    # Two made-up vocabularies, one per planted topic.
    a = ["guichet carte retrait distributeur argent"] * 30
    b = ["attente queue lenteur heure file"] * 30
    rows = [(i, t) for i, t in enumerate(a + b)] + [(1000, ""), (1001, None)]
    df = spark.createDataFrame(rows, "id long, commentaire string")
    run = enrich.TopicRun(df, k=2, passes=20, seed=42)
    dom = {r["id"]: r["topic"] for r in run.dominant().collect()}
    assert len({dom[i] for i in range(30)}) == 1
    assert len({dom[i] for i in range(30, 60)}) == 1
    assert dom[0] != dom[30]
    assert dom[1000] == dom[1001] == "Inconnu"
    mixtures = run.mixtures().where(F.col("id") < 60).collect()
    assert all(abs(sum(r["topic_mixture"]) - 1) < 1e-6 for r in mixtures)
    terms = {r["term"] for r in run.top_terms(3).collect()}
    assert run.top_terms(3).count() == 6 and terms <= set((a[0] + " " + b[0]).split())


def test_every_word_counts_in_topics(spark):
    # Far more distinct words than features: none may be left out.
    df = spark.createDataFrame([(n, [f"w{n}-{i}" for i in range(50)]) for n in range(40)], "id long, tokens array<string>")
    values = F.unwrap_udt("features")["values"]
    counts = topics.term_vectors(df, features=64)[0].select(F.aggregate(values, F.lit(0.0), lambda a, x: a + x).alias("n"))
    assert {r["n"] for r in counts.collect()} == {50.0}


def test_dominant_topic_ties_and_zeros(spark):
    df = spark.createDataFrame([(1, [0.4, 0.4, 0.2]), (2, [0.0, 0.0]), (3, [0.1, 0.9])],
                               "id long, topic_mixture array<double>")
    got = {r["id"]: r["topic"] for r in topics.dominant_topic(df).collect()}
    assert got == {1: "Topic 0", 2: "Inconnu", 3: "Topic 1"}


def test_topic_names_follow_their_reviews(spark):
    # Topic 0 became Topic 2 but for one review; Topic 1 was split into Topics 0 and 1.
    last = ["Topic 0"] * 4 + ["Topic 1"] * 6 + ["Inconnu"]
    refitted = ["Topic 2"] * 3 + ["Topic 0"] * 5 + ["Topic 1"] * 2 + ["Topic 3"]
    tables = [spark.createDataFrame(list(enumerate(t)), "id long, topic string") for t in (last, refitted)]
    names = spark.createDataFrame([("Topic 0", "fees"), ("Topic 1", "queues"), ("Topic 4", "unused")], "topic string, name string")
    found = {r["topic"]: (r["topic_name"], r["last_topic"], round(r["similarity"], 3)) for r in topics.carry_names(*tables, names).collect()}
    assert found == {"Topic 0": ("queues", "Topic 1", round(4 / 7, 3)), "Topic 1": (None, "Topic 1", round(2 / 6, 3)), "Topic 2": ("fees", "Topic 0", 0.75)}
    assert topics.carry_names(tables[0].limit(0), tables[1], names).count() == 0


def test_topics_pass_over_every_text_once(spark):
    # A text's topics under words that each belong to one topic follow from its counts alone.
    words = np.array([[1, 1, 1e-9], [1e-9, 1e-9, 1]], np.float32)
    found, said = topic_model.infer(np.array([0, 1, 2, 2]), np.array([2, 1, 1, 3], np.float32), np.array([3, 1]), words, 0.5)
    assert np.allclose(found, [[3.5, 0.5], [1.5, 3.5]], atol=0.01)
    assert np.allclose((said * words[:, [0, 1, 2, 2]]).sum(axis=0), [2, 1, 1, 3], rtol=1e-4)
    # After a pass the topics hold every word of every text, none twice, and the prior.
    texts = [["a", "b", "b"], ["c"], []] * 50
    vectors, vectorizer = topics.term_vectors(spark.createDataFrame(list(enumerate(texts)), "id long, tokens array<string>").repartition(3))
    start, fitted = (topic_model.fit(vectors, 3, 2, passes, 1).weights for passes in (0, 1))
    pace = 2 ** -0.5
    seen = (fitted - (1 - pace) * start) / pace - 0.5
    assert len(vectorizer.vocabulary) == 3 and np.allclose(seen.sum(axis=0), [100, 50, 50], rtol=1e-4)


def test_slow_texts_settle_in_topics():
    # Both topics draw the frequent word almost equally, so the weights creep: plain steps end at 220 to 82.
    words = np.array([[1, 0.5], [0.999, 0.5]], np.float32)
    terms, counts, sizes = np.array([0, 1, 0, 1, 0]), np.array([300, 1, 300, 1, 2], np.float32), np.array([2, 2, 1])
    found = topic_model.infer(terms, counts, sizes, words, 0.5)[0]
    assert np.allclose(found[:, :2], [[295.05] * 2, [6.95] * 2], atol=1) and np.allclose(found.sum(axis=0), [302, 302, 3], rtol=1e-4)


def test_sentiment_counts_marks_without_patterns(spark):
    lexicon = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    # Made-up texts for the test: marks around a word don't hide it, those within it do.
    texts = spark.createDataFrame([(1, "«good»"), (2, "(good) ..."), (3, "go-od"), (4, "good!")], "id long, commentaire string")
    scored = sentiment.score_sentiment(texts, lexicon)
    got = {r["id"]: r["score"] for r in scored.collect()}
    assert got[1] == got[2] > got[3] == 0 and got[4] > got[1]
    assert "\\!" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_topics_are_inferred_in_groups_that_fit_a_cache(monkeypatch):
    words = np.array([[1, 0.5, 0.1], [0.1, 0.5, 1]], np.float32)
    sizes = np.array([1, 2, 3] * 40)
    terms = np.concatenate([np.arange(n) for n in sizes])
    whole, held = topic_model.infer(terms, np.ones(len(terms)), sizes, words, 0.5), []
    settle = topic_model._settle
    monkeypatch.setattr(topic_model, "CACHED", 64)
    monkeypatch.setattr(topic_model, "_settle", lambda *args: held.append(args[0].size) or settle(*args))
    parts = topic_model.infer(terms, np.ones(len(terms)), sizes, words, 0.5)
    assert max(held) <= 64 and all(np.allclose(a, b, atol=0.01) for a, b in zip(whole, parts))


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_topics_are_stored_whole(spark, tmp_path, arrow):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, arrow)
    try:
        model = topic_model.TopicModel(np.array([[0.1, 2.5, 3.0], [7.0, 0.2, 1.0]]))
        model.save(spark, str(tmp_path / "topics"))
        assert (topic_model.TopicModel.load(spark, str(tmp_path / "topics")).weights == model.weights).all()
    finally:
        spark.conf.set(name, before)


def test_topics_are_learned_from_one_reading_of_the_texts(spark):
    # Made-up reviews; "b" is said most, and the last two have no words.
    texts = [["a", "b", "b"], ["c", "b"], ["a"], []] * 40 + [[]]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "id long, tokens array<string>").repartition(3)
    vectors, vectorizer = topics.term_vectors(rows)
    expected = topic_model.fit(vectors, 3, 2, 3, 1)
    model, learned = topics.fit_topics(rows.mapInArrow(counted, rows.schema), 2, 3, 1)
    assert read.value == len(texts)
    assert learned.vocabulary == vectorizer.vocabulary and np.allclose(model.weights, expected.weights, rtol=1e-3)
