"""Enrichment jobs: language, sentiment and topic of every stored review."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import kpis, language, sentiment, staging, topics
from branchlens.operators.banks import place_banks
from branchlens.operators.topic_model import TopicModel
from branchlens.plans import io, model
from branchlens.plans.sql import PLACE_BANKS_CTE, STAGED_REVIEWS_CTE, tokens_sql
from branchlens.session import job_dir, shared_root
from branchlens.sources import fs, model_store
from branchlens.sources.tables_io import ReloadableTable
from branchlens.tables import read_table, table_path


def saved_language_model(spark: SparkSession, samples: DataFrame, name: str = "language_model") -> DataFrame:
    """Fits the trigram weights and stores them as a table."""
    path = f"{job_dir(spark, name)}/weights"
    language.fit_weights(samples).write.parquet(path)
    return spark.read.parquet(path)


def language_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the weight table fit on this sample table is kept for scoring runs."""
    return model_store.model_dir(spark, "language_models", table_path(tables_dir, "lang_samples"))


def language_model(spark: SparkSession, tables_dir: str, refit: bool = False) -> DataFrame:
    """The weight table of the labelled samples: read when already fitted (unless
    ``refit``), else fitted and kept for later scoring runs."""
    path = language_model_dir(spark, tables_dir)
    stored = fs.exists(spark, f"{path}/_SUCCESS")
    if stored and not refit:
        return spark.read.parquet(path)
    samples = read_table(spark, tables_dir, "lang_samples")
    if stored:
        return saved_language_model(spark, samples)
    staged = model_store.staging_dir(path)
    language.fit_weights(samples).write.parquet(staged)
    return spark.read.parquet(model_store.publish(spark, staged, path))


def fit_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the weight table and keeps it for the scoring jobs."""
    return language_model(spark, tables_dir, refit=True)


_TRIGRAMS = ("list_transform(range(1, length(lower(text)) - 1), lambda i: substring(lower(text), i, 3))")
_WEIGHTS_CTE = f"""g AS (SELECT lang, unnest({_TRIGRAMS}) AS gram FROM lang_samples WHERE text IS NOT NULL{{train}}),
c AS (SELECT gram, lang, count(*) AS c FROM g GROUP BY 1, 2),
t AS (SELECT lang, sum(c) AS t FROM c GROUP BY 1),
v AS (SELECT count(DISTINCT gram) AS v FROM c),
labels AS (SELECT DISTINCT lang FROM lang_samples WHERE text IS NOT NULL{{train}}),
w AS (SELECT grams.gram, labels.lang,
             CAST(round(1e6 * ln((coalesce(c.c, 0) + 1) / (t.t + (SELECT v FROM v)))) AS BIGINT) AS weight
      FROM (SELECT DISTINCT gram FROM c) grams CROSS JOIN labels
      LEFT JOIN c ON c.gram = grams.gram AND c.lang = labels.lang JOIN t ON t.lang = labels.lang)"""
FIT_LANGUAGE_MODEL_SQL = f"WITH {_WEIGHTS_CTE.format(train='')} SELECT gram, lang, weight FROM w"


def _predict_sql(source: str, id_col: str, text_col: str) -> str:
    tri = _TRIGRAMS.replace("text", text_col)
    blank = rf"regexp_matches({text_col}, '^[\p{{Z}}\x{{09}}-\x{{0D}}\x{{1C}}-\x{{1F}}\x{{85}}]*$')"
    return f"""dg AS (SELECT {id_col} AS _id, unnest({tri}) AS gram FROM {source}
            WHERE {text_col} IS NOT NULL AND NOT {blank}),
sc AS (SELECT _id, w.lang, sum(w.weight) AS s FROM dg JOIN w ON w.gram = dg.gram GROUP BY 1, 2),
best AS (SELECT _id, lang FROM sc QUALIFY row_number() OVER (PARTITION BY _id ORDER BY s DESC, lang) = 1),
pred AS (SELECT x.{id_col} AS _id, coalesce(best.lang, 'unknown') AS langue
         FROM {source} x LEFT JOIN best ON best._id = x.{id_col})"""


def detect_review_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = language_model(spark, tables_dir)
    return language.detect_language(read_table(spark, tables_dir, "reviews"), weights)


DETECT_REVIEW_LANGUAGE_SQL = (f"WITH {_WEIGHTS_CTE.format(train='')}, {_predict_sql('reviews', 'id', 'commentaire')} "
                              "SELECT _id AS id, langue FROM pred")


def language_model_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per language on samples with id divisible by 5, the model fit on the rest."""
    samples = read_table(spark, tables_dir, "lang_samples")
    weights = saved_language_model(spark, samples.where(F.col("sample_id") % 5 != 0), "language_model_holdout")
    return language.holdout_accuracy(samples.where(F.col("sample_id") % 5 == 0), weights)


LANGUAGE_MODEL_HOLDOUT_ACCURACY_SQL = (
    f"WITH {_WEIGHTS_CTE.format(train=' AND sample_id % 5 <> 0')}, "
    "test AS (SELECT * FROM lang_samples WHERE sample_id % 5 = 0 AND text IS NOT NULL), "
    f"{_predict_sql('test', 'sample_id', 'text')} "
    "SELECT test.lang, count(*) AS samples, count(CASE WHEN pred.langue = test.lang THEN 1 END) AS correct, "
    "count(CASE WHEN pred.langue = test.lang THEN 1 END) / count(*) AS accuracy "
    "FROM test JOIN pred ON pred._id = test.sample_id GROUP BY test.lang")


def stored_staged_reviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """These columns of the staged reviews, written to the shared folder: scoring reads its
    input more than once, and finding first copies shuffles every review."""
    path = f"{job_dir(spark, 'staged_reviews')}/rows"
    staging.staged_review_rows(read_table(spark, tables_dir, "reviews")).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def language_share_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = language_model(spark, tables_dir)
    staged = stored_staged_reviews(spark, tables_dir, "id", "banque_id", "commentaire")
    labelled = language.detect_language(staged, weights, keep=("banque_id",))
    return kpis.language_share(labelled, place_banks(read_table(spark, tables_dir, "branches")))


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sentiment label per detected language over staged reviews: how a
    lexicon written for some languages scores the others."""
    staged = stored_staged_reviews(spark, tables_dir, "id", "commentaire")
    weights = language_model(spark, tables_dir)
    lang = language.detect_language(staged, weights)
    sent = sentiment.score_sentiment(staged, read_table(spark, tables_dir, "sentiment_lexicon"))
    return kpis.label_share(lang.join(sent, "id"), "langue", "sentiment")


LANGUAGE_SHARE_BY_BANK_SQL = (
    f"WITH {_WEIGHTS_CTE.format(train='')}, {STAGED_REVIEWS_CTE}, "
    f"{_predict_sql('staged', 'id', 'commentaire')}, {PLACE_BANKS_CTE}, "
    "rb AS (SELECT p.langue, b.bank_name FROM pred p JOIN staged s ON s.id = p._id "
    "       LEFT JOIN banks b ON b.place_id = s.banque_id), "
    "bl AS (SELECT bank_name, langue, count(*) AS reviews FROM rb GROUP BY 1, 2) "
    "SELECT bank_name, langue, reviews, reviews / sum(reviews) OVER (PARTITION BY bank_name) AS share FROM bl")


def topic_share_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each dominant review topic per bank over staged reviews, the topic
    indicator of the dashboards (topics from the model fit on all reviews)."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    labelled = staged.join(topic_run(spark, tables_dir).dominant(), "id")
    return kpis.label_share_by_bank(labelled, place_banks(read_table(spark, tables_dir, "branches")), "topic")


def weekly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative shares of lexicon-scored staged reviews per bank and ISO
    week, with the week-over-week change of the positive share: the satisfaction
    trend at weekly grain.  Scoring keeps the place and date, so no join back on id."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    scored = sentiment.score_sentiment(staged, read_table(spark, tables_dir, "sentiment_lexicon"),
                                       keep=("banque_id", "date_review"))
    return kpis.weekly_sentiment_trend(scored, place_banks(read_table(spark, tables_dir, "branches")))


def negative_topic_share_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each dominant topic among a bank's negative staged reviews: what
    customers complain about (topics from the model fit on all reviews)."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    scored = sentiment.score_sentiment(staged, read_table(spark, tables_dir, "sentiment_lexicon"),
                                       keep=("banque_id",))
    # Negatives are counted with a conditional aggregate rather than a row filter: a
    # filter on the label would be pushed below the first-copy dedup (the comment is
    # part of its key) and score every raw row, duplicates included, in the scan stage.
    labelled = scored.select("id", "banque_id", "sentiment").join(topic_run(spark, tables_dir).dominant(), "id")
    per_place = (labelled.groupBy("banque_id", "topic")
                 .agg(F.count(F.when(F.col("sentiment") == "Negative", 1)).alias("reviews"))
                 .where(F.col("reviews") > 0))
    return kpis.label_share_from_counts(per_place, place_banks(read_table(spark, tables_dir, "branches")), "topic")


def score_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.score_sentiment(read_table(spark, tables_dir, "reviews"),
                                     read_table(spark, tables_dir, "sentiment_lexicon"))


def tokenize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.comment_tokens(read_table(spark, tables_dir, "reviews"))


TOKENIZE_COMMENTS_SQL = f"""SELECT id, {tokens_sql("coalesce(commentaire, '')")} AS tokens FROM reviews"""


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.vocabulary(topics.comment_tokens(read_table(spark, tables_dir, "reviews")))


_VOCAB_CTE = f"""tk AS (SELECT id, unnest({tokens_sql("coalesce(commentaire, '')")}) AS token FROM reviews),
voc AS (SELECT row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS term_id, token, count(*) AS occurrences
        FROM tk GROUP BY token)"""
BUILD_VOCABULARY_SQL = f"WITH {_VOCAB_CTE} SELECT term_id, token, occurrences FROM voc"


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = topics.comment_tokens(read_table(spark, tables_dir, "reviews"))
    vocab_path = f"{job_dir(spark, 'bag_of_words')}/vocabulary"
    topics.vocabulary(tokens).write.parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    return topics.bag_of_words(tokens, vocab)


BAG_OF_WORDS_SQL = f"""WITH {_VOCAB_CTE}
SELECT tk.id, voc.term_id, count(*) AS count FROM tk JOIN voc ON voc.token = tk.token GROUP BY 1, 2"""


def topic_model_dir(spark: SparkSession, tables_dir: str, k: int, passes: int, seed: int) -> str:
    """Where the topic model fit on this review table with these settings is kept,
    so that later jobs infer from the fitted model instead of fitting again."""
    return model_store.model_dir(spark, "topic_models", table_path(tables_dir, "reviews"),
                                 f"{k}|{passes}|{seed}|hashed {topics.FEATURES}|table of topics")


class TopicRun:
    """A topic model over the review comments and the term vectors it scores.

    With ``store``, a model already saved there is loaded instead of fitted (unless
    ``refit``), and a newly fitted one is saved there if none is."""

    def __init__(self, reviews: DataFrame, k: int = 4, passes: int = 10, seed: int = 42,
                 store: str | None = None, refit: bool = False):
        self.tokens = topics.comment_tokens(reviews)
        stored = store is not None and fs.exists(reviews.sparkSession, f"{store}/topics/_SUCCESS")
        if stored and not refit:
            self.vectorizer = CountVectorizerModel.load(f"{store}/vectorizer")
            self.model = TopicModel.load(reviews.sparkSession, f"{store}/topics")
        else:
            self.model, self.vectorizer = topics.fit_topics(self.tokens, k, passes, seed)
        self.vectors = self.vectorizer.transform(topics.with_features(self.tokens))
        if store is not None and not stored:
            self.save(store)

    def mixtures(self) -> DataFrame:
        return topics.topic_distribution(self.model, self.vectors)

    def dominant(self) -> DataFrame:
        return topics.dominant_topic(self.mixtures())

    def top_terms(self, n: int = 10) -> DataFrame:
        return topics.top_terms(self.model, self.vectorizer, self.tokens, n)

    def save(self, path: str) -> str:
        staged = model_store.staging_dir(path)
        self.vectorizer.write().save(f"{staged}/vectorizer")
        self.model.save(self.vectors.sparkSession, f"{staged}/topics")
        return model_store.publish(self.vectors.sparkSession, staged, path)


def topic_run(spark: SparkSession, tables_dir: str, k: int = 4, passes: int = 10, seed: int = 42,
              refit: bool = False) -> TopicRun:
    """The topic model of the stored reviews: loaded when already fitted (unless
    ``refit``), else fitted and kept."""
    return TopicRun(read_table(spark, tables_dir, "reviews"), k, passes, seed,
                    store=topic_model_dir(spark, tables_dir, k, passes, seed), refit=refit)


def fit_review_topics(spark: SparkSession, tables_dir: str, k: int = 4, passes: int = 10,
                      seed: int = 42) -> DataFrame:
    """Fits and saves the topic model; returns each topic's ten heaviest terms."""
    run = topic_run(spark, tables_dir, k, passes, seed, refit=True)
    terms = run.top_terms(10)
    return terms.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("_t")).select(
        "topic", F.col("_t.term").alias("terms"), F.col("_t.weight").alias("weights"))


def review_topic_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_run(spark, tables_dir).mixtures()


def dominant_topic_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_run(spark, tables_dir).dominant()


def topic_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_run(spark, tables_dir).top_terms(10)


def enrich_reviews(reviews: DataFrame, weights: DataFrame, lexicon: DataFrame, k: int = 4,
                   passes: int = 10, seed: int = 42, run: TopicRun | None = None) -> tuple[DataFrame, TopicRun]:
    """Every review with ``langue``, ``sentiment`` and ``topic``: one row out per row in.
    The topic model is fitted here unless a fitted ``run`` over the same reviews is given."""
    lang = language.detect_language(reviews, weights)
    # Scoring carries the review's columns, which saves a join back to the reviews.
    scored = sentiment.score_sentiment(reviews, lexicon,
                                       keep=("banque_id", "note", "date_review", "auteur", "commentaire"))
    run = run or TopicRun(reviews, k, passes, seed)
    enriched = (scored.join(lang, "id", "left").join(run.dominant(), "id", "left")
                .select(*io.ENRICHED_SCHEMA.fieldNames()))
    return enriched, run


def lasting_table(spark: SparkSession, name: str) -> ReloadableTable:
    """The catalog table ``name`` in the shared folder, which every run reloads."""
    return ReloadableTable(spark, name, f"{shared_root(spark)}/branchlens/tables/{name}")


def weekly_review_enrichment(spark: SparkSession, tables_dir: str, table: str = "avis_enrichi") -> DataFrame:
    """Enriches every stored review and replaces the rows of ``table``; views on it stay."""
    weights = language_model(spark, tables_dir)
    enriched, _ = enrich_reviews(read_table(spark, tables_dir, "reviews"), weights,
                                 read_table(spark, tables_dir, "sentiment_lexicon"), run=topic_run(spark, tables_dir))
    return io.reload_enriched(enriched, lasting_table(spark, table))


def manual_enrich_and_model(spark: SparkSession, tables_dir: str, table: str = "avis_enrichi") -> DataFrame:
    """Enriches reviews, reloads ``table`` with them, then rebuilds the star schema;
    returns the fact."""
    stored = weekly_review_enrichment(spark, tables_dir, table)
    star = model.build_star(stored, read_table(spark, tables_dir, "branches"), job_dir(spark, "manual_enrich_and_model"))
    return star["fact_reviews"]


def notebook_topic_naming(spark: SparkSession, tables_dir: str, table: str = "avis_topics") -> DataFrame:
    """Five topics over all reviews, each review's dominant topic named from the
    topic-name table, the top terms stored, and ``table`` reloaded."""
    reviews = read_table(spark, tables_dir, "reviews")
    run = topic_run(spark, tables_dir, k=5)
    root = job_dir(spark, "notebook_topic_naming")
    run.top_terms(10).write.parquet(f"{root}/top_terms")
    named = topics.name_topics(run.dominant(), read_table(spark, tables_dir, "topic_names"))
    rows = reviews.join(named, "id", "left").select(
        "id", "banque_id", "note", "date_review", "auteur", "commentaire", "topic",
        F.col("topic_name"))
    named_reviews = lasting_table(spark, table)
    named_reviews.reload(rows)
    return named_reviews.read()


def carry_topic_names(spark: SparkSession, tables_dir: str, seed: int = 43) -> DataFrame:
    """Refits the five named topics, which numbers them anew, and carries the hand-written
    names over to the topics that hold the same reviews."""
    last, refitted = topic_run(spark, tables_dir, k=5), topic_run(spark, tables_dir, k=5, seed=seed)
    return topics.carry_names(last.dominant(), refitted.dominant(), read_table(spark, tables_dir, "topic_names"))
