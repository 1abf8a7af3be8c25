"""Topic model over review comments: tokens, vocabulary, bags of words, LDA, labels."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.labels import topic_label
from branchlens.functions.text import tokenize
from branchlens.operators import topic_model
from branchlens.operators.ids import assign_increasing_ids
from branchlens.operators.parallel import spread
from branchlens.operators.topic_model import TopicModel

# Words are hashed to at most this many features, so that the topics x features matrix
# on the driver stays bounded however many distinct words there are.
FEATURES = 1 << 18


def comment_tokens(reviews: DataFrame, text_col: str = "commentaire", id_col: str = "id") -> DataFrame:
    """(id, tokens): lowercase, punctuation deleted, split on whitespace; NULL gives []."""
    return spread(reviews.select(id_col, text_col)).select(id_col, tokenize(text_col).alias("tokens"))


def each_token(tokens: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and one ``token`` of the text in each row.

    A plain ``explode`` would tokenize twice: Spark first filters out the texts without tokens."""
    return tokens.select(*keep, F.explode_outer("tokens").alias("token")).where("token IS NOT NULL")


def vocabulary(tokens: DataFrame) -> DataFrame:
    """Every distinct token with its total count and a 0-based id by count
    descending, then token in code-point order; no pruning."""
    counts = each_token(tokens).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"))
    ranked = assign_increasing_ids(counts, [F.col("occurrences").desc(), F.col("token").asc()], 0, "term_id")
    return ranked.select("term_id", "token", "occurrences")


def bag_of_words(tokens: DataFrame, vocab: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, term_id, count) for every token present in a review."""
    per_doc = each_token(tokens, id_col).groupBy(id_col, "token").agg(
        F.count(F.lit(1)).alias("count"))
    return per_doc.join(vocab.select("token", "term_id"), "token").select(id_col, "term_id", "count")


def _number(token: Column, features: int = FEATURES) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(features)).cast("int")


def _feature(token: Column, features: int = FEATURES) -> Column:
    return _number(token, features).cast("string")


def with_features(tokens: DataFrame, features: int = FEATURES) -> DataFrame:
    """``tokens`` with the hashed feature of every word (column ``hashed``)."""
    return tokens.withColumn("hashed", F.transform("tokens", lambda t: _feature(t, features)))


def term_vectors(tokens: DataFrame, features: int = FEATURES) -> tuple[DataFrame, CountVectorizerModel]:
    """Sparse counts per review (column ``features``) and the fitted vectorizer.  Every word
    counts: words that hash to the same feature are added up, and only features in use
    get a place in the vectors."""
    hashed = with_features(tokens, features)
    used = each_token(tokens).groupBy(_feature(F.col("token"), features).alias("feature")).agg(F.count("*").alias("n"))
    # At most ``features`` rows.
    model = _vectorizer([r["feature"] for r in used.orderBy(F.desc("n"), "feature").collect()])
    return model.transform(hashed), model


def _vectorizer(used: list[str]) -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(used, inputCol="hashed", outputCol="features")


def fit_topics(tokens: DataFrame, k: int = 4, passes: int = 10, seed: int = 42) -> tuple[TopicModel, CountVectorizerModel]:
    """Latent Dirichlet allocation over every review's words, and the vectorizer whose terms it
    knows, that of :func:`term_vectors`.  Each pass goes over all reviews, whose words are taken
    from the text only once."""
    model, used = topic_model.fit_numbered(tokens.select(F.transform("tokens", lambda t: _number(t)).alias("words")), FEATURES, k, passes, seed)
    return model, _vectorizer([str(n) for n in used])


def topic_distribution(model: TopicModel, vectors: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, topic_mixture): each review's inferred topic proportions."""
    return vectors.select(id_col, model.distribution(vectors).alias("topic_mixture"))


def dominant_topic(mixtures: DataFrame, id_col: str = "id") -> DataFrame:
    """'Topic i' for the most probable topic (the first on ties), 'Inconnu' when the
    mixture is empty or all zero."""
    p = F.col("topic_mixture")
    best = F.when(F.array_max(p) > 0, F.array_position(p, F.array_max(p)) - 1)
    return mixtures.select(id_col, topic_label(best).alias("topic"))


def top_terms(model: TopicModel, cv_model: CountVectorizerModel, tokens: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of every topic with their weights, as
    (topic, rank, term, weight).  A feature is named by its most frequent word in
    ``tokens``, the first in code-point order on ties."""
    used = cv_model.vocabulary
    # At most k x n rows.
    rows = [(topic, rank, used[i], weight)
            for topic, terms in enumerate(model.heaviest(n)) for rank, (i, weight) in enumerate(terms, start=1)]
    heavy = tokens.sparkSession.createDataFrame(rows, "topic int, rank int, feature string, weight double")
    # Only words that may name a feature are counted.
    words = each_token(tokens).select(F.col("token").alias("term"), _feature(F.col("token")).alias("feature"))
    counts = (words.join(F.broadcast(heavy.select("feature").distinct()), "feature", "left_semi")
              .groupBy("feature", "term").agg(F.count("*").alias("n")))
    names = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("less"), "term"))["term"].alias("term"))
    return heavy.join(names, "feature").select("topic", "rank", "term", "weight")


def name_topics(labelled: DataFrame, names: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Adds ``topic_name`` from a (topic, name) table by exact label; unmapped
    labels, 'Inconnu' included, get NULL."""
    mapping = names.select(F.col("topic").alias(topic_col), F.col("name").alias("topic_name"))
    return labelled.join(mapping, topic_col, "left")


def carry_names(last: DataFrame, refitted: DataFrame, names: DataFrame, id_col: str = "id") -> DataFrame:
    """Names for the topics of a refitted model, taken from the last model's.

    ``last`` and ``refitted`` hold each review's dominant topic under either model.  A topic
    takes over a name if it and the named topic are each other's best match by
    ``similarity``: the reviews that both hold among those that either holds, ties going to
    the first label.  Other topics get no name, as they need a new one.  Topics that hold no
    review of both tables have no row."""
    def labels(df: DataFrame, name: str) -> DataFrame:
        return df.where("topic <> 'Inconnu'").select(id_col, F.col("topic").alias(name))

    shared = labels(last, "last_topic").join(labels(refitted, "topic"), id_col).groupBy("last_topic", "topic").agg(F.count(F.lit(1)).alias("shared"))
    # From here on there is one row at most for each pair of topics.
    held = [F.sum("shared").over(Window.partitionBy(side)) for side in ("last_topic", "topic")]
    similar = shared.select("last_topic", "topic", (F.col("shared") / (held[0] + held[1] - F.col("shared"))).alias("similarity"))

    def place(side: str, other: str):
        return F.row_number().over(Window.partitionBy(side).orderBy(F.desc("similarity"), other))

    best = similar.select("*", place("topic", "last_topic").alias("of_topic"), place("last_topic", "topic").alias("of_last")).where("of_topic = 1")
    mutual = F.col("of_last") == 1
    known = names.select(F.col("topic").alias("last_topic"), F.col("name").alias("known_name"))
    return best.join(known, "last_topic", "left").select(
        "topic", F.when(mutual, F.col("known_name")).alias("topic_name"), "last_topic", "similarity")
