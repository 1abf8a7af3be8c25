"""Sentiment learned from star ratings, for words and languages that no lexicon lists."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions.text import is_blank, tokenize
from branchlens.operators.parallel import spread

LABELS = ["Negative", "Neutral", "Positive"]
# Words and word parts share this many features; it bounds the model, whatever the vocabulary.
FEATURES = 1 << 17
WORD_PART = 4


def note_sentiment(note: Column | str) -> Column:
    """The label that a rating stands for: 4 and 5 stars are 'Positive', 3 'Neutral', fewer
    'Negative'; NULL has none."""
    stars = F.col(note) if isinstance(note, str) else note
    return F.when(stars >= 4, "Positive").when(stars == 3, "Neutral").when(stars <= 2, "Negative")


def _features(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``terms`` as a vector: the words of the comment, and the parts of longer
    words, by which misspelt and inflected forms are known too."""
    words = F.array_distinct(tokenize("commentaire"))
    parts = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) > WORD_PART), lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) - WORD_PART + 1), lambda at: F.concat(F.lit("~"), F.substring(w, at, F.lit(WORD_PART))))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="terms").transform(
        reviews.withColumn("words", F.concat(words, parts))).drop("words")


def fit_rating_sentiment(reviews: DataFrame, passes: int = 30) -> LogisticRegressionModel:
    """A model of the label that goes with a comment's words, learned from reviews with a note
    and text."""
    label = sum(F.when(note_sentiment("note") == name, n).otherwise(0) for n, name in enumerate(LABELS))
    rows = reviews.where(F.col("note").isNotNull() & ~is_blank("commentaire")).select("commentaire", label.cast("double").alias("label"))
    # MLlib keeps the examples in blocks of its own; persisting them here too would hold them twice.
    examples = _features(spread(rows)).select("terms", "label")
    return LogisticRegression(featuresCol="terms", labelCol="label", family="multinomial", maxIter=passes, regParam=0.001).fit(examples)


def label_by_text(reviews: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``id`` and ``sentiment`` of every review, by its text alone.  NULL, empty and blank
    comments are 'Neutral'."""
    texts = _features(spread(reviews.select("id", "commentaire")))
    model = model.copy().setFeaturesCol("terms").setPredictionCol("class").setProbabilityCol("").setRawPredictionCol("")
    name = F.element_at(F.array(*map(F.lit, LABELS)), F.col("class").cast("int") + 1)
    return model.transform(texts).select("id", F.when(is_blank("commentaire"), "Neutral").otherwise(name).alias("sentiment"))


def rating_agreement(reviews: DataFrame, labelled: DataFrame) -> DataFrame:
    """How often the label agrees with the rating, by the rating's label: ``sentiment``,
    ``reviews`` and ``accuracy``, over reviews with a note and text."""
    rated = reviews.where(~is_blank("commentaire")).select("id", note_sentiment("note").alias("expected")).where("expected IS NOT NULL")
    return (rated.join(labelled, "id").groupBy(F.col("expected").alias("sentiment"))
            .agg(F.count("*").alias("reviews"), F.avg((F.col("expected") == labelled["sentiment"]).cast("double")).alias("accuracy")))
