"""Labels derived from scores and topic indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of a review that has no topic.
NO_TOPIC = "Inconnu"


def sentiment_label(score: Column | str, threshold: float = 0.1) -> Column:
    """'Positive' above the threshold, 'Negative' below its negative, else 'Neutral'.
    Both bounds are strict."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s > threshold, "Positive")
            .when(s < -threshold, "Negative")
            .otherwise("Neutral"))


def topic_label(index: Column | str) -> Column:
    """'Topic i' for a topic index, 'Inconnu' when there is none."""
    i = F.col(index) if isinstance(index, str) else index
    return F.coalesce(F.concat(F.lit("Topic "), i.cast("string")), F.lit(NO_TOPIC))
