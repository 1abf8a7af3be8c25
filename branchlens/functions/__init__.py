"""Scalar column expressions.  Each one is a native Spark expression, so it runs
inside whole-stage code generation with no Python in the task."""

from branchlens.functions.geo import haversine_m
from branchlens.functions.keys import field_or_default, surrogate_key
from branchlens.functions.labels import sentiment_label, topic_label
from branchlens.functions.text import clean_text, coerce_text, tokenize
from branchlens.functions.time import epoch_to_timestamp, period_start, utc_date, week_start

__all__ = [
    "clean_text", "coerce_text", "tokenize", "surrogate_key", "epoch_to_timestamp", "utc_date",
    "week_start", "period_start", "sentiment_label", "topic_label", "haversine_m", "field_or_default",
]
