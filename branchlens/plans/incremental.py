"""Incremental refresh of the review fact after a new review batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import staging, star
from branchlens.streaming import batches

_BATCH_COL = "load_batch"


def _null_safe_key(left: DataFrame, right: DataFrame, keys) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def write_fact(fact: DataFrame, fact_dir: str, batch: int) -> None:
    """Writes one load batch of fact rows as a new attempt of that batch's folder.
    Other batches are never rewritten, and readers use the newest committed attempt,
    so a repeated or failed write of a batch leaves the fact as after or before it."""
    batches.write_attempt(fact, fact_dir, batch, _BATCH_COL)


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    return batches.read_committed(spark, fact_dir, _BATCH_COL).drop(_BATCH_COL)


def merge_review_batch(stored_reviews: DataFrame, batch_enriched: DataFrame, stg_branches: DataFrame,
                       sentiments: DataFrame, fact_dir: str, batch: int) -> DataFrame:
    """Merges a batch of enriched reviews into the fact at ``fact_dir``.

    Batch ids are above every stored id, so a stored review always stays the first
    copy of its key: batch rows that repeat a stored review (same author, text,
    place and posting time, NULLs equal) add nothing, and the other staged batch
    reviews are inserted.  The result equals a full rebuild over all reviews as long
    as the batch brings no new sentiment label; a new label renumbers the sentiment
    dimension, and :func:`needs_rebuild` reports it."""
    spark = batch_enriched.sparkSession
    staged = staging.staged_review_rows(batch_enriched)
    keys = list(staging.REVIEW_KEY)
    # The batch is the side that Spark can broadcast: the stored reviews' text stays where it is.
    old, batch_keys = stored_reviews.select(*keys), staged.select(*keys)
    known = old.join(batch_keys, _null_safe_key(old, batch_keys, keys), "left_semi")
    fresh = staged.join(known, _null_safe_key(staged, known, keys), "left_anti")
    write_fact(star.fact_reviews(fresh, stg_branches, sentiments), fact_dir, batch)
    return read_fact(spark, fact_dir)


def needs_rebuild(batch_enriched: DataFrame, sentiments: DataFrame) -> bool:
    """True when the batch carries a sentiment label missing from the dimension."""
    labels = (batch_enriched.select(F.lower("sentiment").alias("sentiment_label"))
              .where(F.col("sentiment_label").isNotNull()).distinct())
    return labels.join(sentiments, "sentiment_label", "left_anti").limit(1).count() > 0
