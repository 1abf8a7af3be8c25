"""The review archive with one row for each version of a review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators.ingest import detail_reviews

VERSION = ("banque_id", "note", "date_review", "auteur", "commentaire")


def _combined(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*VERSION).agg(F.min("first_fetched").alias("first_fetched"), F.max("last_fetched").alias("last_fetched"),
                                      F.sum("fetches").alias("fetches"))


def compact_archive(details: DataFrame, compacted: DataFrame | None = None) -> DataFrame:
    """The reviews in ``details`` with the time of their first and last fetch and the number of
    fetches, added to an archive compacted earlier, if given.

    Reviews are the same if place, note, time, author and text agree exactly, NULLs
    included, so an edited review has one row for each version.  Adding week by week gives
    what compacting everything at once gives."""
    records = detail_reviews(details).select(
        F.col("place_id").alias("banque_id"), F.col("rating").alias("note"), F.col("time").alias("date_review"), F.col("author_name").alias("auteur"),
        F.col("text").alias("commentaire"), F.col("fetched_at").alias("first_fetched"), F.col("fetched_at").alias("last_fetched"),
        F.lit(1).cast("long").alias("fetches"))
    return _combined(records if compacted is None else records.unionByName(compacted))
