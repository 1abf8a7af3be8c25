"""Staging of reviews and of the branch directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.text import clean_text

# A review is the same review when these four values agree, NULLs included.
# The rating is not part of the key: a re-fetched copy may carry an edited note.
REVIEW_KEY = ("auteur", "commentaire", "banque_id", "date_review")
BRANCH_COLUMNS = ("place_id", "bank_name", "branch_name", "address", "latitude", "longitude")


def keep_first(df: DataFrame, keys: Sequence[str] = REVIEW_KEY, order: str = "id") -> DataFrame:
    """Keep the row with the lowest ``order`` value per key; NULL keys group together.

    Written as ``row_number() == 1`` so that Spark plans a partial top-1 on the
    map side (``WindowGroupLimit``) before the shuffle on the key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return (df.withColumn("_first", F.row_number().over(w))
            .where(F.col("_first") == 1)
            .drop("_first"))


def drop_empty_text(df: DataFrame, col: str = "commentaire") -> DataFrame:
    """Drop rows whose raw text is NULL or ''; blank and punctuation-only text stays."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != ""))


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL (NaN is kept, unlike ``dropna``)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def staged_review_rows(reviews: DataFrame) -> DataFrame:
    """First copy of every review, then without empty text.  Other columns pass through."""
    return drop_empty_text(keep_first(reviews))


def stage_reviews(enriched: DataFrame) -> DataFrame:
    """The staged review table: first copy per review key, no empty text, and the
    comment cleaned into ``commentaire_nettoye``."""
    return staged_review_rows(enriched).select(
        "id", "banque_id", "auteur",
        clean_text("commentaire").alias("commentaire_nettoye"),
        "note", "date_review", "langue", "sentiment", "topic")


def stage_branches(branches: DataFrame) -> DataFrame:
    """The staged directory: rows with a place id and a brand, both names cleaned,
    distinct over all six columns.  A place listed with different names, addresses
    or coordinates keeps one row per variant."""
    return (require_columns(branches, ["place_id", "bank_name"])
            .select("place_id",
                    clean_text("bank_name").alias("bank_name"),
                    clean_text("branch_name").alias("branch_name"),
                    "address", "latitude", "longitude")
            .distinct())
