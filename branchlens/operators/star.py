"""The star schema: bank, branch, location and sentiment dimensions and the review fact.

The fact joins every staged review to the directory by place id.  Because a place
can keep several staged variants, the model's left joins multiply rows: one fact
row per member of S x S x N x L, where S are the staged rows of the place, N those
with a branch name and L those with both coordinates (an empty set counts as one
NULL member).  All such rows carry the same ids, so the fact is built from one
summary row per place and a row multiplicity, never from a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions.keys import surrogate_key

FACT_COLUMNS = ("review_id", "note", "date_review", "bank_id", "branch_id", "location_id", "sentiment_id")


def dim_bank(stg_branches: DataFrame) -> DataFrame:
    """One row per staged branch row, keyed by place id (no further DISTINCT)."""
    return stg_branches.select(F.col("place_id").alias("bank_id"), "bank_name", "branch_name")


def dim_branch(stg_branches: DataFrame) -> DataFrame:
    """Named staged branches; the place id is both the branch and the bank id."""
    return (stg_branches.where(F.col("branch_name").isNotNull())
            .select(F.col("place_id").alias("branch_id"), F.col("place_id").alias("bank_id"), "branch_name"))


def dim_location(stg_branches: DataFrame) -> DataFrame:
    """Staged branches with both coordinates, a hashed key and the lowercased address."""
    return (stg_branches.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(surrogate_key("place_id").alias("location_id"), "place_id",
                    F.lower("address").alias("address"), "latitude", "longitude"))


def dim_sentiment(stg_reviews: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Distinct lowercased labels numbered 1, 2, ... in code-point order.

    The window has no partition, but it runs over the handful of distinct labels
    left after a partially aggregated DISTINCT."""
    labels = (stg_reviews.select(F.lower(label_col).alias("sentiment_label"))
              .where(F.col("sentiment_label").isNotNull()).distinct())
    return labels.select(
        F.row_number().over(Window.orderBy("sentiment_label")).cast("long").alias("sentiment_id"),
        "sentiment_label")


def place_fanout(stg_branches: DataFrame) -> DataFrame:
    """One row per staged place: its fact ids and how many fact rows each review gets."""
    named = F.col("branch_name").isNotNull()
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    agg = stg_branches.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("_s"),
        F.count(F.when(named, 1)).alias("_n"),
        F.count(F.when(located, 1)).alias("_l"))
    return agg.select(
        "place_id",
        F.col("place_id").alias("bank_id"),
        F.when(F.col("_n") > 0, F.col("place_id")).alias("branch_id"),
        F.when(F.col("_l") > 0, surrogate_key("place_id")).alias("location_id"),
        (F.col("_s") * F.col("_s") * F.greatest(F.col("_n"), F.lit(1)) * F.greatest(F.col("_l"), F.lit(1)))
        .alias("_copies"))


def fact_reviews(stg_reviews: DataFrame, stg_branches: DataFrame, sentiments: DataFrame) -> DataFrame:
    """The review fact, joined to the directory by place id."""
    fan = place_fanout(stg_branches).withColumnRenamed("place_id", "banque_id")
    joined = stg_reviews.join(fan, "banque_id", "left")
    # The sentiment dimension holds one row per distinct label; adaptive execution
    # broadcasts it once its size is known.
    with_sent = joined.join(sentiments, F.lower(joined["sentiment"]) == sentiments["sentiment_label"], "left")
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    return (with_sent
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .select(F.col("id").alias("review_id"), "note", "date_review",
                    "bank_id", "branch_id", "location_id", "sentiment_id"))


def fact_inflation(stg_reviews: DataFrame, stg_branches: DataFrame) -> DataFrame:
    """Fact rows per staged review under the name join and under the place join,
    computed from per-name and per-place counts without building either fact."""
    name_rows = (stg_branches.where(F.col("branch_name").isNotNull())
                 .groupBy("branch_name").agg(F.count(F.lit(1)).alias("_m")))
    per_row = (stg_branches.join(name_rows, "branch_name", "left")
               .select("place_id", F.greatest(F.coalesce("_m", F.lit(0)), F.lit(1)).alias("_m")))
    per_place = per_row.groupBy("place_id").agg(F.count(F.lit(1)).alias("_s"), F.sum("_m").alias("_a"))
    fan = place_fanout(stg_branches).select("place_id", "_copies")
    place = per_place.join(fan, "place_id").withColumnRenamed("place_id", "banque_id")
    out = stg_reviews.select("id", "banque_id").join(place, "banque_id", "left")
    return out.select(
        F.col("id").alias("review_id"),
        F.coalesce(F.col("_s") * F.col("_a"), F.lit(1)).cast("long").alias("rows_as_written"),
        F.coalesce(F.col("_copies"), F.lit(1)).cast("long").alias("rows_by_place"))


def reviews_with_branch_name(stg_reviews: DataFrame, stg_branches: DataFrame) -> DataFrame:
    """Each staged review with the cleaned branch name of every staged row of its
    place; reviews of unknown places keep one row with a NULL name."""
    names = stg_branches.select(F.col("place_id").alias("banque_id"), "branch_name")
    return stg_reviews.select("id", "banque_id").join(names, "banque_id", "left") \
        .select("id", "banque_id", "branch_name")
