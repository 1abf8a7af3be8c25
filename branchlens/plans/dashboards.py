"""Jobs behind the dashboards: the flat export, learned sentiment, topic trends and the
compacted review archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlens.functions.time import period_start, week_start
from branchlens.operators import archive, rating_sentiment, sentiment, staging
from branchlens.operators.directory import nulls_last
from branchlens.plans import enrich
from branchlens.plans.ingest import _DETAIL_REVIEWS_SQL
from branchlens.session import job_dir
from branchlens.sources import csv_io
from branchlens.sources.tables_io import write_table
from branchlens.tables import read_table

# Reviews whose id this divides are never learned from.
HELD_OUT = 5


def flat_reviews(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for every staged review in ``enriched`` with the first directory entry of its
    place, however often the place is listed."""
    names = ["bank_name", "branch_name", "address", "latitude", "longitude"]
    first = (staging.stage_branches(branches).groupBy(F.col("place_id").alias("banque_id"))
             .agg(F.min(F.struct(*nulls_last(*names))).alias("entry")))
    return enriched.join(first, "banque_id", "left").select(
        F.col("id").alias("review_id"), "note", "date_review", "banque_id", "commentaire", *(F.col(f"entry.{n}") for n in names),
        "langue", "sentiment", "topic")


def dashboard_review_export(spark: SparkSession, tables_dir: str, path: str | None = None, files: int | None = None) -> DataFrame:
    """Exports the staged reviews with their labels and branch to ``files`` CSV files (default:
    as many as tasks run at once) and reads them back."""
    staged = enrich.stored_staged_reviews(spark, tables_dir, "id", "banque_id", "note", "date_review", "auteur", "commentaire")
    enriched, _ = enrich.enrich_reviews(staged, enrich.language_model(spark, tables_dir), read_table(spark, tables_dir, "sentiment_lexicon"),
                                        run=enrich.topic_run(spark, tables_dir))
    flat = flat_reviews(enriched, read_table(spark, tables_dir, "branches"))
    path = path or f"{job_dir(spark, 'dashboard_review_export')}/reviews_csv"
    csv_io.write_quoted_csv(flat.repartition(files or spark.sparkContext.defaultParallelism), path)
    return csv_io.read_csv(spark, path, flat.schema)


def topic_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and dominant topic: staged reviews, how many are negative by the lexicon, their
    share, and its change from the topic's previous month with reviews.

    Negatives are counted, not filtered: a filter on the label would be evaluated for every
    raw review before copies are dropped."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews")).where(F.col("date_review").isNotNull())
    scored = sentiment.score_sentiment(staged, read_table(spark, tables_dir, "sentiment_lexicon"), keep=("date_review",))
    monthly = (scored.join(enrich.topic_run(spark, tables_dir).dominant(), "id").groupBy(period_start("date_review", "month").alias("month"), "topic")
               .agg(F.count("*").alias("reviews"), F.count(F.when(F.col("sentiment") == "Negative", 1)).alias("negative")))
    share = F.col("negative") / F.col("reviews")
    return monthly.select("month", "topic", "reviews", "negative", share.alias("negative_share"),
                          (share - F.lag(share).over(Window.partitionBy("topic").orderBy("month"))).alias("share_change"))


def learn_sentiment_from_ratings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Learns sentiment from the ratings of four in five staged reviews and labels every stored
    review by its text.  The model, and its accuracy on the reviews held out, are written to
    ``path`` (default: a fresh folder)."""
    path = path or job_dir(spark, "rating_sentiment")
    reviews = read_table(spark, tables_dir, "reviews")
    staged = enrich.stored_staged_reviews(spark, tables_dir, "id", "note", "commentaire")
    model = rating_sentiment.fit_rating_sentiment(staged.where(F.col("id") % HELD_OUT != 0))
    model.write().save(f"{path}/model")
    held_out = staged.where(F.col("id") % HELD_OUT == 0)
    write_table(rating_sentiment.rating_agreement(held_out, rating_sentiment.label_by_text(held_out, model)), f"{path}/accuracy")
    return rating_sentiment.label_by_text(reviews, model)


def compact_review_archive(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Compacts the fetched reviews of all earlier weeks, then adds the latest week to the
    archive written; both versions stay below ``path`` (default: a fresh folder)."""
    path = path or job_dir(spark, "review_archive")
    details = read_table(spark, tables_dir, "place_details").withColumn("week", week_start("fetched_at"))
    latest = details.agg(F.max("week")).first()[0]
    write_table(archive.compact_archive(details.where(F.col("week") < F.lit(latest))), f"{path}/earlier")
    write_table(archive.compact_archive(details.where(F.col("week") == F.lit(latest)), spark.read.parquet(f"{path}/earlier")), f"{path}/latest")
    return spark.read.parquet(f"{path}/latest")


COMPACT_REVIEW_ARCHIVE_SQL = f"""SELECT place_id AS banque_id, rating AS note, time AS date_review, author_name AS auteur, text AS commentaire,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched, count(*) AS fetches
FROM ({_DETAIL_REVIEWS_SQL}) GROUP BY ALL"""
