"""Streaming jobs run over the stored tables: each processes what is available,
stops, and returns the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.plans.model import DEDUP_REVIEWS_FIRST_ID_SQL
from branchlens.plans.report import REVIEW_BANKS_SQL_PREFIX
from branchlens.plans.sql import week_sql
from branchlens.session import job_dir
from branchlens.streaming import streams
from branchlens.tables import read_table, table_path


def streaming_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_review_ingest")
    return streams.ingest_streams(spark, table_path(tables_dir, "place_search"),
                                  table_path(tables_dir, "place_details"), read_table(spark, tables_dir, "places"),
                                  read_table(spark, tables_dir, "reviews"), out)


def streaming_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_review_volume")
    streams.weekly_volume_stream(streams.stream_files(spark, table_path(tables_dir, "reviews")),
                                 f"{out}/weekly_volume", f"{out}/_checkpoint")
    return streams.latest_per_key(spark, f"{out}/weekly_volume", ["week_start"])


STREAMING_REVIEW_VOLUME_SQL = (f"SELECT {week_sql('date_review')} AS week_start, count(*) AS reviews FROM reviews "
                               "WHERE date_review IS NOT NULL GROUP BY 1")


def streaming_review_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_review_dedup")
    streams.dedup_stream(streams.stream_files(spark, table_path(tables_dir, "reviews")),
                         f"{out}/first_copies", f"{out}/_checkpoint")
    return streams.first_copies(spark, f"{out}/first_copies")


STREAMING_REVIEW_DEDUP_SQL = DEDUP_REVIEWS_FIRST_ID_SQL


def streaming_fetch_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_fetch_monitor")
    streams.fetch_monitor_stream(streams.stream_files(spark, table_path(tables_dir, "place_details")),
                                 f"{out}/runs", f"{out}/_checkpoint")
    return streams.latest_per_key(spark, f"{out}/runs", ["week_start"]).select(
        "week_start", "responses", "failed", "no_reviews", "reviews")


STREAMING_FETCH_MONITOR_SQL = """SELECT CAST(date_trunc('week', timezone('UTC', fetched_at)) AS DATE) AS week_start,
       count(*) AS responses, count(CASE WHEN result IS NULL THEN 1 END) AS failed,
       count(CASE WHEN result IS NOT NULL AND coalesce(len(result.reviews), 0) = 0 THEN 1 END) AS no_reviews,
       CAST(coalesce(sum(len(result.reviews)), 0) AS BIGINT) AS reviews
FROM place_details GROUP BY 1"""


def streaming_bank_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copies of the streamed reviews feed running per-bank totals, batch by
    batch, in the same stream."""
    out = job_dir(spark, "streaming_bank_rating")
    step = streams.bank_totals_step(read_table(spark, tables_dir, "branches"), f"{out}/bank_rating")
    streams.dedup_stream(streams.stream_files(spark, table_path(tables_dir, "reviews")),
                         f"{out}/first_copies", f"{out}/_checkpoint", then=step)
    return streams.bank_rating(spark, f"{out}/bank_rating")


STREAMING_BANK_RATING_SQL = f"""{REVIEW_BANKS_SQL_PREFIX}
SELECT bank_name, count(*) AS reviews, count(note) AS rated,
       CAST(sum(note) AS DOUBLE) / nullif(count(note), 0) AS avg_note
FROM rb GROUP BY bank_name"""
