"""Dashboard indicators over the staged reviews and the branch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import kpis, staging
from branchlens.operators.banks import place_banks
from branchlens.plans.sql import PLACE_BANKS_CTE, REVIEW_BANKS_CTE, STAGED_REVIEWS_CTE, month_sql, week_sql
from branchlens.tables import read_table


def _staged_and_banks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return staged, place_banks(read_table(spark, tables_dir, "branches"))


REVIEW_BANKS_SQL_PREFIX = f"WITH {STAGED_REVIEWS_CTE}, {PLACE_BANKS_CTE}, {REVIEW_BANKS_CTE}"


def avg_rating_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average star rating per bank with review and rated counts."""
    return kpis.avg_rating_by_bank(*_staged_and_banks(spark, tables_dir))


AVG_RATING_BY_BANK_SQL = f"""{REVIEW_BANKS_SQL_PREFIX}
SELECT bank_name, count(*) AS reviews, count(note) AS rated, CAST(sum(note) AS BIGINT) AS note_sum,
       CAST(sum(note) AS DOUBLE) / nullif(count(note), 0) AS avg_note
FROM rb GROUP BY bank_name"""


def bank_rating_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating per bank and month, with the change from the bank's previous month."""
    return kpis.bank_rating_trend(*_staged_and_banks(spark, tables_dir), period="month")


BANK_RATING_TREND_MONTHLY_SQL = f"""{REVIEW_BANKS_SQL_PREFIX},
m AS (SELECT bank_name, {month_sql('date_review')} AS month, count(*) AS reviews,
             CAST(sum(note) AS DOUBLE) / nullif(count(note), 0) AS avg_note
      FROM rb WHERE date_review IS NOT NULL GROUP BY 1, 2)
SELECT bank_name, month, reviews, avg_note,
       avg_note - lag(avg_note) OVER (PARTITION BY bank_name ORDER BY month) AS avg_note_change
FROM m"""


def review_volume_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged reviews per bank and ISO week (Monday start, UTC)."""
    return kpis.review_volume_by_bank(*_staged_and_banks(spark, tables_dir), period="week")


REVIEW_VOLUME_BY_WEEK_SQL = f"""{REVIEW_BANKS_SQL_PREFIX}
SELECT bank_name, {week_sql('date_review')} AS week_start, count(*) AS reviews
FROM rb WHERE date_review IS NOT NULL GROUP BY 1, 2"""


def rating_histogram_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per bank and star rating."""
    return kpis.rating_histogram(*_staged_and_banks(spark, tables_dir))


RATING_HISTOGRAM_BY_BANK_SQL = f"""{REVIEW_BANKS_SQL_PREFIX}
SELECT bank_name, note, count(*) AS reviews FROM rb GROUP BY 1, 2"""


def top_branches_by_rating(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten best-rated reviewed places of each bank."""
    return kpis.top_places_by_rating(*_staged_and_banks(spark, tables_dir), n=n)


TOP_BRANCHES_BY_RATING_SQL = f"""{REVIEW_BANKS_SQL_PREFIX},
p AS (SELECT bank_name, banque_id, count(*) AS rated, CAST(sum(note) AS DOUBLE) / count(*) AS avg_note
      FROM rb WHERE note IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY bank_name ORDER BY avg_note DESC, rated DESC, banque_id) AS rank
      FROM p)
SELECT bank_name, CAST(rank AS INTEGER) AS rank, banque_id AS place_id, rated, avg_note FROM r WHERE rank <= 10"""


def review_volume_by_period(spark: SparkSession, tables_dir: str, period: str = "month") -> DataFrame:
    """Staged reviews per day, week, month or year, with each period's share."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return kpis.review_volume(staged, period=period)


REVIEW_VOLUME_BY_PERIOD_SQL = f"""WITH {STAGED_REVIEWS_CTE},
p AS (SELECT {month_sql('date_review')} AS period_start, count(*) AS reviews
      FROM staged WHERE date_review IS NOT NULL GROUP BY 1)
SELECT period_start, reviews, reviews / sum(reviews) OVER () AS share FROM p"""


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors with their staged reviews, distinct places and average rating."""
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return kpis.reviewer_activity(staged)


REVIEWER_ACTIVITY_SQL = f"""WITH {STAGED_REVIEWS_CTE}
SELECT auteur, count(*) AS reviews, count(DISTINCT banque_id) AS places,
       CAST(sum(note) AS DOUBLE) / nullif(count(note), 0) AS avg_note
FROM staged WHERE auteur IS NOT NULL GROUP BY auteur"""


def approx_distinct_reviewers_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact review counts and approximate distinct authors per bank."""
    return kpis.distinct_authors_by_bank(*_staged_and_banks(spark, tables_dir))


def approx_comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile comment length per bank."""
    return kpis.comment_length_quantiles(*_staged_and_banks(spark, tables_dir))


APPROX_COMMENT_LENGTH_QUANTILES_SQL = f"""{REVIEW_BANKS_SQL_PREFIX},
r AS (SELECT bank_name, length(commentaire) AS len,
             row_number() OVER (PARTITION BY bank_name ORDER BY length(commentaire)) AS rn,
             count(*) OVER (PARTITION BY bank_name) AS n FROM rb)
SELECT bank_name, max(n) AS reviews,
       CAST(min(CASE WHEN rn >= ceil(0.5 * n) THEN len END) AS INTEGER) AS p50,
       CAST(min(CASE WHEN rn >= ceil(0.9 * n) THEN len END) AS INTEGER) AS p90,
       CAST(min(CASE WHEN rn >= ceil(0.99 * n) THEN len END) AS INTEGER) AS p99
FROM r GROUP BY bank_name"""


# Labelled reviews (with a ``sentiment`` column) -------------------------------------------------


def satisfaction_trend_monthly_of(enriched: DataFrame) -> DataFrame:
    """Monthly average rating and positive share of labelled reviews, after staging."""
    return kpis.satisfaction_trend(staging.staged_review_rows(enriched), period="month")


def sentiment_distribution_by_bank_of(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    """Share of each sentiment label per bank and overall, after staging."""
    return kpis.sentiment_distribution(staging.staged_review_rows(enriched), place_banks(branches))


def bank_scorecard_of(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per bank: places, reviews, rating, sentiment shares and review period."""
    return kpis.bank_scorecard(staging.staged_review_rows(enriched), place_banks(branches))



def review_burst_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a place got far more staged reviews than in its own earlier
    weeks: review bursts worth a look before they move a bank's indicators."""
    return kpis.review_burst_weeks(staging.staged_review_rows(read_table(spark, tables_dir, "reviews")))


REVIEW_BURST_WEEKS_SQL = f"""WITH {STAGED_REVIEWS_CTE},
pw AS (SELECT banque_id, {week_sql('date_review')} AS week_start, count(*) AS reviews
       FROM staged WHERE date_review IS NOT NULL AND banque_id IS NOT NULL GROUP BY 1, 2),
span AS (SELECT banque_id, min(week_start) AS f, max(week_start) AS l FROM pw GROUP BY 1),
grid AS (SELECT banque_id,
                CAST(unnest(generate_series(f::TIMESTAMP, l::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week_start
         FROM span),
filled AS (SELECT g.banque_id, g.week_start, coalesce(pw.reviews, 0) AS reviews
           FROM grid g LEFT JOIN pw ON pw.banque_id = g.banque_id AND pw.week_start = g.week_start),
h AS (SELECT *, count(*) OVER w AS prior_weeks, avg(reviews) OVER w AS prior_mean,
             stddev_pop(reviews) OVER w AS prior_std
      FROM filled
      WINDOW w AS (PARTITION BY banque_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT banque_id, week_start, reviews, prior_weeks, prior_mean, prior_std,
       CASE WHEN prior_std > 0 THEN (reviews - prior_mean) / prior_std END AS z_score
FROM h WHERE prior_weeks >= 4 AND reviews >= 3 AND reviews - prior_mean > 3.0 * prior_std"""
