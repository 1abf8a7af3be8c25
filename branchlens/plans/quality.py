"""Data-quality tests and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import quality, staging
from branchlens.plans.sql import STAGED_BRANCHES_CTE, STAGED_REVIEWS_CTE
from branchlens.tables import read_table


def check_not_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows without a place id; empty when the test passes."""
    return quality.check_not_null(read_table(spark, tables_dir, "branches"), "place_id")


CHECK_NOT_NULL_KEYS_SQL = "SELECT * FROM branches WHERE place_id IS NULL"


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place ids listed more than once in the directory, with their counts."""
    return quality.check_unique(read_table(spark, tables_dir, "branches"), "place_id")


CHECK_UNIQUE_KEYS_SQL = ("SELECT place_id, count(*) AS n FROM branches WHERE place_id IS NOT NULL "
                         "GROUP BY place_id HAVING count(*) > 1")


def branch_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.branch_name_collisions(staging.stage_branches(read_table(spark, tables_dir, "branches")))


BRANCH_NAME_COLLISIONS_SQL = f"""WITH {STAGED_BRANCHES_CTE}
SELECT branch_name, count(DISTINCT place_id) AS places, count(*) AS staged_rows
FROM stg_branches WHERE branch_name IS NOT NULL GROUP BY branch_name HAVING count(DISTINCT place_id) > 1"""


def conflicting_branch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_branch_rows(staging.stage_branches(read_table(spark, tables_dir, "branches")))


CONFLICTING_BRANCH_ROWS_SQL = f"""WITH {STAGED_BRANCHES_CTE}
SELECT place_id, count(*) AS staged_rows,
       count(DISTINCT {{'v': bank_name}}) AS bank_names,
       count(DISTINCT {{'v': branch_name}}) AS branch_names,
       count(DISTINCT {{'a': latitude, 'b': longitude}}) AS coordinates
FROM stg_branches GROUP BY place_id HAVING count(*) > 1"""


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return quality.orphan_reviews(staged, staging.stage_branches(read_table(spark, tables_dir, "branches")))


ORPHAN_REVIEWS_SQL = f"""WITH {STAGED_REVIEWS_CTE}, {STAGED_BRANCHES_CTE}
SELECT banque_id, count(*) AS reviews, min(date_review) AS first_review, max(date_review) AS last_review
FROM staged WHERE banque_id NOT IN (SELECT place_id FROM stg_branches) GROUP BY banque_id"""


def branches_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return quality.places_without_reviews(read_table(spark, tables_dir, "branches"), staged)


BRANCHES_WITHOUT_REVIEWS_SQL = f"""WITH {STAGED_REVIEWS_CTE}
SELECT DISTINCT place_id FROM branches
WHERE place_id IS NOT NULL AND bank_name IS NOT NULL AND place_id NOT IN (SELECT banque_id FROM staged)"""


def duplicate_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_review_report(read_table(spark, tables_dir, "reviews"))


DUPLICATE_REVIEW_REPORT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER w AS _rank, first_value(note) OVER w AS _kept
  FROM reviews WINDOW w AS (PARTITION BY auteur, commentaire, banque_id, date_review ORDER BY id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT banque_id, count(*) AS "rows", count(CASE WHEN _rank > 1 THEN 1 END) AS copies,
       count(CASE WHEN _rank > 1 AND note IS DISTINCT FROM _kept THEN 1 END) AS edited
FROM r GROUP BY banque_id HAVING count(CASE WHEN _rank > 1 THEN 1 END) > 0"""
