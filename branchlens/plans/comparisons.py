"""Jobs that compare banks and branches with others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import comparisons, staging
from branchlens.operators.banks import place_banks
from branchlens.plans.report import REVIEW_BANKS_SQL_PREFIX
from branchlens.plans.sql import STAGED_REVIEWS_CTE, clean_sql, tokens_sql
from branchlens.session import job_dir
from branchlens.tables import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))


def branch_rating_vs_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's average rating beside that of the other branches within 5 km."""
    return comparisons.rating_vs_neighbours(_staged(spark, tables_dir), read_table(spark, tables_dir, "branches"))


BRANCH_RATING_VS_NEIGHBOURS_SQL = f"""WITH {STAGED_REVIEWS_CTE},
r AS (SELECT banque_id AS place_id, count(*) AS rated, avg(note) AS avg_note FROM staged WHERE note IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT r.*, latitude, longitude FROM branches b JOIN r ON r.place_id = b.place_id
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT DISTINCT a.place_id, b.place_id AS other, b.avg_note FROM p a JOIN p b ON a.place_id <> b.place_id
      AND 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(a.latitude) - radians(b.latitude)) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(a.longitude) - radians(b.longitude)) / 2), 2)))) <= 5000),
c AS (SELECT place_id, count(*) AS neighbours, avg(avg_note) AS neighbour_avg FROM n GROUP BY place_id)
SELECT DISTINCT p.place_id, rated, avg_note, coalesce(neighbours, 0) AS neighbours, neighbour_avg
FROM p LEFT JOIN c ON c.place_id = p.place_id"""


def complaint_terms_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each bank's low-rated reviews, with the count to expect from everyone's."""
    path = f"{job_dir(spark, 'complaint_terms')}/by_place"
    comparisons.complaint_terms_by_place(_staged(spark, tables_dir)).write.parquet(path)
    return comparisons.complaint_terms_by_bank(spark.read.parquet(path), place_banks(read_table(spark, tables_dir, "branches")))


COMPLAINT_TERMS_BY_BANK_SQL = f"""{REVIEW_BANKS_SQL_PREFIX},
a AS (SELECT term, count(*) AS n FROM (SELECT unnest(list_distinct({tokens_sql('commentaire')})) AS term FROM staged WHERE note <= 2) GROUP BY term),
b AS (SELECT bank_name, count(*) AS n FROM rb WHERE note <= 2 GROUP BY bank_name),
t AS (SELECT bank_name, term, count(*) AS reviews FROM (SELECT bank_name, unnest(list_distinct({tokens_sql('commentaire')})) AS term
      FROM rb WHERE note <= 2) GROUP BY bank_name, term)
SELECT t.bank_name, t.term, t.reviews, b.n * (a.n / (SELECT count(*) FROM staged WHERE note <= 2)) AS expected
FROM t JOIN a ON a.term = t.term JOIN b ON b.bank_name IS NOT DISTINCT FROM t.bank_name"""


def like_for_like_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bank's rating against the year before, over the same places in the same shares."""
    return comparisons.like_for_like_rating(_staged(spark, tables_dir), place_banks(read_table(spark, tables_dir, "branches")))


LIKE_FOR_LIKE_RATING_SQL = f"""{REVIEW_BANKS_SQL_PREFIX},
y AS (SELECT banque_id, CAST(year(timezone('UTC', date_review)) AS INTEGER) AS year, count(*) AS n, avg(note) AS m
      FROM staged WHERE note IS NOT NULL AND date_review IS NOT NULL GROUP BY ALL)
SELECT b.bank_name, n.year, count(*) AS places, sum(p.n * p.m) / sum(p.n) AS note_before, sum(p.n * n.m) / sum(p.n) AS note_now
FROM y n JOIN y p ON p.banque_id = n.banque_id AND p.year = n.year - 1 LEFT JOIN banks b ON b.place_id = n.banque_id GROUP BY ALL"""


def bank_ranking_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The banks of each searched city, ranked by average rating."""
    return comparisons.bank_ranking_by_city(_staged(spark, tables_dir), read_table(spark, tables_dir, "branches"),
                                            read_table(spark, tables_dir, "search_queries"))


def _words(expr: str) -> str:
    return f"array_to_string({tokens_sql(expr)}, ' ')"


BANK_RANKING_BY_CITY_SQL = f"""WITH {STAGED_REVIEWS_CTE},
c AS (SELECT DISTINCT ltrim(substr(q, length(b) + 1)) AS city FROM (SELECT {_words('query')} AS q, {_words('bank_name')} AS b FROM search_queries)
      WHERE starts_with(q || ' ', b || ' ') AND ltrim(substr(q, length(b) + 1)) NOT IN ('', 'maroc')),
l AS (SELECT DISTINCT place_id, {clean_sql('bank_name')} AS bank_name, ' ' || coalesce({_words("coalesce(address, '')")}, '') || ' ' AS address
      FROM branches WHERE place_id IS NOT NULL AND bank_name IS NOT NULL),
p AS (SELECT DISTINCT c.city, l.bank_name, l.place_id FROM l LEFT JOIN c ON contains(l.address, ' ' || c.city || ' ')),
r AS (SELECT banque_id, count(*) AS rated, sum(note) AS notes FROM staged WHERE note IS NOT NULL GROUP BY 1),
g AS (SELECT city, bank_name, count(*) AS places, CAST(sum(rated) AS BIGINT) AS rated, CAST(sum(notes) AS DOUBLE) / sum(rated) AS avg_note
      FROM p JOIN r ON r.banque_id = p.place_id GROUP BY city, bank_name)
SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY avg_note DESC) AS INTEGER) AS rank FROM g"""
