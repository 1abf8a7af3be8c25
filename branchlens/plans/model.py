"""Model run: staging, dimensions and the review fact (the star schema)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators import quality, staging, star
from branchlens.plans.sql import STAGED_BRANCHES_CTE, STAGED_REVIEWS_CTE
from branchlens.session import job_dir
from branchlens.sources.tables_io import write_table
from branchlens.tables import read_table


def star_fact(enriched: DataFrame, branches: DataFrame) -> DataFrame:
    """The review fact as :func:`build_star` builds it, as one lazy plan that writes
    nothing, for jobs that need the fact alone."""
    stg_r = staging.stage_reviews(enriched)
    stg_b = staging.stage_branches(branches)
    return star.fact_reviews(stg_r, stg_b, star.dim_sentiment(stg_r))


def build_star(enriched: DataFrame, branches: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Stages reviews and branches, builds the four dimensions and the fact, and
    writes each as a table under ``out_dir``.

    The staged tables are written first and read back: the dimensions and the
    fact all start from them, so each is computed once.  Tables that do not depend
    on each other are written by concurrent Spark jobs.  Place ids repeated among
    the staged branches, which multiply fact rows, are written as a quality report."""
    spark = enriched.sparkSession
    out: dict[str, DataFrame] = {}

    def publish(items: dict[str, DataFrame]) -> None:
        def write(name: str, df: DataFrame) -> None:
            write_table(df, f"{out_dir}/{name}")
        with ThreadPoolExecutor(max_workers=len(items)) as pool:
            for f in [pool.submit(write, n, df) for n, df in items.items()]:
                f.result()
        for name in items:
            out[name] = spark.read.parquet(f"{out_dir}/{name}")

    publish({"stg_avis_clean": staging.stage_reviews(enriched), "stg_banque": staging.stage_branches(branches)})
    stg_r, stg_b = out["stg_avis_clean"], out["stg_banque"]
    publish({"dim_bank": star.dim_bank(stg_b), "dim_branch": star.dim_branch(stg_b),
             "dim_location": star.dim_location(stg_b), "dim_sentiment": star.dim_sentiment(stg_r),
             "repeated_staged_place_ids": quality.check_unique(stg_b, "place_id")})
    publish({"fact_reviews": star.fact_reviews(stg_r, stg_b, out["dim_sentiment"])})
    return out


def stage_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged branch directory, written as a table and read back."""
    path = f"{job_dir(spark, 'stage_branches')}/stg_banque"
    write_table(staging.stage_branches(read_table(spark, tables_dir, "branches")), path)
    return spark.read.parquet(path)


STAGE_BRANCHES_SQL = f"WITH {STAGED_BRANCHES_CTE} SELECT * FROM stg_branches"


def dim_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_bank(staging.stage_branches(read_table(spark, tables_dir, "branches")))


DIM_BANK_SQL = f"WITH {STAGED_BRANCHES_CTE} SELECT place_id AS bank_id, bank_name, branch_name FROM stg_branches"


def dim_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_branch(staging.stage_branches(read_table(spark, tables_dir, "branches")))


DIM_BRANCH_SQL = (f"WITH {STAGED_BRANCHES_CTE} SELECT place_id AS branch_id, place_id AS bank_id, branch_name "
                  "FROM stg_branches WHERE branch_name IS NOT NULL")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_location(staging.stage_branches(read_table(spark, tables_dir, "branches")))


DIM_LOCATION_SQL = (f"WITH {STAGED_BRANCHES_CTE} SELECT md5(place_id) AS location_id, place_id, lower(address) AS address, "
                    "latitude, longitude FROM stg_branches WHERE latitude IS NOT NULL AND longitude IS NOT NULL")


def dedup_reviews_first_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.keep_first(read_table(spark, tables_dir, "reviews"))


DEDUP_REVIEWS_FIRST_ID_SQL = """
SELECT id, banque_id, note, date_review, auteur, commentaire FROM (
  SELECT *, row_number() OVER (PARTITION BY auteur, commentaire, banque_id, date_review ORDER BY id) AS _rn
  FROM reviews) WHERE _rn = 1"""


def drop_empty_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.drop_empty_text(read_table(spark, tables_dir, "reviews"))


DROP_EMPTY_COMMENTS_SQL = "SELECT * FROM reviews WHERE commentaire IS NOT NULL AND commentaire <> ''"


def reviews_with_branch_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return star.reviews_with_branch_name(staged, staging.stage_branches(read_table(spark, tables_dir, "branches")))


REVIEWS_WITH_BRANCH_NAME_SQL = f"""WITH {STAGED_REVIEWS_CTE}, {STAGED_BRANCHES_CTE}
SELECT s.id, s.banque_id, b.branch_name FROM staged s LEFT JOIN stg_branches b ON b.place_id = s.banque_id"""


def fact_inflation_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging.staged_review_rows(read_table(spark, tables_dir, "reviews"))
    return star.fact_inflation(staged, staging.stage_branches(read_table(spark, tables_dir, "branches")))


FACT_INFLATION_AS_WRITTEN_SQL = f"""WITH {STAGED_REVIEWS_CTE}, {STAGED_BRANCHES_CTE},
m AS (SELECT branch_name, count(*) AS m FROM stg_branches WHERE branch_name IS NOT NULL GROUP BY branch_name),
per_place AS (
  SELECT b.place_id, count(*) AS s, sum(greatest(coalesce(m.m, 0), 1)) AS a,
         count(b.branch_name) AS n,
         count(CASE WHEN b.latitude IS NOT NULL AND b.longitude IS NOT NULL THEN 1 END) AS l
  FROM stg_branches b LEFT JOIN m ON m.branch_name = b.branch_name GROUP BY b.place_id)
SELECT s.id AS review_id,
       CAST(coalesce(p.s * p.a, 1) AS BIGINT) AS rows_as_written,
       CAST(coalesce(p.s * p.s * greatest(p.n, 1) * greatest(p.l, 1), 1) AS BIGINT) AS rows_by_place
FROM staged s LEFT JOIN per_place p ON p.place_id = s.banque_id"""
