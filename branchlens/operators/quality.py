"""Data-quality tests and reports on the directory, the reviews and the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.operators.staging import REVIEW_KEY


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Failing rows of a not-null test: every row whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Failing values of a uniqueness test: repeated non-NULL values with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def test_suite(targets: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Runs not_null and unique on each (model, frame, column) target.

    Returns one row per test with its failure count; each count is an aggregate
    with map-side partial counting."""
    rows = []
    for model, df, col in targets:
        nn = check_not_null(df, col).agg(F.count(F.lit(1)).alias("failures"))
        un = check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
        for test, frame in (("not_null", nn), ("unique", un)):
            rows.append(frame.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                     F.lit(test).alias("test"), F.col("failures").cast("long").alias("failures")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == 0)


def branch_name_collisions(stg_branches: DataFrame) -> DataFrame:
    """Cleaned branch names held by more than one place."""
    return (stg_branches.where(F.col("branch_name").isNotNull()).groupBy("branch_name")
            .agg(F.countDistinct("place_id").alias("places"), F.count(F.lit(1)).alias("staged_rows"))
            .where(F.col("places") > 1))


def conflicting_branch_rows(stg_branches: DataFrame) -> DataFrame:
    """Places that keep several staged rows, with how many distinct names and
    coordinates they carry (NULL counts as a value)."""
    return (stg_branches.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.countDistinct(F.struct("bank_name")).alias("bank_names"),
        F.countDistinct(F.struct("branch_name")).alias("branch_names"),
        F.countDistinct(F.struct("latitude", "longitude")).alias("coordinates"))
        .where(F.col("staged_rows") > 1))


def orphan_reviews(staged: DataFrame, stg_branches: DataFrame) -> DataFrame:
    """Reviewed places missing from the staged directory."""
    per_place = staged.groupBy("banque_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("date_review").alias("first_review"),
        F.max("date_review").alias("last_review"))
    known = stg_branches.select(F.col("place_id").alias("banque_id")).distinct()
    return per_place.join(known, "banque_id", "left_anti")


def places_without_reviews(branches: DataFrame, staged: DataFrame) -> DataFrame:
    """Directory places (with a brand) that no staged review names."""
    listed = (branches.where(F.col("place_id").isNotNull() & F.col("bank_name").isNotNull())
              .select("place_id").distinct())
    reviewed = staged.select(F.col("banque_id").alias("place_id")).distinct()
    return listed.join(reviewed, "place_id", "left_anti")


def duplicate_review_report(reviews: DataFrame, keys: Sequence[str] = REVIEW_KEY) -> DataFrame:
    """Per place: rows, re-fetched copies, and copies whose rating differs from the
    kept (lowest-id) copy; NULL against a value counts as different."""
    # One row per key and rating, so that many copies of one review never meet in a task.
    per_note = reviews.groupBy(*keys, "note").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
    w = Window.partitionBy(*keys).orderBy(F.col("_id").asc_nulls_last())
    marked = per_note.withColumn("_kept", F.row_number().over(w) == 1)
    per_place = marked.groupBy("banque_id").agg(
        F.sum("_n").alias("rows"), (F.sum("_n") - F.count(F.when(F.col("_kept"), 1))).alias("copies"),
        F.coalesce(F.sum(F.when(~F.col("_kept"), F.col("_n"))), F.lit(0)).alias("edited"))
    return per_place.where(F.col("copies") > 0)
