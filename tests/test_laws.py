"""Laws the jobs promise, checked on the test tables."""

from pyspark.sql import functions as F

from branchlens.operators import ingest
from branchlens.operators.ids import assign_increasing_ids
from branchlens.plans import ingest as ingest_jobs
from branchlens.plans import quality, report
from branchlens.plans.ingest import SEARCH_LAT, SEARCH_LON


def test_larger_radius_never_removes_rows(spark, sf01):
    branches = spark.read.parquet(f"{sf01}/branches.parquet")
    small = ingest.within_radius(branches, SEARCH_LAT, SEARCH_LON, 5000).select("place_id", "address")
    large = ingest.within_radius(branches, SEARCH_LAT, SEARCH_LON, 50000).select("place_id", "address")
    assert small.exceptAll(large).count() == 0
    assert large.count() >= small.count()
    assert small.count() > 0


def test_daily_ingest_then_again_inserts_nothing(spark, sf01):
    details = spark.read.parquet(f"{sf01}/place_details.parquet")
    places = spark.read.parquet(f"{sf01}/places.parquet")
    new = ingest_jobs.daily_review_ingest(spark, sf01)
    assert new.count() > 0
    batch = ingest.review_batch(details)
    again = (batch.select(F.col("banque_id").alias("id")).distinct()
             .join(places.select("id").unionByName(new.select("id")), "id", "left_anti"))
    assert again.count() == 0


def test_loading_into_one_target_twice_inserts_nothing(spark, sf01, tmp_path):
    first = ingest_jobs.insert_new_places(spark, sf01, f"{tmp_path}/places").count()
    assert first > 0 and ingest_jobs.insert_new_places(spark, sf01, f"{tmp_path}/places").count() == 0
    added = ingest_jobs.daily_review_ingest(spark, sf01, f"{tmp_path}/daily").count()
    assert added > 0 and ingest_jobs.daily_review_ingest(spark, sf01, f"{tmp_path}/daily").count() == 0
    ids = spark.read.parquet(f"{tmp_path}/daily/reviews").select("id")
    assert ids.count() == ids.distinct().count() > 0


def test_get_or_create_twice_creates_nothing(spark, sf01):
    brands = ingest_jobs.brand_ids_get_or_create(spark, sf01)
    branches = spark.read.parquet(f"{sf01}/branches.parquet")
    again = ingest.get_or_create_ids(branches.select(F.col("bank_name").alias("name")), brands)
    assert again.count() == brands.count()
    assert brands.select("brand_id").distinct().count() == brands.count()


def test_histogram_sums_to_bank_counts(spark, sf01):
    hist = report.rating_histogram_by_bank(spark, sf01).groupBy("bank_name").agg(F.sum("reviews").alias("n"))
    avg = report.avg_rating_by_bank(spark, sf01).select("bank_name", "reviews")
    got = {r["bank_name"]: r["n"] for r in hist.collect()}
    assert got == {r["bank_name"]: r["reviews"] for r in avg.collect()}


def test_volume_shares_sum_to_one(spark, sf01):
    for period in ("day", "week", "month", "year"):
        total = report.review_volume_by_period(spark, sf01, period).agg(F.sum("share")).first()[0]
        assert abs(total - 1) < 1e-9


def test_quantiles_are_ordered(spark, sf01):
    rows = report.approx_comment_length_quantiles(spark, sf01).collect()
    assert rows and all(r["p50"] <= r["p90"] <= r["p99"] for r in rows)


def test_top_branches_rank_order(spark, sf01):
    rows = report.top_branches_by_rating(spark, sf01).collect()
    by_bank = {}
    for r in rows:
        by_bank.setdefault(r["bank_name"], []).append(r)
    for ranked in by_bank.values():
        ranked.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        keys = [(-r["avg_note"], -r["rated"], r["place_id"]) for r in ranked]
        assert keys == sorted(keys)


def test_unique_check_agrees_with_counts(spark, sf01):
    repeated = quality.check_unique_keys(spark, sf01)
    branches = spark.read.parquet(f"{sf01}/branches.parquet").where(F.col("place_id").isNotNull())
    assert branches.count() - branches.select("place_id").distinct().count() == \
        repeated.agg(F.sum(F.col("n") - 1)).first()[0]


def test_ids_continue_after_existing_maximum(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    top = ingest.max_id(reviews)
    batch = ingest.number_batch(ingest.review_batch(spark.read.parquet(f"{sf01}/place_details.parquet")), top)
    ids = [r["id"] for r in batch.select("id").collect()]
    assert min(ids) == top + 1 and len(set(ids)) == len(ids) == max(ids) - top
    assert assign_increasing_ids(reviews.limit(0), ["id"], 5).count() == 0
