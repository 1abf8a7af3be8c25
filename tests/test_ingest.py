"""Ingest jobs compared with their reference SQL over the test tables."""

import pytest

from branchlens.operators.ingest import searched_token_counts
from branchlens.plans import ingest
from tests.oracle import assert_same

CASES = [
    (ingest.flatten_places, ingest.FLATTEN_PLACES_SQL),
    (ingest.flatten_reviews, ingest.FLATTEN_REVIEWS_SQL),
    (ingest.attach_place_details, ingest.ATTACH_PLACE_DETAILS_SQL),
    (ingest.wide_review_csv_files, ingest.WIDE_REVIEW_CSV_FILES_SQL),
    (ingest.first_five_hits, ingest.FIRST_FIVE_HITS_SQL),
    (ingest.branches_within_radius, ingest.BRANCHES_WITHIN_RADIUS_SQL),
    (ingest.nearby_branch_reviews, ingest.NEARBY_BRANCH_REVIEWS_SQL),
    (ingest.match_places_to_queries, ingest.MATCH_PLACES_TO_QUERIES_SQL),
    (ingest.insert_new_places, ingest.INSERT_NEW_PLACES_SQL),
    (ingest.places_from_reviews, ingest.PLACES_FROM_REVIEWS_SQL),
    (ingest.ingest_counts, ingest.INGEST_COUNTS_SQL),
    (ingest.append_reviews_with_ids, ingest.APPEND_REVIEWS_WITH_IDS_SQL),
    (ingest.daily_review_ingest, ingest.DAILY_REVIEW_INGEST_SQL),
    (ingest.brand_ids_get_or_create, ingest.BRAND_IDS_GET_OR_CREATE_SQL),
    (ingest.search_hit_quality, ingest.SEARCH_HIT_QUALITY_SQL),
    (ingest.fetch_run_summary, ingest.FETCH_RUN_SUMMARY_SQL),
    (ingest.review_fetch_delay, ingest.REVIEW_FETCH_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_io_roundtrips(spark, sf01):
    from branchlens.plans import io
    assert_same(io.json_history_roundtrip(spark, sf01), sf01, io.JSON_HISTORY_ROUNDTRIP_SQL)
    assert_same(io.csv_branch_roundtrip(spark, sf01), sf01, io.CSV_BRANCH_ROUNDTRIP_SQL)


def test_json_arrays_read_back(spark):
    from branchlens.session import job_dir
    from branchlens.sources import json_io
    rows = [("p", n, None, "Élodie", 'say "hi"\n') for n in range(25)]
    table = spark.createDataFrame(rows, json_io.HISTORY_SCHEMA)
    path = json_io.write_json_arrays(table, job_dir(spark, "test"), records=10)
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert len(lines) >= 3 and all(line.startswith("[{") and "Élodie" in line for line in lines)
    assert sorted(map(tuple, json_io.read_json_history(spark, path).collect())) == rows


def test_only_searched_tokens_are_counted(spark):
    rows = spark.createDataFrame([(["atlas", "rue", str(n)],) for n in range(100)], "_ptok array<string>")
    queries = spark.createDataFrame([("Atlas Fes", ["atlas", "fes"]), ("Atlas 7", ["atlas", "7"])], "query string, _qtok array<string>")
    assert {tuple(r) for r in searched_token_counts(rows, queries).collect()} == {("atlas", 100), ("7", 1)}
