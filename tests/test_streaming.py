"""Streaming jobs: final results against the batch definitions, and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from branchlens.operators import ingest
from branchlens.plans import streaming
from branchlens.session import job_dir
from branchlens.streaming import streams
from tests.oracle import assert_same, spark_rows

CASES = [
    (streaming.streaming_review_volume, streaming.STREAMING_REVIEW_VOLUME_SQL),
    (streaming.streaming_review_dedup, streaming.STREAMING_REVIEW_DEDUP_SQL),
    (streaming.streaming_fetch_monitor, streaming.STREAMING_FETCH_MONITOR_SQL),
    (streaming.streaming_bank_rating, streaming.STREAMING_BANK_RATING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_ingest_stream_equals_batch_load(spark, sf01):
    added = streaming.streaming_review_ingest(spark, sf01)
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    expected = ingest.review_batch(spark.read.parquet(f"{sf01}/place_details.parquet")).drop(
        "fetched_at", "place_id", "position")
    assert spark_rows(added.drop("id")) == spark_rows(expected)
    assert added.select("id").distinct().count() == added.count()
    assert added.agg(F.min("id")).first()[0] > reviews.agg(F.max("id")).first()[0]


def _land(df, folder, name):
    # Lands one new file in the folder, as an upstream writer would.
    staging_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(staging_dir + "/out")
    part = [f for f in os.listdir(staging_dir + "/out") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging_dir, "out", part), os.path.join(folder, name + ".parquet"))


def test_restart_neither_loses_nor_repeats(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(run, "landing")
    # Two landed parts of the review table in id order, the second arriving after a stop.
    cut = reviews.approxQuantile("id", [0.5], 0.0)[0]
    _land(reviews.where(F.col("id") <= cut), landing, "part1")
    source = streams.stream_files(spark, landing, reviews.schema)
    ck, sink, dedup_out, dedup_ck = (os.path.join(run, x) for x in ("ck", "sink", "dd", "ddck"))
    streams.weekly_volume_stream(source, sink, ck)
    streams.dedup_stream(source, dedup_out, dedup_ck)
    _land(reviews.where(F.col("id") > cut), landing, "part2")
    source = streams.stream_files(spark, landing, reviews.schema)
    streams.weekly_volume_stream(source, sink, ck)
    streams.dedup_stream(source, dedup_out, dedup_ck)
    # A third run with nothing new changes nothing.
    streams.weekly_volume_stream(source, sink, ck)
    streams.dedup_stream(source, dedup_out, dedup_ck)
    assert_same(streams.latest_per_key(spark, sink, ["week_start"]), sf01, streaming.STREAMING_REVIEW_VOLUME_SQL)
    assert_same(streams.first_copies(spark, dedup_out), sf01, streaming.STREAMING_REVIEW_DEDUP_SQL)


def test_ingest_stream_restart_equals_one_load(spark, sf01):
    details = spark.read.parquet(f"{sf01}/place_details.parquet")
    search = spark.read.parquet(f"{sf01}/place_search.parquet")
    places = spark.read.parquet(f"{sf01}/places.parquet")
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s_dir, d_dir, out = (os.path.join(run, x) for x in ("search", "details", "out"))
    first_d, second_d = details.where("hash(place_id) % 2 = 0"), details.where("hash(place_id) % 2 <> 0")
    _land(search, s_dir, "s1")
    _land(first_d, d_dir, "d1")
    streams.ingest_streams(spark, s_dir, d_dir, places, reviews, out)
    _land(second_d, d_dir, "d2")
    streams.ingest_streams(spark, s_dir, d_dir, places, reviews, out)
    added = streams.ingest_streams(spark, s_dir, d_dir, places, reviews, out)
    expected = ingest.review_batch(details).drop("fetched_at", "place_id", "position")
    assert spark_rows(added.drop("id")) == spark_rows(expected)
    assert added.select("id").distinct().count() == added.count()
    known = places.select("id").union(streams.added_places(spark, out).select("id"))
    assert known.count() == known.distinct().count()


def test_replayed_batch_replaces_its_rows(spark):
    from branchlens.streaming import batches
    sink = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sink")
    write = streams.publish_batches(sink)
    first = spark.createDataFrame([("w1", 3), ("w2", 1)], "week_start string, reviews long")
    write(first, 0)
    write(spark.createDataFrame([("w1", 5)], "week_start string, reviews long"), 1)
    # Batch 1 runs again after a failure, with the same input.
    write(spark.createDataFrame([("w1", 5)], "week_start string, reviews long"), 1)
    got = {r["week_start"]: r["reviews"] for r in streams.latest_per_key(spark, sink, ["week_start"]).collect()}
    assert got == {"w1": 5, "w2": 1}
    # An attempt that never committed (no _SUCCESS marker) is ignored.
    broken = os.path.join(sink, f"{streams.BATCH_COL}=2", "attempt=9999999999999-deadbeef")
    spark.createDataFrame([("w1", 99)], "week_start string, reviews long").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert 2 not in batches.committed(spark, sink, streams.BATCH_COL)
    got = {r["week_start"]: r["reviews"] for r in streams.latest_per_key(spark, sink, ["week_start"]).collect()}
    assert got == {"w1": 5, "w2": 1}


def test_bank_totals_replay_counts_once(spark):
    branches = spark.createDataFrame([("P1", "Bank A", "x", "a", 1.0, 1.0)],
                                     "place_id string, bank_name string, branch_name string, address string, "
                                     "latitude double, longitude double")
    sink = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "totals")
    step = streams.bank_totals_step(branches, sink)
    schema = "id long, banque_id string, note int, date_review timestamp, auteur string, commentaire string"
    b0 = spark.createDataFrame([(1, "P1", 4, None, "u", "good"), (2, "ZZ", None, None, "v", "ok")], schema)
    b1 = spark.createDataFrame([(3, "P1", 2, None, "w", "slow")], schema)
    step(b0, 0)
    step(b1, 1)
    step(b1, 1)
    got = {r["bank_name"]: (r["reviews"], r["rated"], r["avg_note"]) for r in streams.bank_rating(spark, sink).collect()}
    assert got == {"bank a": (2, 2, 3.0), None: (1, 0, None)}


def test_landing_resumes_after_a_broken_text(spark):
    """Responses made up for the test; one text is deliberately cut."""
    root = job_dir(spark, "test")
    places = spark.createDataFrame([("known", "Old name", "")], "id string, nom string, location string")
    reviews = spark.createDataFrame([(7,)], "id long")

    def land(folder, texts):
        spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.mode("append").text(f"{root}/{folder}")

    def load():
        streams.land_json_streams(spark, f"{root}/search", f"{root}/details", places, reviews, f"{root}/out")
        return [(r["malformed"], r["auteur"], r["raw"]) for r in streams.landed_rows(spark, f"{root}/out").collect()]

    def details(author):
        return f'{{"place_id":"p","fetched_at":"2024-01-01T00:00:00.000001Z","result":{{"reviews":[{{"author_name":"{author}","text":null}}]}}}}'

    land("search", ['{"query":"q","fetched_at":"2024-01-01T00:00:00Z","results":[{"place_id":"known","name":"New"},{"place_id":"p"}]}'])
    land("details", [details("Ana"), details("Élodie")[:40], '{"place_id":"gone"}'])
    first = [(False, "Ana", None), (True, None, details("Élodie")[:40])]
    assert sorted(load(), key=str) == first
    assert sorted(load(), key=str) == first
    land("details", [details("Zoé"), "not JSON"])
    land("search", ['{"query":"q","results":[{"place_id":"p"},{"place_id":"r"}]}', "["])
    assert sorted(load(), key=str) == sorted([*first, (False, "Zoé", None), (True, None, "not JSON"), (True, None, "[")], key=str)
    assert [r["id"] for r in streams.added_places(spark, f"{root}/out").orderBy("id").collect()] == ["p", "r"]
    assert sorted(r["id"] for r in spark.read.parquet(f"{root}/out/reviews_added").collect()) == [8, 9]


def test_a_lower_id_in_a_later_batch_is_no_new_review(spark):
    """Reviews made up for the test."""
    folder, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), job_dir(spark, "test")
    schema = "id long, banque_id string, note int, date_review timestamp, auteur string, commentaire string"
    for ids in ([10, 12], [5, 11]):
        _land(spark.createDataFrame([(i, "p", 3, None, "Ana", "bien" if i != 11 else "mal") for i in ids], schema), folder, f"{ids[0]}.parquet")
        streams.dedup_stream(streams.stream_files(spark, folder), f"{root}/out", f"{root}/checkpoint")
        found = sorted(r["id"] for r in streams.first_copies(spark, f"{root}/out").collect())
    assert found == [10, 11]
