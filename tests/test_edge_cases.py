"""Edge cases of the operators on small rows built here, odd rows included."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.functions import (clean_text, epoch_to_timestamp, haversine_m, period_start, sentiment_label,
                                  surrogate_key, tokenize, week_start)
from branchlens.operators import ids, ingest, quality, staging, star
from branchlens.operators.topics import name_topics
from branchlens.plans import incremental
from branchlens.sources import csv_io, json_io, landed
from branchlens.sources.tables_io import ReloadableTable

REVIEWS = "id long, banque_id string, note int, date_review timestamp, auteur string, commentaire string"
BRANCHES = ("place_id string, bank_name string, branch_name string, address string, "
            "latitude double, longitude double")
T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_clean_text(spark):
    assert one(spark, clean_text(F.lit("Crédit Agricole - N°3"))) == "crédit agricole  n3"
    assert one(spark, clean_text(F.lit("وكالة (12)"))) == "وكالة 12"
    assert one(spark, clean_text(F.lit(None).cast("string"))) is None
    twice = clean_text(clean_text(F.lit("L’Agence\tN°1, «Centre»!")))
    assert one(spark, twice) == one(spark, clean_text(F.lit("L’Agence\tN°1, «Centre»!")))


def test_tokenize(spark):
    assert one(spark, tokenize(F.lit("L’agence, TOP !"))) == ["lagence", "top"]
    assert one(spark, tokenize(F.lit(""))) == []
    assert one(spark, tokenize(F.lit(None).cast("string"))) == []
    assert one(spark, tokenize(F.lit("  a b\nc  "))) == ["a", "b", "c"]


def test_scalar_functions(spark):
    assert one(spark, epoch_to_timestamp(F.lit(1700000000))) == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert one(spark, surrogate_key(F.lit("P1"))) == "5f2b9323c39ee3c861a7b382d205c3d3"
    assert one(spark, surrogate_key(F.lit(None).cast("string"))) == "d41d8cd98f00b204e9800998ecf8427e"
    got = [one(spark, sentiment_label(F.lit(x))) for x in (0.1, -0.1, 0.1001, -0.1001)]
    assert got == ["Neutral", "Neutral", "Positive", "Negative"]
    ts = F.lit(dt.datetime(2024, 3, 10, 23, 59, 59))  # a Sunday
    assert one(spark, week_start(ts)) == dt.date(2024, 3, 4)
    assert one(spark, period_start(ts, "month")) == dt.date(2024, 3, 1)
    assert one(spark, period_start(ts, "year")) == dt.date(2024, 1, 1)
    # Paris to London is about 343.5 km.
    d = one(spark, haversine_m(F.lit(48.8566), F.lit(2.3522), 51.5074, -0.1278))
    assert 343_000 < d < 344_500


def test_keep_first_lowest_id_and_null_keys(spark):
    rows = [(7, "P", 5, T0, None, "ok"), (3, "P", 1, T0, None, "ok"), (9, "P", 2, T0, "a", "ok")]
    df = spark.createDataFrame(rows, REVIEWS)
    kept = sorted(r["id"] for r in staging.keep_first(df).collect())
    assert kept == [3, 9]
    assert staging.keep_first(staging.keep_first(df)).count() == 2


def test_stage_reviews_text_rules(spark):
    rows = [(1, "P", 4, T0, "u", "Bien!"), (2, "P", 4, T0, "u", "bien"), (3, "P", 4, T0, "u", None),
            (4, "P", 4, T0, "u", ""), (5, "P", 4, T0, "u", "!!!"), (6, "P", 4, T0, "u", " ")]
    df = spark.createDataFrame(rows, REVIEWS).withColumns(
        {"langue": F.lit("unknown"), "sentiment": F.lit("Positive"), "topic": F.lit("Topic 0")})
    got = {r["id"]: r["commentaire_nettoye"] for r in staging.stage_reviews(df).collect()}
    assert got == {1: "bien", 2: "bien", 5: "", 6: " "}


def test_stage_branches_collapses_case(spark):
    rows = [("P1", "Crédit X", "Agence A", "1 rue", 1.0, 2.0), ("P1", "CRÉDIT x", "agence a", "1 rue", 1.0, 2.0),
            ("P1", "Crédit X", "Agence A", "1 rue", 1.0, 2.5), (None, "Crédit X", "A", "x", 1.0, 1.0),
            ("P2", None, "A", "x", 1.0, 1.0)]
    staged = staging.stage_branches(spark.createDataFrame(rows, BRANCHES))
    assert staged.count() == 2
    assert {r["place_id"] for r in staged.collect()} == {"P1"}


def test_flatten_reviews_missing_parts(spark):
    rows = [("P1", T0, None), ("P2", T0, ("n", "a", None)), ("P3", T0, ("n", "a", [])),
            ("P4", T0, ("n", "a", [("au", 5, None, 1700000000)]))]
    details = spark.createDataFrame(rows, landed.PLACE_DETAILS_SCHEMA)
    got = ingest.flatten_reviews(details).collect()
    assert len(got) == 1 and got[0]["banque_id"] == "P4" and got[0]["commentaire"] is None


def test_dim_sentiment_numbers_present_labels(spark):
    df = spark.createDataFrame([("Positive",), ("Neutral",), ("positive",), (None,)], "sentiment string")
    got = {r["sentiment_label"]: r["sentiment_id"] for r in star.dim_sentiment(df).collect()}
    assert got == {"neutral": 1, "positive": 2}


def test_insert_if_absent_first_hit_and_idempotent(spark):
    hits = [("q1", T0, [("KNOWN", "a", "x"), ("NEW", "first", None)]),
            ("q2", T0 + dt.timedelta(hours=1), [("NEW", "second", "y"), (None, "n", "z")])]
    search = spark.createDataFrame(hits, landed.PLACE_SEARCH_SCHEMA)
    places = spark.createDataFrame([("KNOWN", "a", "x")], "id string, nom string, location string")
    new = ingest.new_places_from_hits(search, places).collect()
    assert [(r["id"], r["nom"], r["location"]) for r in new] == [("NEW", "first", "")]
    after = places.unionByName(spark.createDataFrame(new, places.schema))
    assert ingest.new_places_from_hits(search, after).count() == 0


def _fact_inputs(spark):
    reviews = spark.createDataFrame(
        [(1, "P1", 5, T0, "u", "good", "unknown", "Positive", "Topic 0"),
         (2, "ZZ", 3, T0, "v", "ok", "unknown", "Neutral", "Topic 1")],
        REVIEWS + ", langue string, sentiment string, topic string")
    branches = spark.createDataFrame(
        [("P1", "Bank", "Agence Centre", "1 Rue", 33.0, -7.0), ("P2", "Bank", "Agence Centre", "2 Rue", None, -7.0)],
        BRANCHES)
    stg_r = staging.stage_reviews(reviews)
    stg_b = staging.stage_branches(branches)
    return stg_r, stg_b, star.dim_sentiment(stg_r)


def test_fact_by_place_and_inflation(spark):
    stg_r, stg_b, dims = _fact_inputs(spark)
    fact = {r["review_id"]: r for r in star.fact_reviews(stg_r, stg_b, dims).collect()}
    assert len(fact) == 2
    assert fact[1]["bank_id"] == fact[1]["branch_id"] == "P1"
    assert fact[1]["location_id"] == "5f2b9323c39ee3c861a7b382d205c3d3"
    assert fact[2]["bank_id"] is None and fact[2]["branch_id"] is None and fact[2]["location_id"] is None
    inflation = {r["review_id"]: r for r in star.fact_inflation(stg_r, stg_b).collect()}
    assert inflation[1]["rows_as_written"] == 2 and inflation[1]["rows_by_place"] == 1
    assert inflation[2]["rows_as_written"] == 1


def test_name_topics_unmapped_is_null(spark):
    labelled = spark.createDataFrame([(1, "Topic 0"), (2, "Topic 9"), (3, "Inconnu")], "id long, topic string")
    names = spark.createDataFrame([("Topic 0", "Attente")], "topic string, name string")
    got = {r["id"]: r["topic_name"] for r in name_topics(labelled, names).collect()}
    assert got == {1: "Attente", 2: None, 3: None}


def test_quality_checks_on_starter_ids(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    assert quality.check_not_null(df, "id").count() == 1
    assert quality.check_unique(df, "id").count() == 0
    suite = {(r["model"], r["test"]): r["passed"] for r in quality.test_suite([("m", df, "id")]).collect()}
    assert suite == {("m", "not_null"): False, ("m", "unique"): True}


def test_json_history_missing_empty_truncated(spark):
    root = scratch()
    assert json_io.read_json_history(spark, os.path.join(root, "missing")).count() == 0
    os.makedirs(os.path.join(root, "h"))
    open(os.path.join(root, "h", "empty.json"), "w").close()
    # A made-up history file cut off in the middle, as a failed write leaves it.
    with open(os.path.join(root, "h", "cut.json"), "w") as f:
        f.write('[{"banque_id": "P1", "note": 5')
    assert json_io.read_json_history(spark, os.path.join(root, "h")).count() == 0


def test_json_history_keeps_text(spark):
    # Made-up review text with quotes, backslashes, newlines, Arabic and emoji.
    rows = [("P1", 5, 1700000000, "Ali", 'He said "ok" \\ then\nleft وكالة 😀'), ("P2", None, None, None, ""),
            ("P3", 1, 1, "x", None)]
    df = spark.createDataFrame(rows, json_io.HISTORY_SCHEMA)
    path = json_io.write_json_lines(df, os.path.join(scratch(), "h"))
    back = json_io.read_json_history(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.startswith("part-"))
    assert "وكالة" in text and "\\u" not in text


def test_csv_roundtrip_keeps_values(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = [("comma, \"quote\"\nnewline", 0.1), ("", None), (None, -0.0), ("  spaces  ", 1e-300)]
    df = spark.createDataFrame(rows, schema)
    back = csv_io.read_csv(spark, csv_io.write_csv(df, os.path.join(scratch(), "c")), schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_reloadable_table_keeps_views_and_survives_failure(spark):
    name = "t_" + os.path.basename(scratch()).replace("-", "_")
    table = ReloadableTable(spark, name, scratch())
    table.reload(spark.createDataFrame([(1,), (2,)], "id long"))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name}_v AS SELECT count(*) AS n FROM {name}")
    table.reload(spark.createDataFrame([(3,)], "id long"))
    assert spark.table(f"{name}_v").first()["n"] == 1
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                .cast("long").alias("id"))
    with pytest.raises(Exception):
        table.reload(bad)
    assert [r["id"] for r in table.read().collect()] == [3]


def test_increasing_ids_dense_and_ordered(spark):
    rows = [(i % 7, f"k{(i * 37) % 101:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = ids.assign_increasing_ids(df, ["a", "b"], 100).collect()
    assert sorted(r["id"] for r in got) == list(range(100, 600))
    by_id = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_match_places_law(spark):
    branches = spark.createDataFrame(
        [("P1", "Crédit Agricole", "Agence Centre", "Casablanca"), ("P2", "Credit Agricole", "A", "Rabat"),
         (None, "Crédit Agricole", "x", "Casablanca")],
        "place_id string, bank_name string, branch_name string, address string")
    q1 = spark.createDataFrame([("crédit agricole",)], "query string")
    q2 = spark.createDataFrame([("Crédit Agricole Casablanca",)], "query string")
    m1 = {r["place_id"] for r in ingest.match_places(branches, q1).collect()}
    m2 = {r["place_id"] for r in ingest.match_places(branches, q2).collect()}
    assert m1 == {"P1"} and m2 <= m1


def test_incremental_merge_repeat_is_idempotent(spark):
    stg_r, stg_b, dims = _fact_inputs(spark)
    fact_dir = os.path.join(scratch(), "fact")
    old = spark.createDataFrame([], REVIEWS)
    incremental.write_fact(star.fact_reviews(stg_r.limit(0), stg_b, dims), fact_dir, 0)
    enriched = spark.createDataFrame(
        [(1, "P1", 5, T0, "u", "good", "unknown", "Positive", "Topic 0")],
        REVIEWS + ", langue string, sentiment string, topic string")
    first = incremental.merge_review_batch(old, enriched, stg_b, dims, fact_dir, 1).count()
    again = incremental.merge_review_batch(old, enriched, stg_b, dims, fact_dir, 1).count()
    assert first == again == 1


def test_directory_csv_scans(spark):
    from branchlens.sources import directory
    root = scratch()
    # Made-up directory rows with a quoted comma and Arabic text.
    with open(os.path.join(root, "agences.csv"), "w", encoding="utf-8") as f:
        f.write('Bank Name,Branch Name,Place ID,Address\n'
                'Crédit X,"Agence Centre, Casa",PLACE1,"12 Rue ""A"""\n'
                'بنك,وكالة,PLACE2,\n')
    rows = directory.scan_branch_directory_csv(spark, os.path.join(root, "agences.csv")).collect()
    assert [r["place_id"] for r in rows] == ["PLACE1", "PLACE2"]
    assert rows[0]["branch_name"] == "Agence Centre, Casa" and rows[0]["address"] == '12 Rue "A"'
    assert rows[0]["latitude"] is None
    with open(os.path.join(root, "rated.csv"), "w", encoding="utf-8") as f:
        f.write("bank_name,address,place_id,rating,user_ratings_total\nB,a,P1,4.5,10\nB,b,P2,0.0,0\n")
    rated = {r["place_id"]: r["rating"] for r in
             directory.scan_rated_directory_csv(spark, os.path.join(root, "rated.csv")).collect()}
    assert rated == {"P1": 4.5, "P2": None}


def test_field_or_default_and_replace_table(spark):
    from branchlens.functions import field_or_default
    from branchlens.sources.tables_io import replace_table
    df = spark.createDataFrame([(("a", None),), ((None, "x"),)], "r struct<name: string, addr: string>")
    got = [r["v"] for r in df.select(field_or_default("r", "addr", "").alias("v")).collect()]
    assert got == ["", "x"]
    name = "rt_" + os.path.basename(scratch()).replace("-", "_")
    root = scratch()
    replace_table(spark.createDataFrame([(1, "a")], "id long, s string"), name, root)
    out = replace_table(spark.createDataFrame([(2.5,)], "x double"), name, root)
    assert out.columns == ["x"] and out.count() == 1


def test_cleaning_twice_changes_nothing(spark):
    df = spark.createDataFrame([("İstanbul, L'Agence!",)], "s string").select(clean_text("s").alias("s"))
    assert df.first()["s"] == df.select(clean_text("s")).first()[0] == "istanbul lagence"


def test_duplicate_report_counts_many_copies_of_one_review(spark):
    rows = [(n, "P", 5 if n % 10 else None, None, None, "") for n in range(1, 1001)] + [(2000, "Q", 1, T0, "u", "once")]
    got = quality.duplicate_review_report(spark.createDataFrame(rows, REVIEWS)).collect()
    # The kept copy has id 1 and rating 5; every tenth copy has no rating.
    assert [tuple(r) for r in got] == [("P", 1000, 999, 100)]


def test_details_of_the_latest_fetch_in_a_week(spark):
    later, next_week = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=7)
    rows = [("P", T0, None), ("P", later, None), ("P", later, None), ("P", next_week, None), ("Q", T0, None)]
    latest = ingest.latest_in_week(spark.createDataFrame(rows, landed.PLACE_DETAILS_SCHEMA))
    got = sorted((r["place_id"], r["fetched_at"]) for r in latest.collect())
    assert got == [("P", later), ("P", later), ("P", next_week), ("Q", T0)]
