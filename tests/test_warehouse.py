"""Weekly runs and the replay of weeks.  Responses here are made up for the tests or come from
the test tables."""

import datetime as dt

import pytest

from branchlens.plans import enrich, warehouse
from branchlens.session import job_dir
from branchlens.sources.landed import PLACE_DETAILS_SCHEMA, PLACE_SEARCH_SCHEMA
from branchlens.tables import read_table


def test_a_second_run_changes_nothing(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in ("places", "reviews", "place_search", "place_details", "branches", "sentiment_lexicon")}
    store = warehouse.Warehouse(tables["places"], tables["reviews"], job_dir(spark, "test"))

    def run():
        return warehouse.refresh(store, tables["place_search"], tables["place_details"], tables["branches"], enrich.language_model(spark, sf001),
                                 tables["sentiment_lexicon"], enrich.topic_model_dir(spark, sf001, 4, 10, 42), table="avis_run_test")

    first = {r["bank_name"]: r for r in run().collect()}
    spark.sql("CREATE OR REPLACE TEMP VIEW negative_facts AS SELECT f.* FROM fact_reviews f JOIN dim_sentiment USING (sentiment_id) "
              "WHERE sentiment_label = 'negative'")
    sizes = {name: store.table(name).count() for name in ("places", "reviews")}
    negative = spark.table("negative_facts").count()
    assert negative and any(r["new_reviews"] for r in first.values())
    second = {r["bank_name"]: r for r in run().collect()}
    assert {b: (r["reviews"], r["avg_note"]) for b, r in first.items()} == {b: (r["reviews"], r["avg_note"]) for b, r in second.items()}
    assert {name: store.table(name).count() for name in sizes} == sizes
    # The published tables, and a view on them, are still there.
    assert spark.table("negative_facts").count() == negative
    assert spark.table("bank_ratings").count() == len(second)
    assert spark.table("avis_run_test").count() == sizes["reviews"]


@pytest.fixture
def given(spark):
    places = spark.createDataFrame([("known", "Old name", "")], "id string, nom string, location string")
    reviews = spark.createDataFrame([(7, "known", 5, dt.datetime(2024, 1, 1), "Ana", "bien")],
                                    "id long, banque_id string, note int, date_review timestamp, auteur string, commentaire string")
    return places, reviews


def responses(spark, weeks):
    """For each week a search that finds ``known`` and a place named after the week, and a
    failed lookup and one with two reviews."""
    monday = dt.datetime(2024, 3, 4)
    search = [("q", monday + dt.timedelta(weeks=w, hours=1), [("known", "New name", None), (f"p{w}", None, "x"), (None, "n", None)]) for w in weeks]
    details = [row for w in weeks for at in [monday + dt.timedelta(weeks=w, days=6, hours=23)]
               for row in [(f"p{w}", at, ("n", None, [("Ana", 4, "été", 5), ("Ana", None, None, None)])), ("gone", at, None)]]
    return spark.createDataFrame(search, PLACE_SEARCH_SCHEMA), spark.createDataFrame(details, PLACE_DETAILS_SCHEMA)


def test_an_unfinished_load_is_not_read(spark, given):
    store = warehouse.Warehouse(*given, job_dir(spark, "test"))
    search, details = responses(spark, [0])
    # What a run leaves that stops before its ledger entry.
    given[0].write.parquet(f"{store.root}/places/load-broken")
    given[1].write.parquet(f"{store.root}/reviews/load-broken")
    assert store.load(search, details).count() == 2
    assert [r["id"] for r in store.table("reviews").orderBy("id").collect()] == [7, 8, 9]
    assert {r["id"]: r["nom"] for r in store.table("places").collect()} == {"known": "Old name", "p0": None}
    assert store.load(*responses(spark, [0, 1])).count() == 2
    assert store.table("places").count() == 3


def test_weeks_are_replayed_in_order(spark, given):
    root = job_dir(spark, "test")
    search, details = responses(spark, [2, 0])
    log = warehouse.replay_weeks(search, details.union(details), *given, root).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in log] == [(1, 4, 2, 5), (1, 4, 3, 9)]
    assert [r["week_start"] for r in log] == [dt.date(2024, 3, 4), dt.date(2024, 3, 18)]
    rows = spark.read.parquet(f"{root}/reviews").orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(8, 16)) and [r["banque_id"] for r in rows] == ["p0"] * 4 + ["p2"] * 4
    assert spark.read.text(f"{root}/history/week=2024-03-04").where("value LIKE '%été%'").count() == 2
