"""Indicators, reports and joins on small tables whose results were worked out by hand."""

import datetime as dt

import pytest

from branchlens.operators import ingest, kpis, quality, staging, star
from branchlens.operators.banks import place_banks
from branchlens.sources import landed

REVIEWS = ("id long, banque_id string, note int, date_review timestamp, auteur string, commentaire string, "
           "langue string, sentiment string, topic string")
BRANCHES = "place_id string, bank_name string, branch_name string, address string, latitude double, longitude double"


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2024, month, number, 12)


@pytest.fixture(scope="module")
def staged(spark):
    """Five staged reviews: review 6 repeats the first, and review 7 has no text."""
    rows = [(1, "P1", 5, day(1, 10), "a", "x", "Positive"), (2, "P1", 2, day(1, 20), "b", "y", "Negative"),
            (3, "P2", 3, day(2, 5), "a", "z", "Neutral"), (4, "P2", None, day(2, 6), "c", "w", "Positive"),
            (5, "ZZ", 1, day(3, 1), "d", "v", "Negative"), (6, "P1", 4, day(1, 10), "a", "x", "Positive"),
            (7, "P1", 4, None, "e", "", "Positive")]
    return staging.staged_review_rows(spark.createDataFrame(
        [(*r[:6], "fr", r[6], "Topic 0") for r in rows], REVIEWS)).cache()


@pytest.fixture(scope="module")
def branches(spark):
    """P1 is listed twice, once without coordinates; nobody reviewed P3."""
    return spark.createDataFrame(
        [("P1", "Bank A", "Centre", "1 Rue", 33.0, -7.0), ("P1", "Bank A", "Gare", "1 Rue", None, None),
         ("P2", "Bank B", "Centre", "2 Rue", 34.0, -6.0), ("P3", "Bank B", "Port", "3 Rue", 35.0, -5.0)], BRANCHES)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_average_rating_by_bank(staged, branches):
    assert rows(kpis.avg_rating_by_bank(staged, place_banks(branches))) == {
        ("bank a", 2, 2, 7, 3.5), ("bank b", 2, 1, 3, 3.0), (None, 1, 1, 1, 1.0)}


def test_satisfaction_trend(staged):
    assert rows(kpis.satisfaction_trend(staged)) == {
        (dt.date(2024, 1, 1), 2, 3.5, 0.5, None), (dt.date(2024, 2, 1), 2, 3.0, 0.5, -0.5),
        (dt.date(2024, 3, 1), 1, 1.0, 0.0, -2.0)}


def test_sentiment_distribution(staged, branches):
    assert rows(kpis.sentiment_distribution(staged, place_banks(branches))) == {
        ("bank a", "positive", 1, 0.5), ("bank a", "negative", 1, 0.5), ("bank b", "neutral", 1, 0.5),
        ("bank b", "positive", 1, 0.5), (None, "negative", 1, 1.0), ("(all)", "positive", 2, 0.4),
        ("(all)", "negative", 2, 0.4), ("(all)", "neutral", 1, 0.2)}


def test_review_volume(staged, branches):
    assert rows(kpis.review_volume_by_bank(staged, place_banks(branches))) == {
        ("bank a", dt.date(2024, 1, 8), 1), ("bank a", dt.date(2024, 1, 15), 1), ("bank b", dt.date(2024, 2, 5), 2),
        (None, dt.date(2024, 2, 26), 1)}
    assert rows(kpis.review_volume(staged)) == {
        (dt.date(2024, 1, 1), 2, 0.4), (dt.date(2024, 2, 1), 2, 0.4), (dt.date(2024, 3, 1), 1, 0.2)}


def test_fact_rows_of_a_place_listed_twice(staged, branches):
    listed = staging.stage_branches(branches)
    fact = star.fact_reviews(staged, listed, star.dim_sentiment(staged)).collect()
    # P1: 2 staged rows x 2 banks x 2 named branches x 1 location.
    assert {n: sum(r["review_id"] == n for r in fact) for n in range(1, 8)} == {1: 8, 2: 8, 3: 1, 4: 1, 5: 1, 6: 0, 7: 0}
    # Labels are numbered negative, neutral, positive.
    assert {(r["review_id"], r["bank_id"], r["branch_id"], r["sentiment_id"]) for r in fact} == {
        (1, "P1", "P1", 3), (2, "P1", "P1", 1), (3, "P2", "P2", 2), (4, "P2", "P2", 3), (5, None, None, 1)}


def test_directory_reports(staged, branches):
    listed = staging.stage_branches(branches)
    assert rows(quality.branch_name_collisions(listed)) == {("centre", 2, 2)}
    assert rows(quality.conflicting_branch_rows(listed)) == {("P1", 2, 1, 2, 2)}
    assert rows(quality.orphan_reviews(staged, listed)) == {("ZZ", 1, day(3, 1), day(3, 1))}
    assert rows(quality.places_without_reviews(branches, staged)) == {("P3",)}


def seconds(year: int, month: int) -> int:
    return int(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc).timestamp())


def details(spark, *responses):
    return spark.createDataFrame([(place, at, reviews and ("n", "a", reviews)) for place, at, reviews in responses],
                                 landed.PLACE_DETAILS_SCHEMA)


def test_fetch_run_summary(spark):
    seen, old, new = ("a", 5, "x", seconds(2024, 3)), ("b", 3, "y", seconds(2022, 1)), ("c", 4, "n", seconds(2024, 2))
    fetched = details(spark, ("P1", day(3, 5), [seen, old]), ("P1", day(3, 12), [seen, new]), ("P2", day(3, 12), None))
    got = ingest.fetch_run_summary(fetched)
    # Week, responses, failed, reviews, reviews not seen before, reviews over a year old.
    assert rows(got) == {(dt.date(2024, 3, 4), 1, 0, 2, 2, 1), (dt.date(2024, 3, 11), 2, 1, 2, 1, 0)}


def test_hits_get_the_latest_details_of_their_week(spark):
    hit = [("P1", "n", "a")]
    search = spark.createDataFrame([("q1", day(3, 5), hit), ("q2", day(3, 6), hit), ("q3", day(3, 12), hit)],
                                   landed.PLACE_SEARCH_SCHEMA)
    first, second = ("a", 5, "x", seconds(2024, 3)), ("b", 3, "y", seconds(2024, 2))
    fetched = details(spark, ("P1", day(3, 4), [first]), ("P1", day(3, 7), [first, second]))
    got = ingest.attach_details(search, fetched).select("query", "author_name")
    assert rows(got) == {("q1", "a"), ("q1", "b"), ("q2", "a"), ("q2", "b")}
