"""Weekly indicators: sentiment shares per bank and week, and review burst weeks."""

import datetime as dt
import os

import pytest

from branchlens.operators import kpis
from branchlens.plans import enrich
from branchlens.plans.sql import PLACE_BANKS_CTE, REVIEW_BANKS_CTE, STAGED_REVIEWS_CTE, week_sql
from tests.conftest import data_root
from tests.oracle import duck, normalized, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    """The sf0.01 tables and the small copy with NULLs, repeated rows and keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} table set")
    return path


def test_weekly_sentiment_trend_adds_up_review_scores(spark, tables):
    scores = enrich.score_review_sentiment(spark, tables).select("id", "sentiment").toPandas()
    con = duck(tables)
    con.register("scores", scores)
    want = normalized(con.execute(f"""WITH {STAGED_REVIEWS_CTE}, {PLACE_BANKS_CTE}, {REVIEW_BANKS_CTE},
    w AS (SELECT rb.bank_name, {week_sql('rb.date_review')} AS week_start, count(*) AS reviews,
                 count(*) FILTER (WHERE s.sentiment = 'Positive') AS positive,
                 count(*) FILTER (WHERE s.sentiment = 'Negative') AS negative
          FROM rb JOIN scores s ON s.id = rb.id WHERE rb.date_review IS NOT NULL GROUP BY 1, 2)
    SELECT bank_name, week_start, reviews, positive, negative, positive / reviews, negative / reviews,
           positive / reviews - lag(positive / reviews) OVER (PARTITION BY bank_name ORDER BY week_start)
    FROM w""").fetchall())
    got = spark_rows(enrich.weekly_sentiment_trend(spark, tables))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5]
        assert all((x is None and y is None) or abs(x - y) < 1e-9 for x, y in zip(a[5:], b[5:]))


def _staged(spark, rows):
    return spark.createDataFrame(
        [(i, place, ts) for i, (place, ts) in enumerate(rows)], "id long, banque_id string, date_review timestamp")


def test_burst_weeks_brute_force(spark):
    monday = dt.datetime(2024, 1, 1, 9, 0)
    rows = []
    # Place a: one review a week for six weeks, none in week 7, then five in week 8.
    rows += [("a", monday + dt.timedelta(weeks=w)) for w in range(6)]
    rows += [("a", monday + dt.timedelta(weeks=7, hours=h)) for h in range(5)]
    # Place b: two reviews every week, then three: above a flat history, so a burst.
    rows += [("b", monday + dt.timedelta(weeks=w, hours=h)) for w in range(5) for h in range(2)]
    rows += [("b", monday + dt.timedelta(weeks=5, hours=h)) for h in range(3)]
    # Place c: a burst in its fourth week, too little history to judge.
    rows += [("c", monday + dt.timedelta(weeks=w)) for w in range(3)]
    rows += [("c", monday + dt.timedelta(weeks=3, hours=h)) for h in range(6)]
    # Odd rows: no date, no place, a lone review.
    rows += [("a", None), (None, monday), ("d", monday)]
    got = {(r["banque_id"], r["week_start"]): r for r in kpis.review_burst_weeks(_staged(spark, rows)).collect()}
    assert set(got) == {("a", dt.date(2024, 2, 19)), ("b", dt.date(2024, 2, 5))}
    a = got[("a", dt.date(2024, 2, 19))]
    counts = [1, 1, 1, 1, 1, 1, 0]
    mean = sum(counts) / len(counts)
    std = (sum((c - mean) ** 2 for c in counts) / len(counts)) ** 0.5
    assert (a["reviews"], a["prior_weeks"]) == (5, 7)
    assert abs(a["prior_mean"] - mean) < 1e-12 and abs(a["prior_std"] - std) < 1e-12
    assert abs(a["z_score"] - (5 - mean) / std) < 1e-9
    b = got[("b", dt.date(2024, 2, 5))]
    assert (b["reviews"], b["prior_weeks"], b["prior_std"], b["z_score"]) == (3, 5, 0.0, None)


def test_negative_topic_share_adds_up_scores_and_topics(spark, tables):
    con = duck(tables)
    con.register("scores", enrich.score_review_sentiment(spark, tables).select("id", "sentiment").toPandas())
    con.register("topics", enrich.dominant_topic_per_review(spark, tables).select("id", "topic").toPandas())
    want = normalized(con.execute(f"""WITH {STAGED_REVIEWS_CTE}, {PLACE_BANKS_CTE}, {REVIEW_BANKS_CTE},
    t AS (SELECT rb.bank_name, tp.topic, count(*) AS reviews
          FROM rb JOIN scores s ON s.id = rb.id JOIN topics tp ON tp.id = rb.id
          WHERE s.sentiment = 'Negative' GROUP BY 1, 2)
    SELECT bank_name, topic, reviews, reviews / sum(reviews) OVER (PARTITION BY bank_name) FROM t""").fetchall())
    got = spark_rows(enrich.negative_topic_share_by_bank(spark, tables))
    assert got and len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 1e-9
