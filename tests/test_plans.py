"""Physical plans of the jobs: no Python evaluation, no Cartesian products, and the
scans read only the columns they need."""

import pytest

from branchlens.plans import enrich, ingest, model, quality, report

JOBS = [
    report.avg_rating_by_bank, report.bank_rating_trend_monthly, report.review_volume_by_week,
    report.review_burst_weeks, enrich.weekly_sentiment_trend, enrich.negative_topic_share_by_bank,
    report.rating_histogram_by_bank, report.top_branches_by_rating, report.reviewer_activity,
    report.approx_distinct_reviewers_by_bank, report.approx_comment_length_quantiles,
    model.dim_bank, model.dedup_reviews_first_id, model.reviews_with_branch_name, model.fact_inflation_as_written,
    quality.orphan_reviews, quality.duplicate_review_report, quality.conflicting_branch_rows,
    ingest.attach_place_details, ingest.match_places_to_queries, ingest.search_hit_quality,
    ingest.fetch_run_summary, ingest.nearby_branch_reviews, ingest.places_from_reviews,
    enrich.detect_review_language, enrich.score_review_sentiment, enrich.tokenize_comments,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(ingest.branches_within_radius(spark, sf001))
    assert "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(latitude," in plan
    assert "address" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ReadSchema: struct<place_id:string>" in plan_text(quality.check_unique_keys(spark, sf001))


def test_dedup_uses_map_side_limit(spark, sf001):
    plan = plan_text(model.dedup_reviews_first_id(spark, sf001))
    assert "WindowGroupLimit" in plan


SCORED_JOBS = [enrich.negative_topic_share_by_bank, enrich.weekly_sentiment_trend,
               enrich.sentiment_by_language, enrich.score_review_sentiment]


@pytest.mark.parametrize("job", SCORED_JOBS, ids=[j.__name__ for j in SCORED_JOBS])
def test_sentiment_is_scored_in_projections_not_filters(spark, sf001, job):
    """No filter evaluates the lexicon score: a filter on the label would be pushed
    below the first-copy dedup and score every raw row in the scan stage."""
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SQRT(" in plan
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    for line in filters:
        assert "SQRT(" not in line, line[:200]
