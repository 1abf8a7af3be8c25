"""Jobs compared with their reference SQL over the test tables."""

import pytest

from branchlens.plans import model, quality, report
from tests.oracle import assert_same

CASES = [
    (model.stage_branches, model.STAGE_BRANCHES_SQL),
    (model.dim_bank, model.DIM_BANK_SQL),
    (model.dim_branch, model.DIM_BRANCH_SQL),
    (model.dim_location, model.DIM_LOCATION_SQL),
    (model.dedup_reviews_first_id, model.DEDUP_REVIEWS_FIRST_ID_SQL),
    (model.drop_empty_comments, model.DROP_EMPTY_COMMENTS_SQL),
    (model.reviews_with_branch_name, model.REVIEWS_WITH_BRANCH_NAME_SQL),
    (model.fact_inflation_as_written, model.FACT_INFLATION_AS_WRITTEN_SQL),
    (report.avg_rating_by_bank, report.AVG_RATING_BY_BANK_SQL),
    (report.bank_rating_trend_monthly, report.BANK_RATING_TREND_MONTHLY_SQL),
    (report.review_volume_by_week, report.REVIEW_VOLUME_BY_WEEK_SQL),
    (report.review_burst_weeks, report.REVIEW_BURST_WEEKS_SQL),
    (report.rating_histogram_by_bank, report.RATING_HISTOGRAM_BY_BANK_SQL),
    (report.top_branches_by_rating, report.TOP_BRANCHES_BY_RATING_SQL),
    (report.review_volume_by_period, report.REVIEW_VOLUME_BY_PERIOD_SQL),
    (report.reviewer_activity, report.REVIEWER_ACTIVITY_SQL),
    (report.approx_comment_length_quantiles, report.APPROX_COMMENT_LENGTH_QUANTILES_SQL),
    (quality.check_not_null_keys, quality.CHECK_NOT_NULL_KEYS_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.branch_name_collisions, quality.BRANCH_NAME_COLLISIONS_SQL),
    (quality.conflicting_branch_rows, quality.CONFLICTING_BRANCH_ROWS_SQL),
    (quality.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (quality.branches_without_reviews, quality.BRANCHES_WITHOUT_REVIEWS_SQL),
    (quality.duplicate_review_report, quality.DUPLICATE_REVIEW_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
