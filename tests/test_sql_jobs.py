"""Jobs compared row for row with their SQL statements run in DuckDB."""

import pytest
from sqlcheck import assert_same_rows, duck

from bizlens.plans import (
    activity,
    activity_sql,
    cohort,
    cohort_sql,
    encoding,
    encoding_sql,
    features,
    modeling,
    modeling_sql,
    nearby,
    patterns,
    patterns_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from bizlens.streaming import alerts

CASES = [
    (reports.adoption_by_category_job, reports_sql.ADOPTION_BY_CATEGORY_SQL),
    (reports.adoption_by_city_job, reports_sql.ADOPTION_BY_CITY_SQL),
    (reports.covid_flag_rates_by_state_job, reports_sql.COVID_FLAG_RATES_BY_STATE_SQL),
    (reports.state_segment_summary_job, reports_sql.STATE_SEGMENT_SUMMARY_SQL),
    (reports.category_review_stats_job, reports_sql.CATEGORY_REVIEW_STATS_SQL),
    (reports.top_reviewed_per_state_job, reports_sql.TOP_REVIEWED_PER_STATE_SQL),
    (encoding.attribute_adoption_lift_job, reports_sql.ATTRIBUTE_ADOPTION_LIFT_SQL),
    (activity.monthly_review_volume_job, activity_sql.MONTHLY_REVIEW_VOLUME_SQL),
    (activity.business_yearly_activity_job, activity_sql.BUSINESS_YEARLY_ACTIVITY_SQL),
    (activity.adopter_monthly_activity_job, activity_sql.ADOPTER_MONTHLY_ACTIVITY_SQL),
    (activity.review_word_adoption_job, activity_sql.REVIEW_WORD_ADOPTION_SQL),
    (activity.checkin_events_exploded_job, activity_sql.CHECKIN_EVENTS_EXPLODED_SQL),
    (quality.flag_distribution_job, quality_sql.FLAG_DISTRIBUTION_SQL),
    (quality.attribute_value_counts_job, quality_sql.ATTRIBUTE_VALUE_COUNTS_SQL),
    (quality.review_duplicates_job, quality_sql.REVIEW_DUPLICATES_SQL),
    (quality.covid_conflicts_job, quality_sql.COVID_CONFLICTS_SQL),
    (quality.bad_dates_quarantine_job, quality_sql.BAD_DATES_QUARANTINE_SQL),
    (encoding.entity_one_hot_job, encoding_sql.ENTITY_ONE_HOT_SQL),
    (encoding.attribute_levels_job, encoding_sql.ATTRIBUTE_LEVELS_SQL),
    (encoding.row_index_job, encoding_sql.ROW_INDEX_SQL),
    (quality.user_review_reconciliation_job, quality_sql.USER_REVIEW_RECONCILIATION_SQL),
    (quality.load_sources_job, quality_sql.LOAD_SOURCES_SQL),
    (quality.key_uniqueness_job, quality_sql.KEY_UNIQUENESS_SQL),
    (encoding.business_cohort_job, encoding_sql.BUSINESS_COHORT_SQL),
    (modeling.label_balance_job, modeling_sql.LABEL_BALANCE_SQL),
    (modeling.label_index_job, modeling_sql.LABEL_INDEX_SQL),
    (features.join_coverage_job, modeling_sql.JOIN_COVERAGE_SQL),
    (modeling.hard_prediction_metrics_job, modeling_sql.HARD_PREDICTION_METRICS_SQL),
    (modeling.binary_curve_areas_job, modeling_sql.BINARY_CURVE_AREAS_SQL),
    (quality.null_profile_job, quality_sql.NULL_PROFILE_SQL),
    (profiles.hours_features_job, profiles_sql.HOURS_FEATURES_SQL),
    (cohort.flat_business_job, cohort_sql.FLAT_BUSINESS_SQL),
    (patterns.adoption_effect_job, patterns_sql.ADOPTION_EFFECT_SQL),
    (nearby.nearby_adoption_job, patterns_sql.NEARBY_ADOPTION_SQL),
    (alerts.silence_alerts_stream_job, activity_sql.SILENCE_ALERTS_SQL),
    (reports.state_adoption_trend_job, reports_sql.STATE_ADOPTION_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd, sql))
