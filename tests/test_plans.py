"""Physical plan checks: no Python UDFs, no single-partition exchange of rows."""

import contextlib
import io

import pytest

from bizlens.plans import activity, encoding, features, quality, reports

JOBS = [
    reports.adoption_report_keep_zero_job,
    features.review_features_job,
    features.tip_features_job,
    features.checkin_features_job,
    features.feature_table_left_job,
    features.join_coverage_job,
    reports.adoption_by_category_job,
    reports.category_review_stats_job,
    reports.top_reviewed_per_state_job,
    reports.state_segment_summary_job,
    activity.business_yearly_activity_job,
    activity.approx_distinct_reviewers_job,
    activity.approx_star_quantiles_by_state_job,
    quality.key_uniqueness_job,
    quality.review_duplicates_job,
    encoding.entity_one_hot_job,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_event_rollups_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(features.review_features_job(spark, sf001))
    assert "partial_sum" in plan and "partial_max" in plan
    assert "ReadSchema: struct<business_id:string,stars:double,useful:bigint,funny:bigint,cool:bigint,date:string>" in plan


def test_numbering_avoids_a_single_partition(spark, sf001):
    df = encoding.row_index_job(spark, sf001)
    assert "SinglePartition" not in plan_of(df)
    idx = sorted(r.row_index for r in df.collect())
    assert idx == list(range(1, len(idx) + 1))
