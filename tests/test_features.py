from sqlcheck import assert_same_rows, duck

from bizlens.plans import cohort_sql, features, features_sql


def test_rollups_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(features.review_features_job(spark, d), duck(d, features_sql.REVIEW_FEATURES_SQL))
        assert_same_rows(features.tip_features_job(spark, d), duck(d, features_sql.TIP_FEATURES_SQL))
        assert_same_rows(features.checkin_features_job(spark, d), duck(d, features_sql.CHECKIN_FEATURES_SQL))


def test_covid_status_clean_matches_sql(spark, odd):
    from bizlens.plans.cohort import covid_status_clean
    from bizlens.sources.tables import load_inputs

    df = covid_status_clean(load_inputs(spark, odd, names=("covid",)).covid)
    assert_same_rows(df, duck(odd, cohort_sql.COVID_STATUS_CLEAN_SQL))


def test_feature_table_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        df = features.feature_table_job(spark, d)
        assert df.columns == features.FEATURE_TABLE_COLUMNS
        assert_same_rows(df, duck(d, features_sql.FEATURE_TABLE_SQL))
        left = features.feature_table_left_job(spark, d)
        assert_same_rows(left, duck(d, features_sql.FEATURE_TABLE_LEFT_SQL))


def test_join_coverage_laws(spark, sf001):
    cov = features.join_coverage_job(spark, sf001).collect()
    n_ft = features.feature_table_job(spark, sf001).count()
    n_left = features.feature_table_left_job(spark, sf001).count()
    assert sum(r.n_businesses for r in cov) == n_left
    full = [r.n_businesses for r in cov if r.has_checkin and r.has_review and r.has_tip]
    assert full == [n_ft]


def test_covid_status_clean_job_is_idempotent(spark, odd):
    from bizlens.plans.cohort import covid_status_clean, covid_status_clean_job

    out = covid_status_clean_job(spark, odd)
    assert_same_rows(out, duck(odd, cohort_sql.COVID_STATUS_CLEAN_SQL))
    assert out.count() == out.select("business_id").distinct().count()


def test_status_rerun_on_kept_rows_changes_nothing(spark, odd):
    from bizlens.plans.cohort import encode_status, kept_status_rows
    from bizlens.sources.tables import load_inputs

    kept = kept_status_rows(load_inputs(spark, odd, names=("covid",)).covid)
    again = kept_status_rows(kept)
    assert kept.exceptAll(again).count() == 0 and again.exceptAll(kept).count() == 0
    assert encode_status(kept).count() == kept.count()


def test_helpers(spark, odd):
    from bizlens.operators.profiling import columns_by_type, table_shape
    from bizlens.sources.tables import load_inputs, sql_over_views

    tip = load_inputs(spark, odd, names=("tip",)).tip
    assert table_shape(tip).first()["n_columns"] == 5
    assert columns_by_type(tip, "bigint") == ["compliment_count"]
    n = sql_over_views(spark, "SELECT count(*) AS n FROM t", t=tip).first()["n"]
    assert n == tip.count()
