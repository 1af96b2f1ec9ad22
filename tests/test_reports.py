from sqlcheck import assert_same_rows, duck

from bizlens.plans import cohort_sql, reports


def test_adoption_report_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        df = reports.adoption_report_job(spark, d)
        assert df.columns == ["state", "n_new", "n_all", "percentage", "rank"]
        assert_same_rows(df, duck(d, cohort_sql.ADOPTION_REPORT_SQL))


def test_adoption_report_keep_zero_matches_sql(spark, sf0001, odd):
    for d in (sf0001, odd):
        df = reports.adoption_report_keep_zero_job(spark, d)
        assert_same_rows(df, duck(d, cohort_sql.ADOPTION_REPORT_KEEP_ZERO_SQL))


def test_state_review_totals_matches_sql(spark, sf001):
    df = reports.state_review_totals_job(spark, sf001)
    assert_same_rows(df, duck(sf001, cohort_sql.STATE_REVIEW_TOTALS_SQL))
