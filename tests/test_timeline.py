"""Ratings as of each tip, breaks in review volume and reach over a year."""

import datetime as dt

import pytest
from sqlcheck import assert_same_rows, duck

from bizlens.plans import timeline, timeline_sql

CASES = [
    (timeline.tip_ratings_job, timeline_sql.TIP_RATINGS_SQL),
    (timeline.volume_breaks_job, timeline_sql.VOLUME_BREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_reach_comes_close_to_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r.state, r.month): r for r in timeline.yearly_reach_job(spark, folder).collect()}
    want = {(state, month): (n, people) for state, month, n, people in duck(folder, timeline_sql.YEARLY_REACH_SQL)}
    assert got.keys() == want.keys()
    for key, (n, people) in want.items():
        assert got[key].n_reviews == n
        assert abs(got[key].reviewers_estimate - people) <= max(1, 0.06 * people)


def test_a_tip_sees_only_earlier_days(spark):
    reviews = spark.createDataFrame(
        [("a", 5.0, "2020-01-01 10:00:00"), ("a", 2.0, "2020-01-03 08:00:00"), ("a", None, "2020-01-01 10:00:00"),
         ("a", 1.0, "oops"), ("b", 1.0, "2020-01-01 10:00:00")], "business_id string, stars double, date string")
    tips = spark.createDataFrame(
        [("a", "u", "2020-01-01 23:00:00"), ("a", "u", "2020-01-03 23:00:00"), ("a", "u", "2020-01-03 23:00:00"),
         ("a", None, "2020-01-04"), ("c", "u", "2020-01-04"), ("a", "u", "")],
        "business_id string, user_id string, date string")
    got = sorted(((r.business_id, r.tip_day, r.n_reviews, r.mean_stars) for r in timeline.tip_ratings(
        reviews, tips).collect()), key=str)
    third = ("a", dt.date(2020, 1, 3), 1, 5.0)
    assert got == [
        ("a", dt.date(2020, 1, 1), 0, None), third, third, ("a", dt.date(2020, 1, 4), 2, 3.5),
        ("c", dt.date(2020, 1, 4), 0, None)]


def test_the_break_is_where_the_rate_changes(spark):
    busy = [("a", f"2019-{m:02d}-{d:02d} 10:00:00") for m in range(1, 13) for d in range(1, 11)]
    quiet = [("a", "2020-06-01 10:00:00"), ("b", "2020-12-05 10:00:00"), (None, "2020-12-05 10:00:00")]
    reviews = spark.createDataFrame(busy + quiet, "business_id string, date string")
    rows = timeline.volume_breaks(reviews, last_month="2020-12").collect()
    assert [(r.business_id, r.n_reviews, r.break_month, r.rate_before) for r in rows] == [("a", 121, "2020-01", 10.0)]
    assert rows[0].rate_after == pytest.approx(1 / 12)
