"""A six-business data set checked by hand, end to end.

The rows are made up for the test.  Expected values were worked out by hand
with the as-of date 2021-04-15.
"""

import tempfile

import pytest

from bizlens.plans import encoding, features, reports
from bizlens.sources.schemas import ATTRIBUTE_FIELDS, HOURS_FIELDS, SCHEMAS


def _business(bid, state, review_count, categories=None, **attrs):
    attributes = None
    if attrs:
        attributes = tuple(attrs.get(f) for f in ATTRIBUTE_FIELDS)
    return (bid, f"name {bid}", "addr", "City", state, "00000", 0.0, 0.0, 4.0, review_count, 1,
            attributes, categories, tuple(None for _ in HOURS_FIELDS))


def _covid(bid=None, label=None, banner=None):
    return (bid, None, label, None, None, None, banner, None, None)


@pytest.fixture(scope="module")
def golden(spark):
    business = [
        _business("b1", "AZ", 10, "Pizza, Bars", RestaurantsDelivery="False", RestaurantsTakeOut="False",
                  Alcohol="none"),
        _business("b2", "AZ", 20),
        _business("b3", "AZ", 30, "Cafe", RestaurantsDelivery="False", RestaurantsTakeOut="True"),
        _business("b4", "NV", 40, "Cafe", RestaurantsDelivery="None"),
        _business("b5", "NV", 50, "Spa,", RestaurantsDelivery="False", Alcohol="None"),
        _business("b6", "ON", 60, "", RestaurantsTakeOut="False", Alcohol="b.y.o"),
    ]
    covid = [_covid("b1", "TRUE", "TRUE"), _covid("b1", "TRUE", "TRUE"), _covid("b2", "FALSE", "We are open"),
             _covid("b3", "TRUE"), _covid("b4", "TRUE"), _covid("b5", "true"), _covid("b6", "TRUE"), _covid()]
    tip = [("b1", None, None, "2021-04-05 10:00:00", None), ("b1", None, None, "2021-03-16 23:59:59", None),
           ("b2", None, None, "2020-04-15 00:00:00", None), ("b2", None, None, "oops", None),
           (None, None, None, None, None)]
    reviews = [
        (None, None, "b1", 5.0, 2, 0, 1, None, "2021-04-14 23:59:59"),
        (None, None, "b1", 4.0, 1, 0, 0, None, "2020-01-01 00:00:00"),
        (None, None, "b1", 4.0, 1, 1, 2, None, "2019-06-01 12:00:00"),
        (None, None, "b2", 2.0, 0, 0, 0, None, "2021-01-15 08:00:00"),
        (None, None, "b5", 3.0, 1, 1, 1, None, "2021-04-15 08:00:00"),
    ]
    checkin = [("b1", "2016-04-26 19:00:00"), ("b1", " 2019-08-30 18:00:00"),
               ("b2", "2017-01-01 00:00:00, 2020-01-01 00:00:00"), ("b5", "2018-05-05 05:05:05")]
    folder = tempfile.mkdtemp(prefix="golden-")
    tables = {"business": business, "covid": covid, "tip": tip, "reviews": reviews, "checkin": checkin, "users": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_cohort_labels_and_category_counts(spark, golden):
    cohort = {r.business_id: r for r in encoding.business_cohort_job(spark, golden).collect()}
    assert sorted(cohort) == ["b1", "b2", "b5", "b6"]
    assert [cohort[b].num_of_categories for b in ("b1", "b2", "b5", "b6")] == [2, -1, 2, 1]
    levels = [r.level for r in encoding.attribute_levels_job(spark, golden).where("attribute = 'Alcohol'")
              .orderBy("position").collect()]
    assert levels == ["Missing", "None", "b.y.o", "none"]


def test_reports(spark, golden):
    report = [(r.state, r.n_new, r.n_all, r.percentage, r.rank)
              for r in reports.adoption_report_job(spark, golden).orderBy("rank").collect()]
    assert report == [("ON", 1, 1, 100.0, 1), ("AZ", 1, 2, 50.0, 2)]
    totals = [(r.state, r.total_review_count) for r in reports.state_review_totals_job(spark, golden)
              .orderBy("rank").collect()]
    assert totals == [("ON", 60), ("NV", 50), ("AZ", 30)]


def test_feature_rows(spark, golden):
    rows = {r.business_id: r for r in features.feature_table_job(spark, golden).collect()}
    assert sorted(rows) == ["b1", "b2"]
    b1, b2 = rows["b1"], rows["b2"]
    assert (b1.count_checkin, b1.min_year, b1.max_year, b1.checkin_diff) == (2, 2016, 2019, 3)
    assert (b1.sum_cool, b1.sum_funny, b1.sum_useful, b1.avg_stars, b1.review_recency) == (3, 1, 4, 4.333, 1)
    assert (b1.min_date_diff, b1.max_date_diff, b1.count_tip, b1.avg_date_diff, b1.diff_date_diff) == (10, 30, 2, 20.0, 20)
    assert (b1.covid_banner, b1.num_of_categories, b1.label) == (1, 2, 1)
    assert (b2.count_checkin, b2.min_year, b2.max_year, b2.checkin_diff) == (1, 2017, 2017, 0)
    assert (b2.sum_cool, b2.sum_funny, b2.sum_useful, b2.avg_stars, b2.review_recency) == (0, 0, 0, 2.0, 90)
    assert (b2.min_date_diff, b2.max_date_diff, b2.count_tip, b2.avg_date_diff, b2.diff_date_diff) == (365, 365, 1, 365.0, 0)
    assert (b2.covid_banner, b2.num_of_categories, b2.label) == (0, -1, 0)


def test_same_answers_with_ansi_mode_off(spark, golden):
    from bizlens.plans.cohort import business_cohort, covid_status_clean, labelled_cohort
    from bizlens.sources.tables import load_inputs

    def run():
        inputs = load_inputs(spark, golden, names=("business", "covid", "reviews", "tip", "checkin"))
        table = sorted(tuple(r) for r in features.feature_table(inputs).collect())
        members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.covid))
        report = sorted(tuple(r) for r in reports.adoption_report(members).collect())
        return table, report

    before = spark.conf.get("spark.sql.ansi.enabled")
    on = run()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = run()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
    assert len(on[0]) == 2 and len(on[1]) == 2
