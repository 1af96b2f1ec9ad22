"""Column rules on small rows built here, including malformed and edge values."""

import datetime as dt

from pyspark.sql import functions as F

from bizlens.functions.dates import leading_year, parse_event_time, parse_leading_date
from bizlens.functions.flags import exact_flag, text_as_boolean
from bizlens.functions.text import clean_items, folded_text, raw_item_count


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_event_time_is_exact(spark):
    got = _one(spark, [
        "2017-02-03 08:00:00", "2017-02-30 08:00:00", "2017-2-3 08:00:00", " 2017-02-03 08:00:00",
        "2017-02-03 24:00:00", "2017-02-03 08:00:60", "2018-07-04T12:30:00Z", "oops", "", None,
        "2016-02-29 23:59:59",
    ], parse_event_time)
    assert got == [
        dt.datetime(2017, 2, 3, 8), None, None, None, None, None, None, None, None, None,
        dt.datetime(2016, 2, 29, 23, 59, 59),
    ]


def test_leading_date_rule(spark):
    got = _one(spark, [
        "2021-04-05 10:00:00", "  2021-04-05  ", "2018-07-04T12:30:00Z", "2018-07-04x", "2017-02-30",
        "15/04/2019 10:00", "N/A", "   ", None,
    ], parse_leading_date)
    d = dt.date
    assert got == [d(2021, 4, 5), d(2021, 4, 5), d(2018, 7, 4), None, None, None, None, None, None]


def test_leading_year_rule(spark):
    got = _one(spark, [" 2019-08-30 18:00:00", "2017-01-01 00:00:00, 2020-01-01 00:00:00", "20 17-01",
                       "oops", "", None], leading_year)
    assert got == [2019, 2017, 2017, None, None, None]


def test_item_counts_and_cleaning(spark):
    assert _one(spark, ["Pizza, Bars", "", "Spa,", None, "a,,b"], raw_item_count) == [2, 1, 2, -1, 3]
    got = _one(spark, [" Cafés , cafés,Cafés,, ", None, ""], clean_items)
    assert got == [["Cafés", "cafés"], None, []]


def test_flags_and_booleans(spark):
    assert _one(spark, ["TRUE", "true", " TRUE", "True", None, "FALSE"], exact_flag) == [1, 0, 0, 0, 0, 0]
    assert _one(spark, ["True", "False", "None", None, "false"], text_as_boolean) == [True, False, None, None, False]
    assert _one(spark, ["  Juniper Heights ", "   ", None], folded_text) == ["juniper heights", None, None]


def test_flag_with_false_values(spark):
    from functools import partial

    fn = partial(exact_flag, false_values=("FALSE",))
    assert _one(spark, ["TRUE", "We are open", "FALSE", None], fn) == [1, 1, 0, 0]


def test_fill_missing_text_and_zip_by_position(spark):
    from bizlens.operators.cleaning import fill_missing_text
    from bizlens.operators.indexing import zip_by_position

    df = spark.createDataFrame([("a", None, 1), (None, "x", None)], "k string, v string, n int")
    assert [tuple(r) for r in fill_missing_text(df).collect()] == [("a", "Missing", 1), ("Missing", "x", None)]
    left = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, n int")
    right = spark.createDataFrame([("c", "z"), ("a", "x"), ("b", "y")], "k string, s string")
    rows = zip_by_position([left, right], [("k", True)]).orderBy("row_index").collect()
    assert [(r.row_index, r.k, r.n, r.s) for r in rows] == [(1, "a", 1, "x"), (2, "b", 2, "y"), (3, "c", 3, "z")]


def test_cohort_unknown_flags_can_be_kept(spark):
    from bizlens.plans.cohort import business_cohort
    from bizlens.sources.schemas import ATTRIBUTE_FIELDS, BUSINESS, HOURS_FIELDS

    def row(bid, delivery, takeout):
        attrs = tuple({"RestaurantsDelivery": delivery, "RestaurantsTakeOut": takeout}.get(f) for f in ATTRIBUTE_FIELDS)
        return (bid, "n", "a", "c", "S", "0", 0.0, 0.0, 1.0, 1, 1, attrs, None, tuple(None for _ in HOURS_FIELDS))

    df = spark.createDataFrame(
        [row("f", "False", None), row("n", "None", "False"), row("t", "True", "False"), row("x", " false ", "no")],
        BUSINESS,
    )
    assert sorted(r.business_id for r in business_cohort(df).collect()) == ["f", "x"]
    assert sorted(r.business_id for r in business_cohort(df, unknown="keep").collect()) == ["f", "n", "x"]
