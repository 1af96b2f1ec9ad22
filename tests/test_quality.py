"""Laws of the loading and profiling jobs, and the refresh rerun."""

import tempfile

from sqlcheck import duck

from bizlens.plans import quality
from bizlens.plans.refresh import nightly_refresh, read_published
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import SchemaMismatch, check_schema


def test_load_sources_laws(spark, odd):
    rows = {r.table: r for r in quality.load_sources_job(spark, odd).collect()}
    for name, schema in SCHEMAS.items():
        raw = duck(odd, f"SELECT count(*) FROM {name}")[0][0]
        assert rows[name].n_rows + rows[name].n_dropped == raw
        assert rows[name].n_columns == len(schema.fields)
    assert rows["business"].n_dropped == 0
    assert spark.sql("SELECT count(*) FROM covid").first()[0] == rows["covid"].n_rows


def test_schema_check_rejects_missing_and_retyped_columns():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    declared = StructType([StructField("a", StringType()), StructField("b", LongType())])
    check_schema(declared, declared, "t")
    for found in (StructType([StructField("a", StringType())]),
                  StructType([StructField("a", StringType()), StructField("b", StringType())])):
        try:
            check_schema(found, declared, "t")
        except SchemaMismatch:
            continue
        raise AssertionError("mismatch not detected")


def test_key_uniqueness_laws(spark, odd):
    rows = {r.table: r for r in quality.key_uniqueness_job(spark, odd).collect()}
    assert len(rows) == 6
    for r in rows.values():
        assert r.n_distinct_keys <= r.n_keys <= r.n_distinct_rows <= r.n_rows
    covid = duck(odd, "SELECT count(DISTINCT business_id) FROM covid")[0][0]
    assert rows["covid"].n_distinct_keys == covid
    assert rows["business"].n_keys == rows["business"].n_distinct_keys == rows["business"].n_rows


def test_null_profile_matches_sql(spark, odd):
    got = {(r.table, r.column): (r.n_null, r.n_rows) for r in quality.null_profile_job(spark, odd).collect()}
    assert got[("business", "attributes.Alcohol")][0] == duck(
        odd, "SELECT count(*) FROM business WHERE attributes.Alcohol IS NULL")[0][0]
    assert got[("reviews", "date")] == tuple(duck(
        odd, "SELECT count(*) FILTER (WHERE date IS NULL), count(*) FROM reviews")[0])
    assert ("business", "hours.Sunday") in got and ("users", "friends") in got


def test_column_types(spark, odd):
    rows = {(r.table, r.column): r for r in quality.column_types_job(spark, odd).collect()}
    assert rows[("business", "attributes")].type.startswith("struct<AcceptsInsurance:string,")
    assert rows[("reviews", "stars")].type == "double" and not rows[("reviews", "stars")].is_string
    assert rows[("tip", "business_id")].position == 1 and rows[("tip", "business_id")].is_string


def test_refresh_reruns_to_identical_outputs(spark, odd):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r.output: r.n_rows for r in nightly_refresh(spark, odd, out, run_id="r1").collect()}
    again = {r.output: r.n_rows for r in nightly_refresh(spark, odd, out, run_id="r1").collect()}
    assert first == again
    published = read_published(spark, out, "adoption_report")
    assert published.count() == first["adoption_report"]
    ft = read_published(spark, out, "feature_table")
    assert ft.columns[:23] == [
        "business_id", "count_checkin", "min_year", "max_year", "checkin_diff", "sum_cool", "sum_funny",
        "sum_useful", "avg_stars", "review_recency", "min_date_diff", "max_date_diff", "count_tip",
        "avg_date_diff", "diff_date_diff", "call_to_action_enabled", "covid_banner", "grubhub_enabled",
        "request_a_quote_enabled", "temporary_closed_until", "virtual_services_offered", "highlights",
        "num_of_categories",
    ]
    assert ft.columns[-1] == "label" and ft.count() == first["feature_table"]
