"""Data-quality jobs: loading reports, key audits, null and value profiles,
conflicting status rows, repeated reviews and unreadable event dates.

Jobs that set rows aside (conflicts, bad dates) also write those rows to a
quarantine folder below the checkpoint root, so they can be reviewed while the
main rollups go on unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import leading_year, parse_event_time, parse_leading_date
from bizlens.operators.profiling import key_audit, null_counts, rows_differing, value_counts
from bizlens.plans.cohort import COHORT_FLAGS, LABEL_SOURCE
from bizlens.session import write_result
from bizlens.sources.schemas import ATTRIBUTE_FIELDS, COVID_STATUS_COLUMNS, KEYS, SCHEMAS
from bizlens.sources.tables import (
    check_inputs,
    load_inputs,
    load_sources_report,
    read_table,
    register_views,
    table_path,
)


def load_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and load the six inputs; report rows kept, rows dropped, width."""
    register_views(load_inputs(spark, base_dir))
    return load_sources_report(spark, base_dir)


def key_uniqueness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input: rows, distinct rows, non-null keys and distinct keys of its key."""
    inputs = load_inputs(spark, base_dir)
    parts = [
        key_audit(inputs.get(name), key).select(
            F.lit(name).alias("table"), F.lit(key).alias("key_column"),
            "n_rows", "n_distinct_rows", "n_keys", "n_distinct_keys",
        )
        for name, key in KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in every column and struct field of every raw input (empty rows kept)."""
    check_inputs(spark, base_dir, tuple(SCHEMAS))
    parts = [
        null_counts(read_table(spark, base_dir, name, validate=False)).select(
            F.lit(name).alias("table"), "column", "n_null", "n_rows"
        )
        for name in SCHEMAS
    ]
    return reduce(DataFrame.unionByName, parts)


def column_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input column with its 1-based position, SQL type and whether it is text.

    Positions and types are those found in the stored files.
    """
    check_inputs(spark, base_dir, tuple(SCHEMAS))
    rows = []
    for name in SCHEMAS:
        schema = spark.read.parquet(table_path(base_dir, name)).schema
        for pos, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString(), f.dataType.typeName() == "string"))
    return spark.createDataFrame(
        rows, "table string, column string, position int, type string, is_string boolean"
    )


def flag_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each raw value of the two cohort flags, null included."""
    business = load_inputs(spark, base_dir, names=("business",)).business
    cols = {flag: F.col("attributes").getField(flag) for flag in COHORT_FLAGS}
    return value_counts(business, cols, "flag", "value", "n")


def attribute_value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every raw value of all business attributes, null included."""
    business = load_inputs(spark, base_dir, names=("business",)).business
    cols = {a: F.col("attributes").getField(a) for a in ATTRIBUTE_FIELDS}
    return value_counts(business, cols, "attribute", "value", "n_businesses")


def covid_conflicts(covid: DataFrame) -> DataFrame:
    """Businesses whose repeated status rows differ, and whether the label differs."""
    rows = covid.where(F.col("business_id").isNotNull())
    per_key = rows_differing(rows, "business_id", COVID_STATUS_COLUMNS)
    labels = (
        rows.groupBy("business_id")
        .agg(
            F.count_distinct(F.col(LABEL_SOURCE)).alias("_labels"),
            F.max(F.col(LABEL_SOURCE).isNull().cast("int")).alias("_null_label"),
        )
    )
    return (
        per_key.where(F.col("n_distinct_rows") > 1)
        .join(labels, "business_id")
        .select(
            "business_id", "n_rows", "n_distinct_rows",
            ((F.col("_labels") + F.col("_null_label")) > 1).alias("label_disagrees"),
        )
    )


def covid_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conflicting status businesses; their raw rows are written aside for review."""
    covid = load_inputs(spark, base_dir, names=("covid",)).keyed("covid")
    conflicts = write_result(covid_conflicts(covid), "covid_conflicts")
    write_result(covid.join(conflicts.select("business_id"), "business_id", "left_semi"), "covid_conflicts", "rows")
    return conflicts


def review_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review ids stored more than once: exact copies or conflicting versions."""
    reviews = load_inputs(spark, base_dir, names=("reviews",)).reviews
    per_id = rows_differing(reviews.where(F.col("review_id").isNotNull()), "review_id", reviews.columns)
    return per_id.where(F.col("n_rows") > 1).select(
        "review_id", "n_rows", "n_distinct_rows", (F.col("n_distinct_rows") == 1).alias("identical")
    )


# The rule that reads each event table's date, as its rollup applies it.
DATE_RULES = {
    "reviews": parse_event_time,
    "tip": parse_leading_date,
    "checkin": leading_year,
}


def bad_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows whose date yields nothing under their table's rule (null included).

    A row with a date is never entirely empty, so only rows without one are read
    with all their columns to tell.
    """
    inputs = load_inputs(spark, base_dir, names=tuple(DATE_RULES))
    parts = []
    for name, rule in DATE_RULES.items():
        unreadable = inputs.keyed(name, "date").where(rule(F.col("date")).isNull())
        undated = inputs.get(name).where(F.col("date").isNull())
        parts += [df.select(F.lit(name).alias("table"), "business_id", "date") for df in (unreadable, undated)]
    return reduce(DataFrame.unionByName, parts)


def bad_dates_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count unreadable event dates per table, business and raw text.

    The bad rows are written to a quarantine folder and counted from there; the
    feature rollups keep treating them as they always do.
    """
    bad = write_result(bad_date_rows(spark, base_dir), "bad_dates_quarantine", "rows")
    return bad.groupBy("table", "business_id", "date").agg(F.count(F.lit(1)).alias("n_rows"))


def user_review_reconciliation(users: DataFrame, reviews: DataFrame, tip: DataFrame) -> DataFrame:
    """Per author: listed review total beside the review and tip rows present.

    Rows are counted per author before the join (a prolific author arrives as
    one row), and the two event counts come from one tagged aggregation.
    ``gap`` is the listed total minus the review rows present.
    """
    events = reviews.select("user_id", F.lit(1).alias("_r"), F.lit(0).alias("_t")).unionByName(
        tip.select("user_id", F.lit(0).alias("_r"), F.lit(1).alias("_t"))
    )
    counts = events.groupBy("user_id").agg(
        F.sum("_r").cast("long").alias("n_review_rows"), F.sum("_t").cast("long").alias("n_tip_rows")
    )
    joined = users.select("user_id", F.col("review_count").alias("listed_review_count")).join(
        counts, "user_id", "left"
    )
    return joined.select(
        "user_id",
        "listed_review_count",
        F.coalesce("n_review_rows", F.lit(0)).alias("n_review_rows"),
        F.coalesce("n_tip_rows", F.lit(0)).alias("n_tip_rows"),
        (F.col("listed_review_count") - F.coalesce("n_review_rows", F.lit(0))).alias("gap"),
    )


def user_review_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed review totals of every author against the review and tip rows present."""
    i = load_inputs(spark, base_dir, names=("users", "reviews", "tip"))
    return user_review_reconciliation(i.keyed("users", "user_id"), i.keyed("reviews", "user_id"), i.keyed("tip", "user_id"))
