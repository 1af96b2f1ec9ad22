"""The feature table: one row of rollups, status flags and attributes per business.

Each event table is rolled up per business first (partial aggregation absorbs
hot businesses), then the per-business blocks are joined on ``business_id``.
All blocks come out of aggregations hash-partitioned by the key, so the joins
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.rollups import activity_span, engagement_rollup, event_age_stats
from bizlens.plans.cohort import ENCODED_COLUMNS, STATUS_FLAGS, business_cohort, covid_status_clean
from bizlens.session import write_result
from bizlens.sources.json_ingest import ingest_exports
from bizlens.sources.tables import Inputs, input_version, load_inputs

# As-of date for ages and recency: the day the status snapshot was taken.
AS_OF = "2021-04-15"

CHECKIN_COLUMNS = ["count_checkin", "min_year", "max_year", "checkin_diff"]
REVIEW_COLUMNS = ["sum_cool", "sum_funny", "sum_useful", "avg_stars", "review_recency"]
TIP_COLUMNS = ["min_date_diff", "max_date_diff", "count_tip", "avg_date_diff", "diff_date_diff"]
# Columns of the feature table in order; later jobs address features by position.
FEATURE_TABLE_COLUMNS = (
    ["business_id"]
    + CHECKIN_COLUMNS
    + REVIEW_COLUMNS
    + TIP_COLUMNS
    + STATUS_FLAGS
    + ["num_of_categories", "label"]
)
# The numeric features: everything between the key and the label.
FEATURE_COLUMNS = FEATURE_TABLE_COLUMNS[1:-1]
# Rollup columns whose values are continuous counts, ages or means.
ROLLUP_COLUMNS = CHECKIN_COLUMNS + REVIEW_COLUMNS + TIP_COLUMNS


def tip_features(tip: DataFrame, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Per business: youngest, oldest, count, mean and spread of tip age in days."""
    return event_age_stats(tip, "business_id", "date", as_of).select("business_id", *TIP_COLUMNS)


def review_features(reviews: DataFrame, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Per business: vote totals, rounded mean rating and days since the last review."""
    return engagement_rollup(reviews, "business_id", as_of).select("business_id", *REVIEW_COLUMNS)


def checkin_features(checkin: DataFrame) -> DataFrame:
    """Per business: check-in rows and the first and last year seen."""
    return activity_span(checkin, "business_id").select("business_id", *CHECKIN_COLUMNS)


def feature_blocks(inputs: Inputs, as_of: str | _dt.date = AS_OF) -> dict[str, DataFrame]:
    """The five per-business blocks the feature table joins."""
    status = covid_status_clean(inputs.keyed("covid"))
    return {
        "checkin": checkin_features(inputs.keyed("checkin")),
        "review": review_features(inputs.keyed("reviews"), as_of),
        "tip": tip_features(inputs.keyed("tip"), as_of),
        "status": status,
        "cohort": business_cohort(inputs.business),
    }


def encoded_feature_table(inputs: Inputs, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """The feature table followed by the cohort's encoded columns.

    Rows are the businesses present in every block (inner joins).
    """
    b = feature_blocks(inputs, as_of)
    joined = (
        b["checkin"]
        .join(b["review"], "business_id")
        .join(b["tip"], "business_id")
        .join(b["status"], "business_id")
        .join(b["cohort"], "business_id")
    )
    return joined.select(*FEATURE_TABLE_COLUMNS, *[F.col(f"`{c}`") for c in ENCODED_COLUMNS])


def feature_table(inputs: Inputs, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Rows for businesses present in every block, in table order."""
    return encoded_feature_table(inputs, as_of).select(*FEATURE_TABLE_COLUMNS)


def scoring_rows(inputs: Inputs, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Encoded feature rows of all cohort businesses with events, status row or not.

    Without a status row the flags are 0 and the label is null.
    """
    b = feature_blocks(inputs, as_of)
    joined = (
        b["checkin"]
        .join(b["review"], "business_id")
        .join(b["tip"], "business_id")
        .join(b["cohort"], "business_id")
        .join(b["status"], "business_id", "left")
        .fillna(0, subset=STATUS_FLAGS)
    )
    return joined.select(*FEATURE_TABLE_COLUMNS, *[F.col(f"`{c}`") for c in ENCODED_COLUMNS])


def feature_table_left(inputs: Inputs, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Rows for every labelled cohort business; missing event blocks stay empty.

    A business without check-ins or tips gets a count of 0 and nulls elsewhere in
    that block; without reviews, its review columns are null.
    """
    b = feature_blocks(inputs, as_of)
    base = b["cohort"].join(b["status"], "business_id")
    joined = (
        base.join(b["checkin"], "business_id", "left")
        .join(b["review"], "business_id", "left")
        .join(b["tip"], "business_id", "left")
        .fillna(0, subset=["count_checkin", "count_tip"])
    )
    return joined.select(*FEATURE_TABLE_COLUMNS)


def join_coverage(inputs: Inputs) -> DataFrame:
    """How many labelled cohort businesses have check-ins, reviews and tips."""
    population = (
        business_cohort(inputs.business)
        .select("business_id")
        .join(covid_status_clean(inputs.keyed("covid")).select("business_id"), "business_id")
    )

    def present(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("business_id").isNotNull())
            .select("business_id")
            .distinct()
            .withColumn(name, F.lit(True))
        )

    flags = (
        population.join(present(inputs.keyed("checkin"), "has_checkin"), "business_id", "left")
        .join(present(inputs.keyed("reviews"), "has_review"), "business_id", "left")
        .join(present(inputs.keyed("tip"), "has_tip"), "business_id", "left")
    )
    return (
        flags.select(*[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_checkin", "has_review", "has_tip")])
        .groupBy("has_checkin", "has_review", "has_tip")
        .agg(F.count(F.lit(1)).alias("n_businesses"))
    )


FEATURE_INPUTS = ("business", "covid", "reviews", "tip", "checkin")

_SNAPSHOTS: dict[tuple, DataFrame] = {}
_SNAPSHOT_LOCK = threading.Lock()


def encoded_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded feature table of ``base_dir``, built once for each state of its files.

    The table is written below ``spark.checkpoint.dir`` and every later job of
    the application (labels, splits, metrics, models, deciles) reads it instead
    of re-aggregating the event tables.  The write also cuts lineage: a lost
    executor re-reads the stored table.  When an input file changes, the next
    job builds the table anew.
    """
    key = (spark.sparkContext.applicationId, base_dir, input_version(spark, base_dir, FEATURE_INPUTS))
    with _SNAPSHOT_LOCK:
        if key not in _SNAPSHOTS:
            inputs = load_inputs(spark, base_dir, names=FEATURE_INPUTS)
            _SNAPSHOTS[key] = write_result(encoded_feature_table(inputs), "feature_snapshot")
        return _SNAPSHOTS[key]


def feature_table_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature table of ``base_dir`` (see ``encoded_snapshot``)."""
    return encoded_snapshot(spark, base_dir).select(*FEATURE_TABLE_COLUMNS)


def feature_table_from_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """The feature table of raw JSON Lines exports, by way of typed tables in ``out_dir``.

    ``exports`` gives the path of each input's export.  ``out_dir`` gets the tables, the
    lines that could not be read and the feature table; it must not hold them yet.
    """
    ingest_exports(spark, exports, out_dir)
    path = f"{out_dir.rstrip('/')}/feature_table"
    feature_table(load_inputs(spark, out_dir, names=FEATURE_INPUTS)).write.parquet(path)
    return spark.read.parquet(path)


# Jobs over a folder of raw inputs.


def feature_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature row per labelled business present in every rollup.

    Also writes the table with its indicator block (one 0/1 column per level of
    each encoded cohort column, after ``num_of_categories``) below the
    checkpoint root.
    """
    from bizlens.plans.refresh import with_indicators

    table = encoded_snapshot(spark, base_dir)
    business = load_inputs(spark, base_dir, names=("business",)).business
    write_result(with_indicators(table, business), "feature_table")
    return table.select(*FEATURE_TABLE_COLUMNS)


def feature_table_left_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows for every labelled cohort business, events or not."""
    return feature_table_left(load_inputs(spark, base_dir, names=("business", "covid", "reviews", "tip", "checkin")))


def join_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which labelled cohort businesses have check-ins, reviews and tips."""
    return join_coverage(load_inputs(spark, base_dir, names=("business", "covid", "reviews", "tip", "checkin")))


def tip_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tip age statistics per business."""
    return tip_features(load_inputs(spark, base_dir, names=("tip",)).keyed("tip"))


def review_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote totals, rounded mean rating and review recency per business."""
    return review_features(load_inputs(spark, base_dir, names=("reviews",)).keyed("reviews"))


def checkin_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-in count and year range per business."""
    return checkin_features(load_inputs(spark, base_dir, names=("checkin",)).keyed("checkin"))
