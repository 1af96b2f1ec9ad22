"""Candidate features that describe a business by its opening hours and its reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import strip_edges
from bizlens.sources.schemas import HOURS_FIELDS
from bizlens.sources.tables import load_inputs

# Opening and closing time, hours and minutes in one or two digits.
_OPENING_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"
_DAY_MINUTES = 24 * 60


def open_minutes(day: Column) -> Column:
    """Minutes open on a day given as ``9:30-17:30``; null when the text is no such span.

    Closing before opening means the next day, equal times the whole day.
    """
    text = strip_edges(day)
    opens, opens_at, closes, closes_at = (
        F.regexp_extract(text, _OPENING_PATTERN, i).try_cast("int") for i in range(1, 5))
    valid = (opens < 24) & (closes < 24) & (opens_at < 60) & (closes_at < 60)
    span = (closes - opens) * 60 + closes_at - opens_at
    return F.when(valid, (span + _DAY_MINUTES - 1) % _DAY_MINUTES + 1)


def hours_features(business: DataFrame) -> DataFrame:
    """Per business: days open, days open around the clock, and open hours a week."""
    days = F.array(*[open_minutes(F.col("hours").getField(d)) for d in HOURS_FIELDS])
    spans = business.select("business_id", F.array_compact(days).alias("spans"))
    return spans.select(
        "business_id",
        F.size("spans").alias("days_open"),
        F.size(F.filter("spans", lambda m: m == _DAY_MINUTES)).alias("full_days"),
        (F.aggregate("spans", F.lit(0), lambda total, m: total + m) / 60.0).cast("double").alias("weekly_hours"),
    )


def reviewer_features(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per reviewed business: its known authors, and how active, generous and elite they are.

    Each author counts once per business, so repeated reviews change nothing.  Users are
    grouped by their key on the way into the join, which needs that partitioning anyway.
    """
    authors = users.groupBy("user_id").agg(
        F.max(F.coalesce(F.col("elite").rlike(r"\S"), F.lit(False))).alias("is_elite"),
        F.max("review_count").alias("review_count"),
        F.max("average_stars").alias("average_stars"),
        F.lit(1).alias("known"),
    )
    pairs = reviews.where(F.col("business_id").isNotNull()).select("business_id", "user_id").distinct()
    return pairs.join(authors, "user_id", "left").groupBy("business_id").agg(
        F.count("known").alias("n_authors"),
        F.avg(F.col("is_elite").cast("double")).alias("elite_share"),
        F.avg("review_count").alias("mean_review_count"),
        F.avg("average_stars").alias("mean_average_stars"),
    )


def hours_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly opening hours of every business."""
    return hours_features(load_inputs(spark, base_dir, names=("business",)).business)


def reviewer_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who reviews each business."""
    inputs = load_inputs(spark, base_dir, names=("reviews", "users"))
    return reviewer_features(inputs.keyed("reviews"), inputs.keyed("users", "user_id"))
