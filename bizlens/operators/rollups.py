"""Per-entity rollups of event histories.

Every rollup is one ``groupBy(key).agg(...)`` of algebraic aggregates (count,
sum, min, max, mean), which Spark evaluates partially inside each task before
the shuffle: a hot entity holding a large share of the events contributes one
partial row per task, never a giant group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.dates import days_before, leading_year, parse_event_time, parse_leading_date


def event_age_stats(
    df: DataFrame, key: str, date_col: str, as_of: str | _dt.date
) -> DataFrame:
    """Per entity: youngest, oldest, count, mean and spread of event age in days.

    Age is ``as_of`` minus the event's leading calendar date (see
    ``parse_leading_date``); unreadable dates are not counted.  Columns:
    ``min_date_diff, max_date_diff, count_tip, avg_date_diff, diff_date_diff``.
    """
    age = days_before(as_of, parse_leading_date(F.col(date_col)))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(age).alias("min_date_diff"),
            F.max(age).alias("max_date_diff"),
            F.count(age).alias("count_tip"),
            F.avg(age).alias("avg_date_diff"),
        )
        .withColumn("diff_date_diff", F.col("max_date_diff") - F.col("min_date_diff"))
    )


def engagement_rollup(
    df: DataFrame, key: str, as_of: str | _dt.date, date_col: str = "date"
) -> DataFrame:
    """Per entity: vote totals, mean rating rounded half up to 3 places, recency.

    ``review_recency`` counts calendar days from the latest readable event time
    to ``as_of``.  Repeated rows count every time.
    """
    ts = parse_event_time(F.col(date_col))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum("cool").alias("sum_cool"),
            F.sum("funny").alias("sum_funny"),
            F.sum("useful").alias("sum_useful"),
            F.round(F.avg("stars"), 3).alias("avg_stars"),
            F.max(ts).alias("_latest"),
        )
        .withColumn("review_recency", days_before(as_of, F.col("_latest")))
        .drop("_latest")
    )


def activity_span(df: DataFrame, key: str, date_col: str = "date") -> DataFrame:
    """Per entity: row count and first and last year seen, and their difference.

    One row is one event, even when its date text packs several timestamps; rows
    whose year cannot be read still count.
    """
    year = leading_year(F.col(date_col))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("count_checkin"),
            F.min(year).alias("min_year"),
            F.max(year).alias("max_year"),
        )
        .withColumn("checkin_diff", F.col("max_year") - F.col("min_year"))
    )
