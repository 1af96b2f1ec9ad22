"""Streaming event jobs: daily counts, watermarked windows and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import as_utc_instant, parse_event_time, utc_date
from bizlens.sources.tables import table_path
from bizlens.streaming.tables import ChangeLog, run_available, stream_folder, stream_table, upsert_into


def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Per business and calendar day of review time: review rows and mean rating."""
    timed = reviews.where(F.col("business_id").isNotNull()).withColumn(
        "_ts", parse_event_time(F.col("date"))
    )
    return (
        timed.where(F.col("_ts").isNotNull())
        .groupBy("business_id", F.to_date("_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
    )


def daily_review_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counts kept current; a late row still updates its own day.

    Without a watermark every (business, day) stays in state, which is what
    counting arbitrarily late rows requires.
    """
    counts = daily_review_counts(stream_table(spark, source, "reviews", max_files_per_trigger))
    log = ChangeLog(output, ["business_id", "day"], counts.schema)
    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_into(log)), checkpoint)
    return log.current(spark)


def review_windows_with_watermark(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    lateness: str = "2 days", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily review windows per business, each emitted once when final.

    The watermark trails the latest review time seen by ``lateness``; a window
    is written once the watermark passes its end, and rows older than the
    watermark are dropped, so state stays bounded.  Output goes through the
    exactly-once file sink.
    """
    reviews = stream_table(spark, source, "reviews", max_files_per_trigger)
    timed = reviews.where(F.col("business_id").isNotNull()).withColumn(
        "event_time", as_utc_instant(parse_event_time(F.col("date")))
    )
    windows = (
        timed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy("business_id", F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
        .select(
            "business_id",
            utc_date(F.col("w.start")).alias("day"),
            "n_reviews",
            "mean_stars",
        )
    )
    run_available(windows.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


def distinct_rows_stream(stream: DataFrame, output: str, checkpoint: str) -> ChangeLog:
    """Append each distinct row of ``stream`` to ``output`` once, whenever it arrives.

    A streaming aggregation over the whole row keeps, per distinct row, the
    first and last micro-batch times it was seen (``current_timestamp`` is the
    batch's own time, recorded with its offsets, so a replay sees the same
    value).  A row is new exactly when both are this batch's time.  Unlike
    ``dropDuplicates``, the aggregation combines copies inside each task before
    the shuffle, so a large group of identical copies never lands in one task;
    the state keeps one entry per distinct row across restarts.
    """
    columns = stream.columns
    stamped = stream.withColumn("_seen", F.current_timestamp())
    seen = stamped.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(
        F.min("_seen").alias("_first"),
        F.max("_seen").alias("_last"),
    )
    log = ChangeLog(output, columns, stream.schema)

    def new_rows(changed: DataFrame, batch_id: int) -> DataFrame:
        return changed.where(F.col("_first") == F.col("_last")).select(*[F.col(f"`{c}`") for c in columns])

    writer = seen.writeStream.outputMode("update").foreachBatch(upsert_into(log, new_rows, compact_every=None))
    run_available(writer, checkpoint)
    return log


def review_stream_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each review id on once; later copies, however late, are dropped.

    Copies of a review id are identical rows, so distinct rows are distinct ids.
    """
    reviews = stream_table(spark, source, "reviews", max_files_per_trigger)
    keyed = reviews.where(F.col("review_id").isNotNull())
    return distinct_rows_stream(keyed, output, checkpoint).all_rows(spark)


def tip_stream_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct tip row on once (all columns equal, nulls equal)."""
    tips = stream_table(spark, source, "tip", max_files_per_trigger)
    return distinct_rows_stream(tips, output, checkpoint).all_rows(spark)


def _job(spark: SparkSession, base_dir: str, name: str, table: str, fn) -> DataFrame:
    source = table_path(base_dir, table)
    folder = stream_folder(spark, name, source)
    return fn(spark, source, f"{folder}/output", f"{folder}/checkpoint")


def daily_review_counts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business and day review counts maintained from the review stream."""
    return _job(spark, base_dir, "daily_review_counts_stream", "reviews", daily_review_counts_stream)


def review_windows_with_watermark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final daily review windows with a two-day lateness bound."""
    return _job(spark, base_dir, "review_windows_with_watermark", "reviews", review_windows_with_watermark)


def review_stream_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review id once, from the review stream."""
    return _job(spark, base_dir, "review_stream_dedup", "reviews", review_stream_dedup)


def tip_stream_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct tip row once, from the tip stream."""
    return _job(spark, base_dir, "tip_stream_dedup", "tip", tip_stream_dedup)
