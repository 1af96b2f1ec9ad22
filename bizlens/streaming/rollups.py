"""Streaming versions of the per-business rollups and the status table.

Each job applies the batch job's own aggregation to a streaming DataFrame.
Spark keeps the partial aggregates per business in its state store
(checkpointed with the source offsets), emits the businesses a micro-batch
changed (update mode) and the change log upserts them.  There is no watermark:
rows arriving arbitrarily late still update their business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.cohort import covid_status_clean
from bizlens.plans.features import checkin_features, review_features, tip_features
from bizlens.sources.tables import table_path
from bizlens.streaming.tables import ChangeLog, run_available, stream_folder, stream_table, upsert_into


def start_rollup(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, key: str = "business_id"
) -> ChangeLog:
    """Run a keyed streaming aggregation and upsert its changed rows into ``output``."""
    log = ChangeLog(output, [key], stream.schema)
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_into(log))
    run_available(writer, checkpoint)
    return log


def review_rollup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep review rollups per business current; returns the current table."""
    events = stream_table(spark, source, "reviews", max_files_per_trigger)
    return start_rollup(spark, review_features(events), output, checkpoint).current(spark)


def tip_rollup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep tip age statistics per business current (as-of date fixed, not the clock)."""
    events = stream_table(spark, source, "tip", max_files_per_trigger)
    return start_rollup(spark, tip_features(events), output, checkpoint).current(spark)


def checkin_rollup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep check-in counts and year ranges per business current."""
    events = stream_table(spark, source, "checkin", max_files_per_trigger)
    return start_rollup(spark, checkin_features(events), output, checkpoint).current(spark)


def covid_status_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the deduplicated, encoded status table current.

    The kept row of a business is a ``min`` over its rows' ordering key, held in
    state, so a row that sorts first replaces the kept row even when it arrives
    last.
    """
    rows = stream_table(spark, source, "covid", max_files_per_trigger)
    return start_rollup(spark, covid_status_clean(rows), output, checkpoint).current(spark)


def _job(spark: SparkSession, base_dir: str, name: str, table: str, fn) -> DataFrame:
    source = table_path(base_dir, table)
    folder = stream_folder(spark, name, source)
    return fn(spark, source, f"{folder}/output", f"{folder}/checkpoint")


def review_rollup_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rollups maintained from the review table read as a stream."""
    return _job(spark, base_dir, "review_rollup_stream", "reviews", review_rollup_stream)


def tip_rollup_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tip rollups maintained from the tip table read as a stream."""
    return _job(spark, base_dir, "tip_rollup_stream", "tip", tip_rollup_stream)


def checkin_rollup_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-in rollups maintained from the check-in table read as a stream."""
    return _job(spark, base_dir, "checkin_rollup_stream", "checkin", checkin_rollup_stream)


def covid_status_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status table maintained from the status snapshot read as a stream."""
    return _job(spark, base_dir, "covid_status_stream", "covid", covid_status_stream)
