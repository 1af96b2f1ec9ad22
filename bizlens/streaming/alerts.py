"""Alerts for busy businesses that fall silent, kept current while events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.activity import dated_events
from bizlens.sources.tables import Inputs, table_path
from bizlens.streaming.tables import ChangeLog, run_available, stream_folder, stream_table, upsert_into

EVENT_TABLES = ("reviews", "tip", "checkin")
#: The last day that counts; silences that have not ended are measured up to it.
LAST_DAY = "2021-04-15"
SILENT_DAYS, BUSY_DAYS, BUSY_WITHIN = 60, 10, 365


def silence_alerts(days: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Per business, the array of its alerts, which may be empty.

    ``days`` has each active day of a business once.  An alert stands for ``SILENT_DAYS`` or
    more without an event after a year with at least ``BUSY_DAYS`` active days.
    """
    number = F.datediff("day", F.lit("1970-01-01"))
    by_day = Window.partitionBy("business_id").orderBy(number)
    resumed = F.lead("day").over(by_day)
    silences = days.select(
        "business_id", F.col("day").alias("last_active"), resumed.alias("resumed"),
        F.datediff(F.coalesce(resumed, F.lit(last_day).cast("date")), "day").alias("days_silent"),
        F.count("*").over(by_day.rangeBetween(1 - BUSY_WITHIN, 0)).cast("int").alias("n_active_days"))
    raised = (F.col("days_silent") >= SILENT_DAYS) & (F.col("n_active_days") >= BUSY_DAYS)
    alert = F.struct("last_active", "resumed", "days_silent", "n_active_days")
    return silences.groupBy("business_id").agg(F.collect_list(F.when(raised, alert)).alias("alerts"))


def silence_alerts_stream(spark: SparkSession, sources: dict[str, str], output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow reviews, tips and check-ins and keep the alerts current; returns them.

    Spark's state holds the active days seen so far.  Each micro-batch adds its days to a
    log and renews all alerts of the businesses it touched, so a late event shortens, splits
    or withdraws a silence, and an alert does not wait for the business's next event.
    """
    streams = Inputs({name: stream_table(spark, path, name, max_files_per_trigger) for name, path in sources.items()})
    days = dated_events(streams).where(F.col("day") <= LAST_DAY).groupBy("business_id", "day").agg(
        F.count("*").alias("n_events"))
    active = ChangeLog(f"{output}/days", ["business_id", "day"], days.schema)
    alerts = ChangeLog(f"{output}/alerts", ["business_id"], silence_alerts(
        spark.createDataFrame([], days.schema)).schema)

    def renewed(batch: DataFrame, batch_id: int) -> DataFrame:
        upsert_into(active)(batch, batch_id)
        touched = active.batch_rows(spark, batch_id).select("business_id").distinct()
        return silence_alerts(active.current(spark, before=batch_id + 1).join(touched, "business_id", "left_semi"))

    run_available(days.writeStream.outputMode("update").foreachBatch(upsert_into(alerts, renewed)), checkpoint)
    return alerts.current(spark).select("business_id", F.inline("alerts"))


def silence_alerts_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences of busy businesses, found while the three event tables are read as streams."""
    sources = {name: table_path(base_dir, name) for name in EVENT_TABLES}
    folder = stream_folder(spark, "silence_alerts_stream", *sources.values())
    return silence_alerts_stream(spark, sources, f"{folder}/output", f"{folder}/checkpoint")
