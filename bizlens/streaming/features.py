"""Streams that maintain the adoption report and the feature table.

Both run a single streaming query.  The adoption report keeps the encoded
status per business in state and, after each micro-batch, rebuilds the report
from the status change log against the fixed business table.  The feature table
reads the four event and status tables as one tagged union stream, so one state
store holds every rollup of a business and one checkpoint covers all four
sources; each micro-batch upserts the businesses it touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import days_before, leading_year, parse_event_time, parse_leading_date
from bizlens.functions.flags import exact_flag
from bizlens.operators.cleaning import nulls_last_key
from bizlens.plans.cohort import (
    LABEL_SOURCE,
    STATUS_FLAGS,
    STATUS_ORDER,
    business_cohort,
    covid_status_clean,
)
from bizlens.plans.features import AS_OF, FEATURE_TABLE_COLUMNS
from bizlens.plans.reports import ADOPTION_COLUMNS, rank_by_rate
from bizlens.sources.tables import load_inputs, table_path
from bizlens.streaming.tables import (
    COMPACT_EVERY,
    ChangeLog,
    run_available,
    stream_folder,
    stream_table,
    upsert_into,
)


def adoption_report_stream(spark: SparkSession, covid_source: str, business: DataFrame,
                           output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The state adoption report, replaced after every micro-batch of status rows.

    Each micro-batch is applied as a delta: the businesses whose kept status
    row changed add their new row and withdraw their previous one (read from
    the status log as of earlier batches, so a replayed batch computes the same
    delta), per-state member and adopter counts are updated in their own log,
    and the small per-state table is ranked into the report.
    """
    status = covid_status_clean(stream_table(spark, covid_source, "covid", max_files_per_trigger))
    statuses = ChangeLog(f"{output}/status", ["business_id"], status.schema)
    counts = ChangeLog(f"{output}/counts", ["state"], "state string, n_new bigint, n_all bigint")
    reports = ChangeLog(f"{output}/report", ["state"])
    # The business side is fixed: derive the cohort once for all micro-batches.
    cohort = business_cohort(business).select("business_id", "state").persist()

    def members(rows: DataFrame, sign: int) -> DataFrame:
        return cohort.join(rows.select("business_id", "label"), "business_id").select(
            "state", F.lit(sign).alias("d_all"), F.when(F.col("label") == 1, sign).otherwise(0).alias("d_new")
        )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        statuses.append(batch, batch_id)
        changed = statuses.batch_rows(spark, batch_id)
        previous = statuses.current(spark, before=batch_id).join(
            changed.select("business_id"), "business_id", "left_semi"
        )
        delta = members(changed, 1).unionByName(members(previous, -1)).groupBy("state").agg(
            F.sum("d_new").alias("d_new"), F.sum("d_all").alias("d_all")
        )
        updated = (
            counts.current(spark, before=batch_id)
            .join(delta, "state", "full_outer")
            .select(
                "state",
                (F.coalesce("n_new", F.lit(0)) + F.coalesce("d_new", F.lit(0))).cast("long").alias("n_new"),
                (F.coalesce("n_all", F.lit(0)) + F.coalesce("d_all", F.lit(0))).cast("long").alias("n_all"),
            )
        )
        counts.append(updated.join(delta.select("state"), "state", "left_semi"), batch_id)
        rates = counts.current(spark, before=batch_id + 1).where(F.col("n_new") > 0).withColumn(
            "percentage", (F.col("n_new") / F.col("n_all")) * F.lit(100.0)
        )
        reports.append(rank_by_rate(rates, "state").select(*ADOPTION_COLUMNS), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            statuses.compact(spark)
            counts.compact(spark)

    try:
        run_available(status.writeStream.outputMode("update").foreachBatch(refresh), checkpoint)
    finally:
        cohort.unpersist()
    return reports.last_batch(spark)


def _tagged(spark: SparkSession, sources: dict[str, str], max_files: int | None) -> DataFrame:
    """The four inputs as one stream of tagged rows with the columns the rollups read."""
    s = {name: stream_table(spark, path, name, max_files) for name, path in sources.items()}
    status_key = nulls_last_key(STATUS_ORDER)
    null = F.lit(None)
    parts = [
        s["checkin"].select(F.lit("checkin").alias("src"), "business_id",
                            leading_year(F.col("date")).alias("year"),
                            null.cast("long").alias("cool"), null.cast("long").alias("funny"),
                            null.cast("long").alias("useful"), null.cast("double").alias("stars"),
                            null.cast("timestamp_ntz").alias("ts"), null.cast("int").alias("age"),
                            null.cast(status_key_type(s["covid"])).alias("status")),
        s["reviews"].select(F.lit("review").alias("src"), "business_id", null.cast("int").alias("year"),
                            "cool", "funny", "useful", "stars",
                            parse_event_time(F.col("date")).alias("ts"), null.cast("int").alias("age"),
                            null.cast(status_key_type(s["covid"])).alias("status")),
        s["tip"].select(F.lit("tip").alias("src"), "business_id", null.cast("int").alias("year"),
                        null.cast("long").alias("cool"), null.cast("long").alias("funny"),
                        null.cast("long").alias("useful"), null.cast("double").alias("stars"),
                        null.cast("timestamp_ntz").alias("ts"),
                        days_before(AS_OF, parse_leading_date(F.col("date"))).alias("age"),
                        null.cast(status_key_type(s["covid"])).alias("status")),
        s["covid"].select(F.lit("covid").alias("src"), "business_id", null.cast("int").alias("year"),
                          null.cast("long").alias("cool"), null.cast("long").alias("funny"),
                          null.cast("long").alias("useful"), null.cast("double").alias("stars"),
                          null.cast("timestamp_ntz").alias("ts"), null.cast("int").alias("age"),
                          status_key.alias("status")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("business_id").isNotNull())


def status_key_type(covid: DataFrame):
    return covid.select(nulls_last_key(STATUS_ORDER).alias("k")).schema["k"].dataType


def feature_rollups(tagged: DataFrame) -> DataFrame:
    """Every rollup of the feature table per business, from the tagged stream."""
    src = F.col("src")

    def of(name: str, col: str):
        return F.when(src == name, F.col(col))

    agg = tagged.groupBy("business_id").agg(
        F.count_if(src == "checkin").alias("count_checkin"),
        F.min(of("checkin", "year")).alias("min_year"),
        F.max(of("checkin", "year")).alias("max_year"),
        F.count_if(src == "review").alias("_n_review"),
        F.sum(of("review", "cool")).alias("sum_cool"),
        F.sum(of("review", "funny")).alias("sum_funny"),
        F.sum(of("review", "useful")).alias("sum_useful"),
        F.round(F.avg(of("review", "stars")), 3).alias("avg_stars"),
        F.max(of("review", "ts")).alias("_latest"),
        F.count_if(src == "tip").alias("_n_tip"),
        F.min(of("tip", "age")).alias("min_date_diff"),
        F.max(of("tip", "age")).alias("max_date_diff"),
        F.count(of("tip", "age")).alias("count_tip"),
        F.avg(of("tip", "age")).alias("avg_date_diff"),
        F.min(of("covid", "status")).alias("_status"),
    )
    positions = {c: i for i, c in enumerate(STATUS_ORDER)}
    kept = {c: F.col(f"_status.v{positions[c]}") for c in STATUS_ORDER}
    return agg.select(
        "business_id", "count_checkin", "min_year", "max_year",
        (F.col("max_year") - F.col("min_year")).alias("checkin_diff"),
        "sum_cool", "sum_funny", "sum_useful", "avg_stars",
        days_before(AS_OF, F.col("_latest")).alias("review_recency"),
        "min_date_diff", "max_date_diff", "count_tip", "avg_date_diff",
        (F.col("max_date_diff") - F.col("min_date_diff")).alias("diff_date_diff"),
        *[exact_flag(kept[c]).alias(c) for c in STATUS_FLAGS],
        exact_flag(kept[LABEL_SOURCE]).alias("label"),
        ((F.col("count_checkin") > 0) & (F.col("_n_review") > 0) & (F.col("_n_tip") > 0)
         & F.col("_status").isNotNull()).alias("_complete"),
    )


def feature_table_stream(spark: SparkSession, sources: dict[str, str], business: DataFrame,
                         output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The feature table kept current from four streams against the business table."""
    rollups = feature_rollups(_tagged(spark, sources, max_files_per_trigger))
    cohort = business_cohort(business).select("business_id", "num_of_categories").persist()
    log = ChangeLog(output, ["business_id"])

    def complete_rows(changed: DataFrame, batch_id: int) -> DataFrame:
        return changed.where("_complete").join(cohort, "business_id").select(*FEATURE_TABLE_COLUMNS)

    try:
        run_available(rollups.writeStream.outputMode("update").foreachBatch(upsert_into(log, complete_rows)),
                      checkpoint)
        if log.schema is None:
            log.schema = spark.createDataFrame([], rollups.schema).join(cohort, "business_id").select(
                *FEATURE_TABLE_COLUMNS).schema
    finally:
        cohort.unpersist()
    return log.current(spark)


def adoption_report_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """State adoption report maintained from the status snapshot read as a stream."""
    source = table_path(base_dir, "covid")
    # The report also depends on the fixed business table.
    folder = stream_folder(spark, "adoption_report_stream", source, table_path(base_dir, "business"))
    business = load_inputs(spark, base_dir, names=("business",)).business
    return adoption_report_stream(spark, source, business,
                                  f"{folder}/output", f"{folder}/checkpoint")


def feature_table_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature table maintained from the check-in, review, tip and status streams."""
    sources = {n: table_path(base_dir, n) for n in ("checkin", "reviews", "tip", "covid")}
    folder = stream_folder(spark, "feature_table_stream", *sources.values(), table_path(base_dir, "business"))
    business = load_inputs(spark, base_dir, names=("business",)).business
    return feature_table_stream(spark, sources, business, f"{folder}/output", f"{folder}/checkpoint")
