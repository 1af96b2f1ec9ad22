"""Segment reports over the labelled cohort: who adopted delivery or takeout, where.

Each report is one conditional aggregation per segment (a single shuffle on the
segment with map-side partial counts); ranks are assigned with
``ordinal_index`` so even a large segment list is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_event_time
from bizlens.functions.text import clean_items, folded_text
from bizlens.operators.indexing import ordinal_index
from bizlens.operators.segments import segment_rate
from bizlens.plans.cohort import (
    STATUS_FLAGS,
    business_cohort,
    covid_status_clean,
    labelled_cohort,
)
from bizlens.session import write_result
from bizlens.sources.tables import load_inputs

ADOPTION_COLUMNS = ["state", "n_new", "n_all", "percentage", "rank"]


def labelled_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled cohort read from ``base_dir``: cohort rows with label and flags."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    return labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))


def rank_by_rate(rates: DataFrame, segment: str) -> DataFrame:
    """Rank rows by percentage descending, ties by ``segment`` ascending, from 1."""
    ranked = ordinal_index(rates, [("percentage", False), (segment, True)], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def adoption_report(members: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Per state: adopters, members and adoption percentage, ranked by percentage.

    States without an adopter are left out unless ``keep_zero``.
    """
    rates = segment_rate(members, ["state"], keep_zero=keep_zero)
    return rank_by_rate(rates, "state").select(*ADOPTION_COLUMNS)


def state_review_totals(members: DataFrame) -> DataFrame:
    """States ranked by the listed review totals of their labelled cohort members."""
    totals = members.groupBy("state").agg(F.sum("review_count").alias("total_review_count"))
    ranked = ordinal_index(totals, [("total_review_count", False), ("state", True)], name="rank")
    return ranked.select("state", "total_review_count", F.col("rank").cast("int").alias("rank"))


def adoption_by_category(members: DataFrame, business: DataFrame) -> DataFrame:
    """Adoption share per business category (each distinct trimmed item once)."""
    cats = business.select(
        "business_id", F.explode(clean_items(F.col("categories"))).alias("category")
    )
    rates = segment_rate(
        members.select("business_id", "label").join(cats, "business_id"),
        ["category"],
        keep_zero=True,
    )
    ranked = ordinal_index(
        rates, [("percentage", False), ("n_all", False), ("category", True)], name="rank"
    )
    return ranked.select(
        "category", "n_new", "n_all", "percentage", F.col("rank").cast("int").alias("rank")
    )


def adoption_by_city(members: DataFrame, business: DataFrame) -> DataFrame:
    """Adoption share per (state, folded city) of the labelled cohort."""
    cities = business.select("business_id", folded_text(F.col("city")).alias("city"))
    joined = members.select("business_id", "state", "label").join(cities, "business_id")
    return segment_rate(joined, ["state", "city"], keep_zero=True).select(
        "state", "city", "n_new", "n_all", "percentage"
    )


def covid_flag_rates_by_state(members: DataFrame) -> DataFrame:
    """Per state and status flag: members showing the flag, out of all members."""
    per_state = members.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count_if(F.col(f) == 1).alias(f) for f in STATUS_FLAGS],
    )
    stacked = per_state.select(
        "state",
        "n_all",
        F.inline(
            F.array(*[
                F.struct(F.lit(f).alias("flag"), F.col(f).alias("n_flagged")) for f in STATUS_FLAGS
            ])
        ),
    )
    return stacked.select(
        "state", "flag", "n_flagged", "n_all",
        ((F.col("n_flagged") / F.col("n_all")) * F.lit(100.0)).alias("percentage"),
    )


def review_activity(reviews: DataFrame) -> DataFrame:
    """Per business: review rows, and the count and sum of non-null stars.

    Aggregating reviews before joining them to businesses keeps a hot business
    from skewing the join: it arrives as one row.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("stars").alias("n_stars"),
            F.sum("stars").alias("sum_stars"),
        )
    )


def state_segment_summary(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per state: cohort size, adopters, listed review totals and review activity."""
    activity = review_activity(reviews)
    joined = members.join(activity, "business_id", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("label") == 1).alias("n_new"),
        ((F.count_if(F.col("label") == 1) / F.count(F.lit(1))) * F.lit(100.0)).alias("percentage"),
        F.sum("review_count").alias("total_review_count"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_stars")).alias("mean_review_stars"),
    )


def category_review_stats(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category over all businesses: businesses, review rows, mean rating."""
    cats = business.select(
        "business_id", F.explode(clean_items(F.col("categories"))).alias("category")
    )
    joined = cats.join(review_activity(reviews), "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_stars")).alias("mean_stars"),
    )


def top_reviewed_per_state(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses of each state with the most review rows.

    Reviews are counted per business before the join, and the filter on the
    per-state row number lets Spark cut each task to its own top ``k`` before
    rows are shuffled by state, so a crowded state never gathers all of its
    businesses in one task.
    """
    counts = review_activity(reviews).select("business_id", "n_reviews")
    ranked = business.select("business_id", "state").join(counts, "business_id")
    w = Window.partitionBy("state").orderBy(F.col("n_reviews").desc(), F.col("business_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int").alias("rank"), "business_id", "n_reviews")
    )


def attribute_adoption_lift(cells: DataFrame) -> DataFrame:
    """Adoption share per encoded (attribute, level) and its lift over the cohort's.

    ``cells`` has label, attribute and level for each member and encoded column.
    Every member has one level in each column, so the counts of any one column
    add up to the cohort's.
    """
    rates = segment_rate(cells, ["attribute", "level"], keep_zero=True)
    column = Window.partitionBy("attribute")
    base = F.sum("n_new").over(column) / F.sum("n_all").over(column) * F.lit(100.0)
    lift = F.when(F.col("base") > 0, F.col("percentage") / F.col("base"))
    return rates.withColumn("base", base).select(
        "attribute", "level", "n_new", "n_all", "percentage", lift.alias("lift"))


def state_adoption_trend(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Adoption share per state and year of each member's latest readable review.

    Reviews are reduced to one latest time per business before the join;
    members without a readable review form a null year of their own.
    """
    latest = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max(parse_event_time(F.col("date"))).alias("_latest"))
    )
    joined = members.select("business_id", "state", "label").join(latest, "business_id", "left")
    return segment_rate(
        joined.withColumn("last_review_year", F.year("_latest")), ["state", "last_review_year"], keep_zero=True
    ).select("state", "last_review_year", "n_new", "n_all", "percentage")


# Jobs over a folder of raw inputs.


def adoption_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship report: per state, cohort businesses that began delivery or takeout.

    The report is written below the checkpoint root; the written table is returned.
    """
    return write_result(adoption_report(labelled_members(spark, base_dir)), "adoption_report")


def adoption_report_keep_zero_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The adoption report listing every state with cohort members, adopters or not."""
    return adoption_report(labelled_members(spark, base_dir), keep_zero=True)


def state_review_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by listed review totals of their labelled cohort members (written)."""
    return write_result(state_review_totals(labelled_members_with_reviews(spark, base_dir)), "state_review_totals")


def labelled_members_with_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled cohort with each business's listed ``review_count`` attached."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    return members.join(inputs.business.select("business_id", "review_count"), "business_id")


def adoption_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share per business category across the labelled cohort."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    return adoption_by_category(members, inputs.business)


def adoption_by_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share per state and folded city of the labelled cohort."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    return adoption_by_city(members, inputs.business)


def covid_flag_rates_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the share of labelled cohort members showing each status flag."""
    return covid_flag_rates_by_state(labelled_members(spark, base_dir))


def state_segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: cohort size, adopters, listed review totals, review activity."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid", "reviews"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    members = members.join(inputs.business.select("business_id", "review_count"), "business_id")
    return state_segment_summary(members, inputs.keyed("reviews"))


def category_review_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business category over all businesses: businesses, reviews, mean rating."""
    inputs = load_inputs(spark, base_dir, names=("business", "reviews"))
    return category_review_stats(inputs.business, inputs.keyed("reviews"))


def top_reviewed_per_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most-reviewed businesses of each state by review rows."""
    inputs = load_inputs(spark, base_dir, names=("business", "reviews"))
    return top_reviewed_per_state(inputs.business, inputs.keyed("reviews"))


def state_adoption_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share per state split by the year of each member's latest review."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid", "reviews"))
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))
    return state_adoption_trend(members, inputs.keyed("reviews"))
