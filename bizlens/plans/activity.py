"""Event activity over time and approximate summaries of the event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import leading_year, parse_event_time, parse_leading_date
from bizlens.plans.cohort import business_cohort, covid_status_clean, labelled_cohort
from bizlens.plans.features import ROLLUP_COLUMNS, feature_table_snapshot
from bizlens.session import write_result
from bizlens.sources.tables import Inputs, load_inputs


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per business and ``yyyy-MM`` month of review time: reviews and mean rating."""
    ts = parse_event_time(F.col("date"))
    return (
        reviews.where(F.col("business_id").isNotNull())
        .withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull())
        .groupBy("business_id", F.date_format("_ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
    )


def business_yearly_activity(reviews: DataFrame, tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """Per business and year: review, tip and check-in rows side by side.

    The three tables are tagged and unioned, then counted in a single
    aggregation: one shuffle instead of three aggregations and two outer joins.
    """
    tagged = [
        reviews.select("business_id", F.year(parse_event_time(F.col("date"))).alias("year"),
                       F.lit("r").alias("_t")),
        tip.select("business_id", F.year(parse_leading_date(F.col("date"))).alias("year"),
                   F.lit("t").alias("_t")),
        checkin.select("business_id", leading_year(F.col("date")).alias("year"), F.lit("c").alias("_t")),
    ]
    events = reduce(DataFrame.unionByName, tagged).where(
        F.col("business_id").isNotNull() & F.col("year").isNotNull()
    )
    return events.groupBy("business_id", F.col("year").cast("int").alias("year")).agg(
        F.count_if(F.col("_t") == "r").alias("n_reviews"),
        F.count_if(F.col("_t") == "t").alias("n_tips"),
        F.count_if(F.col("_t") == "c").alias("n_checkins"),
    )


def checkin_events(checkin: DataFrame) -> DataFrame:
    """One row per readable check-in time; packed rows split on commas."""
    pieces = checkin.where(F.col("business_id").isNotNull()).select(
        "business_id", F.explode(F.split(F.col("date"), ",")).alias("_piece")
    )
    times = pieces.select(
        "business_id",
        parse_event_time(F.regexp_replace("_piece", r"^\s+|\s+$", "")).alias("checkin_time"),
    )
    return times.where(F.col("checkin_time").isNotNull())


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Per business: exact review rows and a HyperLogLog++ estimate of distinct authors.

    Sketches merge map-side, so a hot business costs one small sketch per task.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.approx_count_distinct("user_id", rsd).alias("reviewers_estimate"),
        )
    )


def star_quantiles_by_state(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per state of the reviewed business: review rows and approximate rating quartiles.

    Reviews are first counted per (business, rating), so the join to
    businesses sees one row per pair however hot a business is; the quartiles
    then come from each state's exact rating histogram, which holds one entry
    per distinct rating value.
    """
    rated = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    pairs = rated.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(business.select("business_id", "state"), "business_id")
    per_state = joined.groupBy("state", "stars").agg(F.sum("n").alias("n"))
    return per_state.groupBy("state").agg(
        F.sum("n").cast("long").alias("n_reviews"),
        *[
            _weighted_quantile(q).alias(name)
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
        ],
    )


def _weighted_quantile(q: float):
    """Smallest rating whose cumulative count reaches ``q`` of the state's rows.

    Evaluated over the state's (rating, count) histogram gathered as one sorted
    array; the histogram has one entry per distinct rating.
    """
    hist = F.array_sort(F.collect_list(F.struct(F.col("stars").alias("v"), F.col("n").alias("n"))))
    total = F.aggregate(hist, F.lit(0).cast("long"), lambda acc, x: acc + x["n"])
    target = F.ceil(F.lit(q) * total)
    chosen = F.aggregate(
        hist,
        F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("double").alias("v")),
        lambda acc, x: F.struct(
            (acc["cum"] + x["n"]).alias("cum"),
            F.when(acc["v"].isNull() & ((acc["cum"] + x["n"]) >= target), x["v"]).otherwise(acc["v"]).alias("v"),
        ),
    )
    return chosen["v"]


def feature_deciles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of each continuous rollup feature (Greenwald-Khanna sketch)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in ROLLUP_COLUMNS]
    long = features.select(F.inline(F.array(*pairs)))
    # A feature without any non-null value has no sketch: its nine rows read null.
    no_values = F.array(*[F.lit(None).cast("double") for _ in qs])
    per_feature = long.groupBy("feature").agg(
        F.coalesce(F.percentile_approx("value", qs, accuracy), no_values).alias("_values")
    )
    return per_feature.select(
        "feature",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))
        ),
    )


def _members(inputs: Inputs) -> DataFrame:
    """business_id and label of the labelled cohort."""
    return labelled_cohort(
        business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid"))).select("business_id", "label")


def dated_events(inputs: Inputs) -> DataFrame:
    """business_id, day, kind (r, t or c) and stars of every review, tip and check-in with a readable date."""
    no_stars = F.lit(None).cast("double").alias("stars")
    return reduce(DataFrame.unionByName, [
        inputs.keyed("reviews").select(
            "business_id", parse_event_time(F.col("date")).cast("date").alias("day"), F.lit("r").alias("kind"), "stars"),
        inputs.keyed("tip").select(
            "business_id", parse_leading_date(F.col("date")).alias("day"), F.lit("t").alias("kind"), no_stars),
        checkin_events(inputs.keyed("checkin")).select(
            "business_id", F.col("checkin_time").cast("date").alias("day"), F.lit("c").alias("kind"), no_stars),
    ]).where(F.col("day").isNotNull())


def adopter_monthly_activity(inputs: Inputs) -> DataFrame:
    """Per month and label: active businesses, reviews, tips, check-ins and mean rating.

    Events are added up per business and month before the labels are joined, so a busy
    business is one small row per month in every shuffle.
    """
    monthly = dated_events(inputs).groupBy("business_id", F.substring(F.col("day").cast("string"), 1, 7).alias("month")).agg(
        F.count_if(F.col("kind") == "r").alias("n_reviews"),
        F.count_if(F.col("kind") == "t").alias("n_tips"),
        F.count_if(F.col("kind") == "c").alias("n_checkins"),
        F.sum("stars").alias("stars"),
        F.count("stars").alias("n_rated"),
    )
    return monthly.join(_members(inputs), "business_id").groupBy("month", "label").agg(
        F.count("*").alias("n_active"),
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_tips").alias("n_tips"),
        F.sum("n_checkins").alias("n_checkins"),
        F.try_divide(F.sum("stars"), F.sum("n_rated")).alias("mean_stars"),
    )


def review_word_adoption(inputs: Inputs) -> DataFrame:
    """For each word in reviews, the adoption share of the businesses it is written about.

    A word is a letter and the letters and combining marks that follow it, lower-cased.
    ``lift`` compares its share with that of all businesses with any word.  Review text
    stays out of the shuffles: only distinct words per business are exchanged.
    """
    words = F.regexp_extract_all("text", F.lit(r"(\p{L}[\p{L}\p{M}]*)"), F.lit(1))
    used = inputs.keyed("reviews").select(
        "business_id", F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word")).distinct()
    found = write_result(used.join(_members(inputs), "business_id"), "review_word_adoption", "words")
    n_new, n_all = found.select("business_id", "label").distinct().agg(F.sum("label"), F.count("*")).first()
    overall = n_new / n_all * 100 if n_all else None
    share = F.col("n_new") / F.col("n_all") * 100
    return found.groupBy("word").agg(F.sum("label").alias("n_new"), F.count("*").alias("n_all")).select(
        "word", "n_new", "n_all", share.alias("percentage"),
        F.try_divide(share, F.lit(overall).cast("double")).alias("lift"))


# Jobs over a folder of raw inputs.


def monthly_review_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business and calendar month: review count and mean rating."""
    return monthly_review_volume(load_inputs(spark, base_dir, names=("reviews",)).keyed("reviews"))


def business_yearly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business and year: reviews, tips and check-ins side by side."""
    i = load_inputs(spark, base_dir, names=("reviews", "tip", "checkin"))
    return business_yearly_activity(i.keyed("reviews"), i.keyed("tip"), i.keyed("checkin"))


def checkin_events_exploded_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per readable check-in time."""
    return checkin_events(load_inputs(spark, base_dir, names=("checkin",)).keyed("checkin"))


def approx_distinct_reviewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business: review rows and estimated distinct reviewers."""
    return approx_distinct_reviewers(load_inputs(spark, base_dir, names=("reviews",)).keyed("reviews"))


def approx_star_quantiles_by_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: review rows and rating quartiles."""
    i = load_inputs(spark, base_dir, names=("business", "reviews"))
    return star_quantiles_by_state(i.business, i.keyed("reviews"))


def feature_deciles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate decile boundaries of each rollup feature of the feature table."""
    return feature_deciles(feature_table_snapshot(spark, base_dir))


def adopter_monthly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly events and ratings of adopters and non-adopters."""
    return adopter_monthly_activity(
        load_inputs(spark, base_dir, names=("business", "covid", "reviews", "tip", "checkin")))


def review_word_adoption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption share and lift of every word used in reviews."""
    return review_word_adoption(load_inputs(spark, base_dir, names=("business", "covid", "reviews")))
