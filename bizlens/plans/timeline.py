"""What was known at a time, and when things changed: ratings as of each tip, breaks, moving reach.

All three first shrink the events to one row per business and day or month.  A window over
one business then holds at most as many rows as there are days or months, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_event_time, parse_leading_date
from bizlens.session import write_result
from bizlens.sources.tables import load_inputs

#: The last whole month before the as-of date, where the history of every business ends.
LAST_MONTH = "2021-03"


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_name(number: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _number_of(month: str) -> int:
    year, of_year = month.split("-")
    return int(year) * 12 + int(of_year) - 1


def tip_ratings(reviews: DataFrame, tip: DataFrame) -> DataFrame:
    """Each dated tip with its business's rating at that time: an as-of join.

    ``n_reviews`` and ``mean_stars`` cover the rated reviews of earlier days, so they hold
    nothing that the tip's author could not have seen.  Tips before the first review get 0 and
    null.  Repeated rows count as often as they are stored.
    """
    rated = (
        reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
        .select("business_id", F.to_date(parse_event_time(F.col("date"))).alias("day"), "stars")
        .where(F.col("day").isNotNull())
        .groupBy("business_id", "day").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    )
    tips = tip.where(F.col("business_id").isNotNull()).select(
        "business_id", "user_id", parse_leading_date(F.col("date")).alias("day")).where(F.col("day").isNotNull())
    asked = tips.select("business_id", "day").distinct().select(
        "*", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("stars"), F.lit(True).alias("asked"))
    earlier = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = asked.unionByName(rated.withColumn("asked", F.lit(False))).select(
        "business_id", "day", "asked",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_reviews"), F.sum("stars").over(earlier).alias("total"),
    ).where("asked")
    return tips.join(known, ["business_id", "day"]).select(
        "business_id", "user_id", F.col("day").alias("tip_day"), "n_reviews",
        F.try_divide("total", "n_reviews").alias("mean_stars"))


def _log_likelihood(events: Column, months: Column) -> Column:
    """Of a steady rate of events, up to a term that all ways of cutting a history share."""
    return F.when(events > 0, events * F.ln(events / months)).otherwise(0.0)


def volume_breaks(reviews: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """When each business's number of reviews a month changed the most.

    A history runs from a business's first review to ``last_month``, months without reviews
    included.  It is cut in two where two steady (Poisson) rates explain it best; ``evidence`` is the
    gain in log-likelihood over a single rate, and the earliest of equally good months wins.
    Between two months with reviews that likelihood has no inner peak, so only months with
    reviews and the months right after them are tried.  Histories of one month have no break.
    """
    end = _number_of(last_month)
    monthly = (
        reviews.where(F.col("business_id").isNotNull())
        .select("business_id", month_number(parse_event_time(F.col("date"))).alias("month"))
        .where(F.col("month") <= end)
        .groupBy("business_id", "month").agg(F.count("*").alias("n"))
    )
    whole = Window.partitionBy("business_id")
    so_far = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = monthly.select(
        "business_id", "month", "n", F.sum("n").over(so_far).alias("up_to"),
        F.sum("n").over(whole).alias("n_reviews"), F.min("month").over(whole).alias("first"))
    cuts = history.select(
        "business_id", "n_reviews", "first", F.inline(F.array(
            F.struct(F.col("month").alias("cut"), (F.col("up_to") - F.col("n")).alias("before")),
            F.struct((F.col("month") + 1).alias("cut"), F.col("up_to").alias("before")),
        ))).where((F.col("cut") > F.col("first")) & (F.col("cut") <= end))
    after, months = F.col("n_reviews") - F.col("before"), F.lit(end + 1) - F.col("first")
    months_before, months_after = F.col("cut") - F.col("first"), F.lit(end + 1) - F.col("cut")
    evidence = F.round(
        _log_likelihood(F.col("before"), months_before) + _log_likelihood(after, months_after)
        - _log_likelihood(F.col("n_reviews"), months), 9)
    scored = cuts.select(
        "business_id", evidence.alias("evidence"), (-F.col("cut")).alias("earliness"), "n_reviews",
        (F.col("before") / months_before).alias("rate_before"), (after / months_after).alias("rate_after"))
    best = scored.groupBy("business_id").agg(F.max(F.struct(*scored.columns[1:])).alias("best"))
    return best.select(
        "business_id", "best.n_reviews", month_name(-F.col("best.earliness")).alias("break_month"),
        "best.rate_before", "best.rate_after", "best.evidence")


def reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Per business and month: review rows and a sketch of who wrote them.

    Stored once, the sketches answer how many different people reviewed any group of
    businesses in any span of months, without the reviews; see ``count_reviewers``.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .select("business_id", "user_id", month_number(parse_event_time(F.col("date"))).alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(F.count("*").alias("n_reviews"), F.hll_sketch_agg("user_id").alias("reviewers"))
    )


def count_reviewers(sketches: DataFrame, *by: str) -> DataFrame:
    """Merge sketches into one per value of ``by``; they stay sketches, so merging can go on."""
    return sketches.groupBy(*by).agg(
        F.sum("n_reviews").alias("n_reviews"), F.hll_union_agg("reviewers").alias("reviewers"))


def yearly_reach(sketches: DataFrame, business: DataFrame, last_month: str = LAST_MONTH, months: int = 12) -> DataFrame:
    """Per state and month: about how many people wrote a review in the ``months`` up to it.

    Someone who reviews every month counts once, which monthly counts cannot tell.  States are
    merged month by month first, so each span joins at most ``months`` sketches.
    """
    by_state = count_reviewers(
        sketches.join(business.select("business_id", "state"), "business_id"), "state", "month")
    spans = by_state.withColumn("month", F.explode(F.sequence("month", F.col("month") + months - 1)))
    return count_reviewers(spans.where(F.col("month") <= _number_of(last_month)), "state", "month").select(
        "state", month_name(F.col("month")).alias("month"), "n_reviews",
        F.hll_sketch_estimate("reviewers").alias("reviewers_estimate"))


# Jobs over a folder of raw inputs.


def tip_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating each tip's author could see: reviews of earlier days only."""
    i = load_inputs(spark, base_dir, names=("reviews", "tip"))
    return tip_ratings(i.keyed("reviews"), i.keyed("tip"))


def volume_breaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month in which each business's review volume changed the most."""
    return volume_breaks(load_inputs(spark, base_dir, names=("reviews",)).keyed("reviews"))


def yearly_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different reviewers per state over the twelve months up to each month, from stored sketches."""
    i = load_inputs(spark, base_dir, names=("business", "reviews"))
    return yearly_reach(write_result(reviewer_sketches(i.keyed("reviews")), "yearly_reach", "sketches"), i.business)
