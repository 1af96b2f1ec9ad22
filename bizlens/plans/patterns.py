"""What adopters have in common, and what adoption did for them."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.text import clean_items
from bizlens.operators.encoding import one_hot_cells
from bizlens.plans.activity import dated_events
from bizlens.plans.cohort import ENCODED_COLUMNS, MISSING, business_cohort, covid_status_clean, labelled_cohort
from bizlens.session import write_result
from bizlens.sources.tables import Inputs, load_inputs

#: Stands for adoption among the items of a member; contains no ``=``, so no item equals it.
_ADOPTED = "adopted"


def member_items(cohort: DataFrame, business: DataFrame) -> DataFrame:
    """``(business_id, item)``: the attribute levels and categories of each cohort business."""
    levels = one_hot_cells(cohort, "business_id", ENCODED_COLUMNS).where(F.col("level") != MISSING).select(
        "business_id", F.concat_ws("=", "attribute", "level").alias("item"))
    categories = business.select("business_id", F.explode(clean_items(F.col("categories"))).alias("category"))
    held = categories.join(cohort.select("business_id"), "business_id").select(
        "business_id", F.concat(F.lit("category="), "category").alias("item"))
    return levels.union(held)


def adopter_patterns(members: DataFrame, min_adopters: int = 10, min_share: float = 0.02) -> DataFrame:
    """Sets of two or more items that many adopters have, with their adoption share and its lift.

    ``members`` has label and items, an array without repeats.  Adoption counts as a further
    item, so one search for frequent sets finds both counts of a pattern: with and without it.
    """
    n_new, n_all = members.agg(F.sum("label"), F.count("*")).first()
    least = max(min_adopters, ceil(min_share * (n_new or 0)))
    marked = members.select(F.when(
        F.col("label") == 1, F.array_append("items", F.lit(_ADOPTED))).otherwise(F.col("items")).alias("items"))
    # Half a member less keeps rounding from raising the least count.
    search = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n_all, 1), 1.0))
    frequent = write_result(search.fit(marked).freqItemsets.select(
        F.array_sort(F.array_remove("items", _ADOPTED)).alias("items"),
        F.array_contains("items", _ADOPTED).alias("adopted"), "freq",
    ).where(F.size("items") > 1), "adopter_patterns", "frequent")
    counts = frequent.groupBy("items").agg(
        F.max(F.when(F.col("adopted"), F.col("freq"))).alias("n_new"),
        F.max(F.when(~F.col("adopted"), F.col("freq"))).alias("n_all"))
    share = F.col("n_new") / F.col("n_all") * 100
    overall = (n_new or 0) / max(n_all, 1) * 100
    return counts.where("n_new IS NOT NULL").select(
        F.array_join("items", " | ").alias("pattern"), F.size("items").alias("n_items"), "n_new", "n_all",
        share.alias("percentage"), (share / overall).alias("lift"))


def adoption_effect(members: DataFrame, events: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: how much more the activity of adopters changed than that of their peers.

    ``members`` has business_id, state and label, ``events`` business_id and day.  An adopter's
    peers are the non-adopters of its category and state that were as active as it the year
    before the pandemic, or else nearest to that.  Members are added up by their activity
    first, so each adopter looks at two sums only: the nearest below and the nearest above.
    """
    day = F.col("day")
    active = events.groupBy("business_id").agg(
        F.count_if(day.between("2019-03-01", "2020-02-29")).alias("before"),
        F.count_if(day.between("2020-03-01", "2021-02-28")).alias("after"))
    before, after = (F.coalesce(c, F.lit(0)) for c in ("before", "after"))
    changed = members.join(active, "business_id", "left").select(
        "business_id", "state", "label", before.alias("before"), (after - before).alias("change"))
    adopted = F.col("label") == 1
    sums = changed.join(categories, "business_id").groupBy("category", "state", "before").agg(
        F.count_if(adopted).alias("adopters"), F.sum(F.when(adopted, F.col("change"))).alias("adopter_sum"),
        F.count_if(~adopted).alias("n"), F.sum(F.when(~adopted, F.col("change"))).alias("total"))
    peers = F.when(F.col("n") > 0, F.struct("before", "n", "total"))
    order = Window.partitionBy("category", "state").orderBy("before")
    placed = sums.select(
        "*", F.last(peers, True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
        F.first(peers, True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("above"),
    ).where("adopters > 0 AND (below IS NOT NULL OR above IS NOT NULL)")
    down, up = F.col("before") - F.col("below.before"), F.col("above.before") - F.col("before")
    use_below = F.coalesce(down <= up, down.isNotNull())
    # With peers at its own activity, both sides are the same sum.
    use_above = F.coalesce((up <= down) & (up > 0), up.isNotNull() & down.isNull())

    def both(name: str) -> Column:
        return F.when(use_below, F.col(f"below.{name}")).otherwise(0) + F.when(use_above, F.col(f"above.{name}")).otherwise(0)

    means = placed.select("category", "adopters", "adopter_sum", (both("total") / both("n")).alias("peer_mean"))
    n = F.sum("adopters")
    adopter_change = F.sum("adopter_sum") / n
    peer_change = F.sum(F.col("peer_mean") * F.col("adopters")) / n
    return means.groupBy("category").agg(
        n.alias("n_adopters"), F.round(adopter_change, 9).alias("adopter_change"),
        F.round(peer_change, 9).alias("peer_change"), F.round(adopter_change - peer_change, 9).alias("effect"))


def _labelled(inputs: Inputs) -> DataFrame:
    return labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid")))


def adopter_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent combinations of attributes and categories among adopters."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid"))
    cohort = _labelled(inputs)
    items = member_items(cohort, inputs.business).groupBy("business_id").agg(F.collect_set("item").alias("items"))
    labels = cohort.select("business_id", "label")
    members = labels.join(items, "business_id", "left").select("label", F.coalesce("items", F.array()).alias("items"))
    return adopter_patterns(write_result(members, "adopter_patterns", "members"))


def adoption_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of activity of adopters against similar non-adopters, per category."""
    inputs = load_inputs(spark, base_dir, names=("business", "covid", "reviews", "tip", "checkin"))
    categories = inputs.business.select("business_id", F.explode(clean_items(F.col("categories"))).alias("category"))
    return adoption_effect(_labelled(inputs), dated_events(inputs), categories)
