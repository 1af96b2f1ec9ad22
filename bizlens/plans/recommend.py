"""Businesses that reviewers may visit next, learned from who reviewed what."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_event_time
from bizlens.operators.indexing import ordinal_index
from bizlens.session import run_folder, write_result
from bizlens.sources.tables import load_inputs

JOB = "recommend_businesses"
PER_USER = 10
SUGGESTION_SCHEMA = "user_id string, rank int, business_id string, score double"

#: Tastes told apart.  Most reviewers have few visits, so more tastes fit chance.
TASTES = 3
#: How much more a visit counts than a business that was not visited.
VISIT_WEIGHT = 10.0
#: Visits held by one block of the factorization.
VISITS_PER_BLOCK = 2_000_000
#: Users of like taste share candidates until there are this many for each business asked for,
ENOUGH = 3
#: or this many in all,
FEW_CANDIDATES = 1_000_000
#: or tastes have been halved this many times.
FINEST = 12


def visits_of(reviews: DataFrame) -> DataFrame:
    """``(user_id, business_id, visited_at)``: the first readable review time of each pair."""
    return (
        reviews.where("user_id is not null and business_id is not null")
        .groupBy("user_id", "business_id").agg(F.min(parse_event_time(F.col("date"))).alias("visited_at"))
        .where("visited_at is not null")
    )


def latest_visits(visits: DataFrame) -> DataFrame:
    """The latest visit of each user with two or more; of equal times, the greater business id."""
    last = F.max(F.struct("visited_at", "business_id")).alias("last")
    return visits.groupBy("user_id").agg(last, F.count("*").alias("n")).where("n > 1").select(
        "user_id", "last.business_id")


def suggest(visits: DataFrame, users: DataFrame | None = None, count: int = PER_USER) -> DataFrame:
    """The ``count`` visited businesses that suit each user best and are new to them.

    ``visits`` holds each ``(user_id, business_id)`` once; ``users`` (``user_id``) limits whom
    to suggest to, not what is learned.  A user gets fewer only if fewer businesses are new to
    them.  Users are served in bands by their number of visits: each band asks for enough
    businesses to have ``count`` left without the user's own, so what is asked for grows
    with the visits, however many one user has.
    """
    spark = visits.sparkSession
    people = ordinal_index(visits.select("user_id").distinct(), [("user_id", True)], "user")
    places = ordinal_index(visits.select("business_id").distinct(), [("business_id", True)], "business")
    known = write_result(
        visits.join(people, "user_id").join(places, "business_id").select(
            F.col("user").cast("int"), F.col("business").cast("int"), F.lit(1.0).alias("visited")),
        JOB, "numbered")
    n_visits = known.count()
    if not n_visits:
        return spark.createDataFrame([], SUGGESTION_SCHEMA)
    blocks = 10 + n_visits // VISITS_PER_BLOCK
    folder = run_folder(spark, JOB)
    ALS(userCol="user", itemCol="business", ratingCol="visited", implicitPrefs=True, rank=TASTES,
        alpha=VISIT_WEIGHT, numUserBlocks=blocks, numItemBlocks=blocks, seed=974).fit(known).write().save(folder)
    model = ALSModel.load(folder)

    asked = people if users is None else people.join(users.select("user_id"), "user_id", "left_semi")
    band = F.ceil(F.log2("n_own") / 2)
    wanted = known.groupBy("user").agg(F.count("*").alias("n_own")).join(asked, "user").select(
        "user", (count + F.pow(F.lit(4), band)).cast("int").alias("asked"))
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "business")
    return (
        candidates(wanted.join(model.userFactors.withColumnRenamed("id", "user"), "user"),
                   model.itemFactors.withColumnRenamed("id", "business"))
        .join(known, ["user", "business"], "left_anti")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
        .join(people, "user").join(places, "business")
        .select("user_id", "rank", "business_id", "score")
    )


def candidates(users: DataFrame, places: DataFrame) -> DataFrame:
    """``(user, business, score)``: for each user at least the ``asked`` businesses that score best.

    ``users`` has user, asked and features, ``places`` business and features; a score is the
    product of the two features.  How a user ranks the businesses depends only on the
    direction of their features.  Users of like direction form a cell, and a business stays a
    candidate of a cell while it can be among the best of any user there.  Cells are halved
    until few candidates are left, so no user is compared with all businesses.
    """
    axes = range(TASTES)
    largest = F.greatest(*[F.abs(F.col("features")[i]).cast("double") for i in axes])
    # Without any taste all scores are equal, and any direction will do.
    users = write_result(users.select("user", "asked", "features", *[
        F.coalesce(F.try_divide(F.col("features")[i].cast("double"), largest), F.lit(1.0)).alias(f"to_{i}")
        for i in axes]), JOB, "tastes")

    def cell(depth: int) -> Column:
        """The number of a user's cell after ``depth`` halvings of each axis."""
        steps = [F.least(F.floor((F.col(f"to_{i}") + 1) * 2 ** depth / 2), F.lit(2 ** depth - 1)) for i in axes]
        return sum((step * 2 ** (FINEST * i) for i, step in enumerate(steps)), F.lit(0)).cast("long")

    found = users.select("asked").distinct().select("asked", F.lit(0).cast("long").alias("cell")).join(places)
    for depth in range(1, FINEST + 1):
        # The margin covers the rounding of scores.
        cells = users.groupBy("asked", cell(depth - 1).alias("cell"), cell(depth).alias("part")).agg(
            F.count("*").alias("n_users"),
            *[(F.min(f"to_{i}") - 1e-6).alias(f"from_{i}") for i in axes],
            *[(F.max(f"to_{i}") + 1e-6).alias(f"till_{i}") for i in axes])
        cells = write_result(cells, JOB, "cells")
        ends = [(F.col(f"from_{i}") * F.col("features")[i], F.col(f"till_{i}") * F.col("features")[i]) for i in axes]
        least, most = (sum((pick(*pair) for pair in ends), F.lit(0.0)) for pick in (F.least, F.greatest))
        # The best of each of many groups: as many as asked for score at least the bar with every user.
        bars = (
            found.join(F.broadcast(cells) if depth == 1 else cells, ["asked", "cell"])
            .groupBy("asked", "part", F.pmod(F.hash("business"), 8 * F.col("asked"))).agg(F.max(least).alias("least"))
            .groupBy("asked", "part").agg(F.sort_array(F.collect_list("least"), asc=False).alias("bests"))
            .select("asked", "part", F.get("bests", F.col("asked") - 1).alias("bar")))
        barred = write_result(cells.join(bars, ["asked", "part"]), JOB, "bars")
        found = write_result(
            found.join(F.broadcast(barred) if depth == 1 else barred, ["asked", "cell"])
            .where(F.col("bar").isNull() | (most >= F.col("bar")))
            .select("asked", F.col("part").alias("cell"), "business", "features", "n_users"), JOB, "candidates",
        )
        n_found = found.agg(F.sum("n_users")).first()[0] or 0
        if n_found <= max(FEW_CANDIDATES, ENOUGH * (users.agg(F.sum("asked")).first()[0] or 0)):
            break
        found = found.drop("n_users")
    own, other = F.col("own.features"), F.col("found.features")
    score = sum((own[i] * other[i] for i in axes[1:]), own[0] * other[0])
    return users.withColumn("cell", cell(depth)).alias("own").join(found.alias("found"), ["asked", "cell"]).select(
        "user", "business", score.cast("double").alias("score"))


def hit_share(suggestions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Users with a held-out visit, those whose suggestions hold it, and their share."""
    hits = suggestions.select("user_id", "business_id", F.lit(1).alias("hit"))
    return held_out.join(hits, ["user_id", "business_id"], "left").agg(
        F.count("*").alias("n_users"), F.count("hit").alias("n_hits"),
        F.try_divide(F.count("hit"), F.count("*")).alias("hit_share"))


def recommend_businesses(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Suggestions without each user's latest visit, how many of them hit it, and final ones.

    The final suggestions are learned from all visits and cover every reviewer.
    """
    visits = write_result(visits_of(reviews), JOB, "visits")
    held_out = write_result(latest_visits(visits), JOB, "held_out")
    learned = visits.join(held_out, ["user_id", "business_id"], "left_anti")
    tried = write_result(suggest(learned, held_out), JOB, "tried")
    return tried, write_result(hit_share(tried, held_out), JOB, "hit_share"), write_result(suggest(visits), JOB)


def recommend_businesses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten suggestions for each reviewer whose latest visit was held out to check them.

    The share of hits and the suggestions for all reviewers are written beside them.
    """
    reviews = load_inputs(spark, base_dir, names=("reviews",)).keyed("reviews", "user_id")
    return recommend_businesses(reviews)[0]
