"""Influence of reviewers in the friends network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.text import clean_items
from bizlens.session import run_folder, write_result
from bizlens.sources.tables import load_inputs

#: The share of their influence that users hand on to those they list.
HANDED_ON = 0.85


def friend_links(users: DataFrame) -> DataFrame:
    """``(source, target)`` for each different known user that a user lists, but for themselves."""
    named = users.select(F.col("user_id").alias("source"), F.explode(clean_items(F.col("friends"))).alias("target"))
    return named.where("source <> target").join(users.select(F.col("user_id").alias("target")), "target").select(
        "source", "target")


def influential_reviewers(users: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """How many users list each user, and the user's influence in the network.

    Influence is a fixed share for everyone, plus what the users who list them hand on in
    equal parts; users who list nobody hand theirs on to all.  It is found step by step, and
    each step is written, so a lost executor costs one step only.  A step that changes no
    influence by more than ``tolerance`` times the fixed share is the last: what further steps
    would add is at most that fraction of each influence.
    """
    links = write_result(friend_links(users), "influential_reviewers", "links")
    outgoing = links.groupBy(F.col("source").alias("user_id")).agg(F.collect_list("target").alias("friends"))
    incoming = links.groupBy(F.col("target").alias("user_id")).agg(F.count("*").alias("n_listed_by"))
    people = write_result(
        users.select("user_id").join(outgoing, "user_id", "left").join(incoming, "user_id", "left").select(
            "user_id", "friends", F.coalesce("n_listed_by", F.lit(0)).cast("long").alias("n_listed_by")),
        "influential_reviewers", "people")
    folder, spark = run_folder(users.sparkSession, "influential_reviewers"), users.sparkSession
    kept_back = F.sum(F.when(F.col("friends").isNull(), F.col("influence")))
    current, step = people.withColumn("influence", F.lit(1.0)), 0
    n_users, unshared = current.agg(F.count("*"), kept_back).first()
    while n_users:
        received = current.select(
            F.explode("friends").alias("user_id"), (F.col("influence") / F.size("friends")).alias("share"),
        ).groupBy("user_id").agg(F.sum("share").alias("received"))
        everyone = 1 - HANDED_ON + HANDED_ON * (unshared or 0.0) / n_users
        new = F.lit(everyone) + HANDED_ON * F.coalesce("received", F.lit(0.0))
        path = f"{folder}/{step}"
        current.join(received, "user_id", "left").select(
            "user_id", "friends", "n_listed_by", new.alias("influence"),
            F.abs(new - F.col("influence")).alias("change")).write.parquet(path)
        current, step = spark.read.parquet(path), step + 1
        change, unshared = current.agg(F.max("change"), kept_back).first()
        if change <= tolerance * (1 - HANDED_ON):
            break
    return current.select("user_id", "n_listed_by", "influence")


def influential_reviewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence of every user in the friends network."""
    return influential_reviewers(load_inputs(spark, base_dir, names=("users",)).keyed("users", "user_id"))
