"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import write_result


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """The component of every linked node: node and root, the component's smallest node.

    ``links`` has pairs in columns a and b.  Alternates two steps until nothing changes:
    every node hands its smallest neighbour to its larger neighbours, then to its smaller
    ones.  Each step is two aggregations and a join whose output is no larger than its
    input, and is written to the shared folder, so a lost executor costs one step only.
    """
    edges = write_result(_directed(links), job, "links")
    state = _state(edges)
    while True:
        spread = _hand_on(edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))), larger=True)
        edges = write_result(_hand_on(spread, larger=False), job, "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return members.union(edges.select("low", "low").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _hand_on(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one.

    ``edges`` has a node in ``high`` and its neighbour in ``low``.
    """
    smallest = edges.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("smallest"))
    met = edges.join(smallest, "high")
    chosen = met.where("low > high" if larger else "low <= high")
    moved = chosen.select(F.col("low").alias("a"), F.col("smallest").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("high", "smallest"))
    return _directed(moved)


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    digest = F.xxhash64("high", "low")
    return tuple(edges.agg(
        F.count("*"), F.bit_xor(digest), F.sum(F.shiftrightunsigned(digest, 32))).first())
