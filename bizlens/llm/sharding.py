"""Shards of nearly equal size that never separate equal texts.

Equal texts form a group that stays whole.  The groups lie in a fixed order, and each shard
takes a stretch of it.  The smallest capacity that lets all groups fit into the given number
of shards is found by binary search; a greedy pass, which fills one shard after another,
checks each capacity, and its cuts become the shards.

The greedy pass needs only the places where groups end, and of those only the ones near a
cut.  So the driver works on a bounded outline of the ends and asks Spark for more detail
around the cuts until capacity and cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.operators.indexing import ordinal_index, running_totals
from bizlens.session import write_result

#: How many stretches of the order one look at the group ends tells apart.
DETAIL = 20_000


class GroupEnds:
    """What is known of the running totals at which groups end.

    ``known`` lists ends in order, from 0 to the total of all groups; further ends may lie
    after those in ``hazy``, up to the next known one.
    """

    def __init__(self, total: int):
        self.total = total
        self.known = [0, total]
        self.hazy = {0}

    def cuts(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where each shard ends if it takes all it can, one after another.

        Where an end might lie at the very limit, a hopeful pass takes it to be there and
        any other pass makes do with the last known end.
        """
        found, at = [], 0
        for _ in range(shards):
            limit = min(at + capacity, self.total)
            last = self.known[bisect_right(self.known, limit) - 1]
            at = limit if hopeful and last in self.hazy else max(last, at)
            found.append(at)
        return found

    def smallest_capacity(self, shards: int, hopeful: bool) -> int:
        """The least capacity with which all groups fit."""
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, low: int, high: int, shards: int) -> list[tuple[int, int]]:
        """The stretches, between known ends, that cuts for capacities from low to high may reach."""
        stretches: list[tuple[int, int]] = []
        for a, b in zip(self.cuts(low, shards, False), self.cuts(high, shards, True), strict=True):
            start = self.known[max(bisect_right(self.known, a) - 1, 0)]
            end = self.known[bisect_left(self.known, b)]
            if stretches and start <= stretches[-1][1]:
                stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
            elif start < end:
                stretches.append((start, end))
        return stretches

    def learn(self, stretches: list[tuple[int, int]], found: list[tuple[int, int, int]]) -> None:
        """Take in the first end, last end and number of ends of each piece of some stretches."""
        hazy = {a for a in self.hazy if not any(start <= a < end for start, end in stretches)}
        self.hazy = hazy | {first for first, _, count in found if count > 2}
        self.known = sorted({*self.known, *(x for first, last, _ in found for x in (first, last))})


def minimax_cuts(groups: DataFrame, total: int, shards: int, detail: int = DETAIL) -> list[int]:
    """The running totals at which the shards of smallest possible capacity end.

    ``groups`` has in ``end`` the running total of each group, the last being ``total``.
    """
    ends, width = GroupEnds(total), total
    while True:
        low, high = ends.smallest_capacity(shards, True), ends.smallest_capacity(shards, False)
        if low == high:
            return ends.cuts(high, shards, False)
        stretches = ends.unclear(low, high, shards)
        width = max(1, min(width // 2, sum(b - a for a, b in stretches) // detail))
        inside = F.lit(False)
        for a, b in stretches:
            inside = inside | F.col("end").between(a, b)
        found = groups.where(inside).groupBy(F.expr(f"end div {width}")).agg(
            F.min("end"), F.max("end"), F.count("*")).collect()
        ends.learn(stretches, [tuple(row)[1:] for row in found])


def _large_groups(groups: DataFrame, total: int, shards: int) -> list[int]:
    """The keys of groups that exceed an equal share of what is left without them."""
    large: list[int] = []
    for key, size in groups.orderBy(F.desc("size"), "key").select("key", "size").limit(shards - 1).collect():
        if size * (shards - len(large)) <= total:
            break
        large.append(key)
        total -= size
    return large


def shard_documents(docs: DataFrame, shards: int, text_column: str = "text", id_column: str = "doc_id",
                    overhead: int = 16) -> DataFrame:
    """Deal documents to shards 0 to ``shards`` - 1 of nearly equal size.

    A document's size is the UTF-8 length of its text plus ``overhead``.  Returns the whole
    row in a struct ``document``, so that no column name can clash, with its ``shard`` and
    its ``slot``, the place within the shard, counted from 0 without gaps.  Groups larger
    than an equal share get a shard each; the others lie in the order of a hash of their
    text, which mixes sources.  Within a group documents lie in the order of their ids.

    Null texts count as empty.  Repeated rows each get a slot.  With fewer groups than
    shards some shards stay empty, and an empty table has none.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.xxhash64(text).alias("key"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.col(id_column).alias("id"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    groups = write_result(
        rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "sharding", "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = _large_groups(groups, total, shards)
    others = groups.where(~F.col("key").isin(large)) if large else groups
    ordered, sums = running_totals(others.select("key", "size"), [("key", True)], ["size"])
    ordered = write_result(ordered.select("key", F.col("size_cum").alias("end")), "sharding", "ends")
    cuts = minimax_cuts(ordered, sums["size"], shards - len(large))
    last_keys = [key for key, in ordered.where(F.col("end").isin(cuts)).select("key").collect()]
    shard = _shard(F.col("key"), large, sorted(last_keys)[:-1]).alias("shard")
    held = dict(groups.groupBy(shard).agg(F.sum("rows")).collect())
    before = accumulate((held.get(s, 0) for s in range(shards - 1)), initial=0)
    placed = ordinal_index(
        rows.select("document", "key", "id", shard), [("shard", True), ("key", True), ("id", True)], name="place")
    first = F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("shard"))
    return placed.select("document", "shard", (F.col("place") - 1 - first).alias("slot"))


def _shard(key: Column, large: list[int], last_keys: list[int]) -> Column:
    """The shard of a group: its own if it is large, else by the last keys of all shards but one."""

    def search(keys: list[int], shard: int) -> Column:
        if not keys:
            return F.lit(shard)
        middle = len(keys) // 2
        return F.when(key <= keys[middle], search(keys[:middle], shard)).otherwise(
            search(keys[middle + 1:], shard + middle + 1))

    found = search(last_keys, len(large))
    if not large:
        return found
    return F.when(key.isin(large), F.array_position(F.array(*map(F.lit, large)), key).cast("int") - 1).otherwise(found)
