"""Repair of conversations whose turns no longer alternate.

A sound conversation is a possible system turn followed by pairs of a user and an assistant
turn, or has no turns at all.  Its turns are aligned with the alternating roles of every
feasible length, as two strings are aligned by edit distance: a turn is kept, given another
role or deleted, and an empty turn is inserted.  One table serves all lengths, as it counts
places from the end, where all of them are alike.  A quick repair gives a first cost, and
only the cells of the table are filled through which a repair can lead that costs no more.
Of the cheapest repairs, read back from the table, the one whose edits sort first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.indexing import ordinal_index
from bizlens.session import write_result

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: The cost of what is not allowed; sums of costs stay below it.
_NEVER = 1 << 40
#: The first fault of a turn.
SOUND, CUT_OFF, BLANK, REPEATED = 0, 1, 2, 3


def _quick_cost(roles: str, faults: list[int]) -> int:
    """The cost of one valid repair: delete what must go, then mend each turn on its own."""
    cost, wanted = 0, "u"
    # A turn that does not fit gets a partner before it or, if it has another role, a new one.
    for role, fault in zip(roles, faults, strict=True):
        if fault >= BLANK:
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == CUT_OFF)
        if role != wanted:
            cost += INSERT if role in "ua" else REROLE
        if role == wanted or role not in "ua":
            wanted = "a" if wanted == "u" else "u"
    return cost + INSERT * (wanted == "a")


class _Table:
    """Least costs of repairing the turns from one on so that they fill the last places.

    Row i, place m holds the cost for turns i, i + 1, ... and the last m of the places
    user, assistant, user, ..., assistant.  Rows hold a band around m = number of turns.
    Only some rows are stored; the others are computed again from those when read.
    """

    def __init__(self, roles: str, faults: list[int], limit: int):
        self.roles, self.faults, self.n = roles, faults, len(roles)
        self.below, self.above = limit // DELETE, limit // INSERT
        self.offsets = np.arange(-self.below, self.above + 1)
        self.stride = isqrt(self.n) + 1
        self.stored: dict[int, np.ndarray] = {}
        self.block: dict[int, np.ndarray] = {}
        #: For each row, the least cost of filling two places or more, an even number of them.
        self.pairs = [_NEVER] * (self.n + 1)
        row = np.where(self.offsets >= 0, INSERT * self.offsets, _NEVER)
        for i in range(self.n, -1, -1):
            if i < self.n:
                row = self._before(i, row)
            if i % self.stride == 0 or i == self.n:
                self.stored[i] = row
            places = self.offsets + (self.n - i)
            self.pairs[i] = int(row[(places >= 2) & (places % 2 == 0)].min(initial=_NEVER))

    def _before(self, i: int, following: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        places = self.offsets + (self.n - i)
        best = np.append(following[1:], _NEVER) + DELETE
        if self.faults[i] < BLANK:
            other = REROLE * (places % 2 != (self.roles[i] == "a")) if self.roles[i] in ("u", "a") else REROLE
            best = np.minimum(best, following + other + TRUNCATED * (self.faults[i] == CUT_OFF))
        best[places < 0] = _NEVER
        steps = INSERT * np.arange(len(best))
        return np.minimum(np.minimum.accumulate(best - steps) + steps, _NEVER)

    def row(self, i: int) -> np.ndarray:
        if i in self.stored:
            return self.stored[i]
        if i not in self.block:
            end = min((i // self.stride + 1) * self.stride, self.n)
            self.block, row = {}, self.stored[end]
            for j in range(end - 1, i - 1, -1):
                self.block[j] = row = self._before(j, row)
        return self.block[i]

    def cost(self, i: int, places: int) -> int:
        at = places - (self.n - i) + self.below
        return int(self.row(i)[at]) if places >= 0 and 0 <= at < len(self.offsets) else _NEVER

    def cheapest(self, i: int, least: int, cost: int) -> set[int]:
        """The even numbers of places, ``least`` or more, that cost so much from turn i on."""
        places = self.offsets[self.row(i) == cost] + (self.n - i)
        return {int(m) for m in places if m >= least and m % 2 == 0}


def cheapest_edits(roles: str, faults: list[int]) -> tuple[int, str]:
    """The cost and the edits (D, I, K and R) of the cheapest repair; of equals, the first.

    ``roles`` has the initial of each turn's role.  Turns that are blank or repeated must go.
    """
    n = len(roles)
    table = _Table(roles, faults, _quick_cost(roles, faults))
    # The least cost from each turn on if the first turn that stays is a system turn.
    system = [_NEVER] * (n + 1)
    for i in range(n - 1, -1, -1):
        system[i] = min(system[i + 1] + DELETE, _NEVER)
        if roles[i] == "s" and faults[i] < BLANK:
            system[i] = min(system[i], table.pairs[i + 1] + TRUNCATED * (faults[i] == CUT_OFF))
    left = cost = min(table.cost(0, 0), table.pairs[0], system[0])
    # All cheapest repairs are followed at once, as long as they begin with the same edits.
    places, before_system = table.cheapest(0, 0, cost), system[0] == cost
    edits, i = [], 0
    while i < n or 0 not in places:
        if i < n:
            deleted = {m for m in places if table.cost(i + 1, m) + DELETE == left}
            still_before = before_system and system[i + 1] + DELETE == left
            if deleted or still_before:
                places, before_system = deleted, still_before
                edits.append("D")
                i, left = i + 1, left - DELETE
                continue
        inserted = {m - 1 for m in places if m and table.cost(i, m - 1) + INSERT == left}
        if inserted:
            places, before_system = inserted, False
            edits.append("I")
            left -= INSERT
            continue
        left -= TRUNCATED * (faults[i] == CUT_OFF)
        kept = {m - 1 for m in places if m and roles[i] == "ua"[m % 2] and table.cost(i + 1, m - 1) == left}
        if before_system and roles[i] == "s" and table.pairs[i + 1] == left:
            kept |= table.cheapest(i + 1, 2, left)
        edits.append("K" if kept else "R")
        left -= 0 if kept else REROLE
        places = kept or {m - 1 for m in places if m and table.cost(i + 1, m - 1) == left}
        before_system, i = False, i + 1
    return cost, "".join(edits)


def _repair(roles: str, states: str, digests: list[int]) -> tuple:
    """Counts of faults, the cheapest repair, and the source and new role of each turn it leaves."""
    seen: set[int] = set()
    faults = []
    for state, digest in zip(map(int, states), digests, strict=True):
        faults.append(REPEATED if state != BLANK and digest in seen else state)
        seen.add(digest)
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))
    cost, edits = cheapest_edits(roles, faults)
    left, at = len(edits) - edits.count("D"), 0
    sources, new_roles = [], []
    for edit in edits:
        if edit != "D":
            sources.append(-1 if edit == "I" else at)
            new_roles.append(None if edit == "K" else ("user", "assistant")[left % 2])
            left -= 1
        at += edit != "I"
    return (faults.count(BLANK), faults.count(REPEATED), faults.count(CUT_OFF), illegal, cost, edits,
            sources, new_roles)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and mend conversations; returns a report and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns lie in the
    order of ``turn``, nulls first, then of role and text.  A turn is blank without anything
    but ASCII white space, repeated if role and text came before, and cut off if it does not
    end in a full stop, question or exclamation mark; its first fault counts.  Null roles and
    texts count as empty, and rows with a null conv_id form one conversation.

    The report has a row per conversation: gaps in the numbering, blank, duplicate, truncated,
    illegal (neighbouring turns whose roles do not follow each other), and the cost and audit
    (one letter per edit: Delete, Insert, Keep, Rerole) of the cheapest repair.  The repaired
    turns have conv_id, place (from 0), role and text.

    Of each turn only its initial, state and a hash are gathered by conversation; texts stay
    spread over all tasks.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), text.alias("text"))
    order = [(name, True) for name in ("conv_id", "numbered", "turn", "role", "text")]
    ordered = ordinal_index(rows, order, name="at")
    state = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(SOUND))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marked = ordered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "turn", initial.alias("initial"), state.cast("string").alias("state"),
        F.xxhash64("role", "text").alias("digest")))).alias("turns"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "sources array<long>, roles array<string>")
    def repair(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "sources", "roles"]
        for roles, states, digests in batches:
            yield pd.DataFrame(map(_repair, roles, states, digests), columns=names)

    known = F.array_compact("turns.turn")
    gaps = F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known)), F.lit(0))
    repaired = write_result(marked.select(
        "conv_id", gaps.cast("long").alias("gaps"), F.get("turns.at", F.lit(0)).alias("first"),
        repair(F.array_join("turns.initial", ""), F.array_join("turns.state", ""), "turns.digest").alias("repair"),
    ).select("conv_id", "gaps", "first", "repair.*"), "turn_repair", "repairs")
    report = repaired.drop("first", "sources", "roles")

    left = repaired.select("conv_id", "first", F.posexplode(F.arrays_zip("sources", "roles")).alias("place", "edit"))
    # Inserted turns have no source; numbers that match nothing spread them over the join.
    source = F.when(F.col("edit.sources") >= 0, F.col("first") + F.col("edit.sources")).otherwise(
        -F.col("first") - F.col("place"))
    placed = left.select(
        "conv_id", F.col("place").cast("long").alias("place"), source.alias("at"), F.col("edit.roles").alias("new_role"))
    mended = placed.join(ordered.select("at", "role", "text"), "at", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, mended


def conversation_hashes(mended: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's turns, as ``role:text`` lines in order.

    The lines of a conversation are hashed one after another, never held together.
    """
    kind = mended.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], ids.type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            ids = batch.column(0)
            for conv_id, line in zip(ids.to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        yield result()
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
        if digest is not None:
            yield result()

    lines = mended.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(
        run, f"conv_id {kind}, sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with a fingerprint of each repaired conversation."""
    report, mended = repair_conversations(turns)
    hashed = conversation_hashes(mended).withColumnRenamed("conv_id", "hashed_id")
    return report.join(hashed, F.col("conv_id").eqNullSafe(F.col("hashed_id")), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
