"""Detection of periodic runs: stretches of text that repeat themselves over and over.

A run is a stretch of words with a period: words that far apart are equal.  It shows up as
a diagonal: word after word has an earlier occurrence at the same distance, the lag.  The
words are read once, in order.  The earlier occurrences of each word add to the lengths of
the diagonals at their lags; a diagonal that a word does not carry on ends there and gives
its run, if that is long enough.

Frequent words have too many earlier occurrences to follow them all.  For lags from 2^k up
to twice that, only the nearest earlier occurrence of the last 2^(k+1) words counts.  Within
a run of such a period it lies exactly one period back: if it were nearer, the run would have
a shorter period.  So every run is found, under its smallest period and only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often, and has at least so many words.
MIN_REPEATS, MIN_WORDS = 3, 24


def _earlier_occurrences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The positions of words that carry on a diagonal, in order, and the diagonals' lags."""
    numbers: dict[bytes, int] = {}
    n, half = len(words), 1
    # The number of the phrase of ``half`` words that starts at each position.
    phrase = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    found = [np.empty((2, 0), np.int64)]
    while MIN_REPEATS * half <= n:
        doubled = phrase[:-half] * n + phrase[half:]
        order = np.argsort(doubled, kind="stable")
        repeated = np.diff(doubled[order]) == 0
        if not repeated.any():
            break
        lags = np.diff(order)
        near = repeated & (lags >= half) & (lags < 2 * half)
        found.append(np.stack((order[1:][near] + 2 * half - 1, lags[near])))
        phrase = np.empty(len(doubled), np.int64)
        phrase[order] = np.concatenate(([0], np.cumsum(~repeated)))
        half *= 2
    positions, lags = np.concatenate(found, axis=1)
    order = np.argsort(positions, kind="stable")
    return positions[order], lags[order]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in this order.

    No neighbouring word extends a run with its period kept.
    """
    runs: list[tuple[int, int, int]] = []

    def end(at: int, lag: int, matches: int) -> None:
        # The first match already had a whole phrase and its earlier occurrence behind it.
        length = matches + (1 << lag.bit_length()) + lag - 1
        if length >= max(MIN_WORDS, MIN_REPEATS * lag):
            runs.append((at - length + 1, length, lag))

    active: dict[int, int] = {}
    last = -1
    positions, lags = _earlier_occurrences(words)
    for at, occurrences in groupby(zip(positions.tolist(), lags.tolist(), strict=True), lambda pair: pair[0]):
        before = active if at == last + 1 else {}
        extended = {lag: before.get(lag, 0) + 1 for _, lag in occurrences}
        for lag, matches in active.items():
            if lag not in extended or before is not active:
                end(last, lag, matches)
        active, last = extended, at
    for lag, matches in active.items():
        end(last, lag, matches)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by single spaces, with only the first period of each run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    Words are runs of anything but ASCII white space, numbered from 0.  Returns doc_id, runs
    (an array of start, length and period, in words) and collapsed, the words that remain
    when each run keeps its first period only.  Null, empty and blank texts have no runs and
    an empty collapsed text.  Repeated rows each come back; other columns are ignored.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode().split()
                runs = find_runs(words)
                rows.append((*([run[i] for run in runs] for i in range(3)), collapse(words, runs).decode()))
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = docs.select(F.col(id_column).alias("doc_id"), of_texts(F.col(text_column)).alias("found"))
    return found.select(
        "doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One summary row per document of ``collapse_runs``.

    Returns doc_id and n_runs; start, length, period and exponent_milli (length in thousandths
    of the period) of the run that repeats most, all null without runs; and fingerprints of
    the list of runs and of the collapsed text.
    """
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
