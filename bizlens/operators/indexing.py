"""Global ordering operators that never move all rows into one task.

A plain ``row_number().over(Window.orderBy(...))`` sends every row to a single
partition.  These operators let Spark deal the rows to ranges of about equal size
and store each row once, with the number of its range.  The totals of the ranges
(one small row each) give every range its start, and numbering or running sums
happen within the ranges in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import write_result

# An order is a list of (column name, ascending) pairs; nulls sort last.
Order = Sequence[tuple[str, bool]]


def _sort_columns(order: Order) -> list[Column]:
    return [
        F.col(f"`{n}`").asc_nulls_last() if asc else F.col(f"`{n}`").desc_nulls_last()
        for n, asc in order
    ]


def _in_ranges(df: DataFrame, order: Order, ranges: int | None) -> DataFrame:
    """The rows of ``df`` with ``_range``, the number of the order range holding each."""
    split = [ranges] if ranges else []
    ranged = df.repartitionByRange(*split, *_sort_columns(order))
    return write_result(ranged.withColumn("_range", F.spark_partition_id()), "ordering", "ranges")


def _start_of_range(totals: dict[int, int]) -> Column:
    """What all ranges before a row's own add up to."""
    width = max(totals, default=0) + 1
    starts = accumulate((totals.get(r) or 0 for r in range(width - 1)), initial=0)
    return F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_range") + 1)


def ordinal_index(df: DataFrame, order: Order, name: str = "row_index", ranges: int | None = None) -> DataFrame:
    """Add ``name``: positions 1..n without gaps in the given total order.

    The order should be total (ties are numbered arbitrarily).  Spark chooses the
    number of ranges by the size of the input unless ``ranges`` sets it.
    """
    ranged = _in_ranges(df, order, ranges)
    counts = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}
    w = Window.partitionBy("_range").orderBy(*_sort_columns(order))
    return ranged.withColumn(name, (F.row_number().over(w) + _start_of_range(counts)).cast("long")).drop("_range")


def running_totals(
    df: DataFrame, order: Order, columns: Sequence[str], suffix: str = "_cum", ranges: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running sums of ``columns`` in the given total order.

    Each summed column gets ``<column><suffix>``.  Columns must be integral so
    the running sums are exact.  Returns the frame and the column totals.
    """
    ranged = _in_ranges(df, order, ranges)
    sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in columns]).collect()
    w = (
        Window.partitionBy("_range")
        .orderBy(*_sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulated = {
        f"{c}{suffix}": F.sum(c).over(w) + _start_of_range({r["_range"]: r[c] for r in sums}) for c in columns
    }
    return ranged.withColumns(cumulated).drop("_range"), {c: sum(r[c] or 0 for r in sums) for c in columns}


def zip_by_position(frames: Sequence[DataFrame], order: Order, name: str = "row_index") -> DataFrame:
    """Bind frames side by side by their position in one total order.

    Each frame is numbered 1..n in ``order`` (columns every frame carries) and
    the frames are joined on that number; positions missing from a frame drop
    out, as in an inner join.  Rows sharing a key are better joined on the key.
    """
    numbered = [ordinal_index(f, order, name=name) for f in frames]
    out = numbered[0]
    order_cols = {c for c, _ in order}
    for f in numbered[1:]:
        out = out.join(f.drop(*[c for c in order_cols if c in f.columns]), name)
    return out
