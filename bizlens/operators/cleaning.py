"""Row-level cleaning operators: deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that sorts rows by ``columns`` ascending with nulls last.

    Spark orders null struct fields first, so each column is preceded by its
    null flag; comparing two keys then compares the columns in order.
    """
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(f"`{c}`").isNull().alias(f"n{i}"))
        parts.append(F.col(f"`{c}`").alias(f"v{i}"))
    return F.struct(*parts)


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the first when ordered by ``order_by``.

    ``order_by`` defaults to every other column in table order, ascending with
    nulls last, so identical copies collapse and conflicting rows resolve the
    same way on every run.  The choice is a ``min`` aggregate, which Spark
    combines map-side before the shuffle: a hot key never gathers its rows in
    one task.
    """
    others = [c for c in df.columns if c != key]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    sort_key = nulls_last_key(order + rest)
    kept = df.groupBy(F.col(f"`{key}`").alias(key)).agg(F.min(sort_key).alias("_first"))
    positions = {c: i for i, c in enumerate(order + rest)}
    return kept.select(
        F.col(key),
        *[F.col(f"_first.v{positions[c]}").alias(c) for c in others],
    )


def fill_missing_text(df: DataFrame, token: str = "Missing", columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in every text column (or the listed ones) with ``token``."""
    text = [c for c, t in df.dtypes if t == "string"]
    subset = [c for c in (columns if columns is not None else text) if c in text]
    return df.na.fill(token, subset=subset) if subset else df
