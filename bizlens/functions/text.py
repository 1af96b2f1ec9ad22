"""Text helpers for list-valued and free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_item_count(col: Column, null_value: int = -1) -> Column:
    """Number of comma-separated items without trimming; empty items count.

    ``''`` has one item and ``'a,'`` two; a null list gives ``null_value``.
    """
    return F.coalesce(F.size(F.split(col, ",")), F.lit(null_value)).cast("int")


def clean_items(col: Column) -> Column:
    """Distinct, trimmed, non-empty items of a comma-separated list (exact text)."""
    items = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def short_key(col: Column) -> Column:
    """Text that stands for ``col`` in comparisons but stays short enough to shuffle.

    Over 64 characters, a mark and the SHA-256 of the text; shorter text as it is.
    """
    return F.when(F.length(col) > 64, F.concat(F.lit("#"), F.sha2(col, 256))).otherwise(col)


def folded_text(col: Column) -> Column:
    """Trimmed, lower-cased text; null when nothing is left."""
    folded = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(folded != F.lit(""), folded)
