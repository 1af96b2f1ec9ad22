"""Encoding of text flags as 0/1 integers and of text as booleans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_flag(
    col: Column,
    true_values: Iterable[str] = ("TRUE",),
    false_values: Iterable[str] | None = None,
) -> Column:
    """1 when the text is exactly one of ``true_values``, else 0 (null included).

    Matching is case- and space-sensitive: ``true`` or `` TRUE`` give 0.  With
    ``false_values``, any non-null text outside them is 1 instead (free text
    such as a banner message then counts as set).
    """
    if false_values is not None:
        return F.when(col.isNotNull() & ~col.isin(*list(false_values)), 1).otherwise(0).cast("int")
    return F.when(col.isin(*list(true_values)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def text_as_boolean(col: Column) -> Column:
    """Spark's text-to-boolean rule (``True``/``false``/``1``/``no``...), null otherwise."""
    return col.try_cast("boolean")
