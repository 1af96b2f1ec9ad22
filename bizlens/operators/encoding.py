"""Categorical encoding: sparse indicator cells, level lists and 0/1 blocks.

The sparse form (one row per entity and encoded column) is computed in one pass
with no shuffle.  A block as an array is filled from the places of an entity's
levels, so its cost does not depend on one expression per level.  A block as
columns needs an expression and a name for each level: at ten thousand levels,
planning it takes a driver with several gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_hot_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per entity and encoded column: ``(key, attribute, level)``.

    Each row stands for the single 1 of that column's indicator block.
    """
    pairs = [F.struct(F.lit(c).alias("attribute"), F.col(f"`{c}`").alias("level")) for c in columns]
    return df.select(F.col(key), F.inline(F.array(*pairs)))


def level_table(cells: DataFrame) -> DataFrame:
    """Levels of each encoded column with entity counts and 1-based positions.

    Positions follow ascending code-point order of the level text within each
    column; this fixes the order of indicator columns in the wide block.
    """
    counts = cells.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("n_businesses"))
    w = Window.partitionBy("attribute").orderBy(F.col("level").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def indicator_name(attribute: str, level: str | None) -> str:
    """Column name of one indicator: ``<attribute>_<level>``."""
    return f"{attribute}_{level}"


def collect_levels(levels: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """The (attribute, level) pairs in block order, one for each indicator."""
    order = {c: i for i, c in enumerate(columns)}
    rows = levels.select("attribute", "level", "position").collect()
    rows.sort(key=lambda r: (order[r["attribute"]], r["position"]))
    return [(r["attribute"], r["level"]) for r in rows]


def level_slots(df: DataFrame, key: str, columns: Sequence[str], slots: DataFrame) -> DataFrame:
    """Per entity, ``slots``: the ascending places of its levels in the indicator block.

    ``slots`` lists the block: attribute, level and 0-based slot.  Levels that it does
    not hold set no indicator; an entity with none of its levels in it has no row.
    """
    return one_hot_cells(df, key, columns).join(slots, ["attribute", "level"]).groupBy(key).agg(
        F.sort_array(F.collect_set("slot")).alias("slots"))


def indicator_array(slots: Column, width: int) -> Column:
    """``width`` doubles: 1 at each of the ascending places ``slots``, else 0."""
    def up_to(slot: Column, i: Column) -> Column:
        before = F.coalesce(F.get(slots, i - 1), F.lit(-1))
        return F.array_append(F.array_repeat(F.lit(0.0), slot - before - 1), F.lit(1.0))

    last = F.coalesce(F.get(slots, F.size(slots) - 1), F.lit(-1))
    return F.concat(F.flatten(F.transform(slots, up_to)), F.array_repeat(F.lit(0.0), F.lit(width) - last - 1))


def wide_indicators(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> list:
    """0/1 indicator columns, one per (attribute, level), named ``attribute_level``."""
    return [
        F.when(F.col(f"`{a}`") == F.lit(lv), 1).otherwise(0).cast("int").alias(indicator_name(a, lv))
        for a, lv in pairs
    ]


def storable_names(names: list[str]) -> list[str]:
    """Names kept exact, except that a name equal to an earlier one when case is
    ignored (``Alcohol_None`` after ``Alcohol_none``) gets a ``__2``, ``__3``...
    suffix, since columnar writers compare names case-insensitively."""
    taken: set[str] = set()
    out = []
    for n in names:
        name, copy = n, 1
        while name.lower() in taken:
            copy += 1
            name = f"{n}__{copy}"
        taken.add(name.lower())
        out.append(name)
    return out
