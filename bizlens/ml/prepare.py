"""Turning feature rows into model input: vectors, split, folds and selection.

The feature rows are assembled into one fixed-width array of doubles per
business: the numeric feature table columns, then one 0/1 indicator per level
of each encoded cohort column.  Assignment to training/test and to
cross-validation folds is a hash of the business id alone, so it is the same on
every run and cluster whatever other rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from bizlens.operators.encoding import indicator_array, level_slots

# Salts that make the split and the folds independent hashes of the key.
SPLIT_SALT = "train-test"
FOLD_SALT = "cv-fold"
TRAIN_PERCENT = 70
NUM_FOLDS = 10


def in_train(key: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """True for training rows: about ``train_percent`` percent of keys, by hash."""
    return F.pmod(F.xxhash64(F.lit(SPLIT_SALT), key), F.lit(100)) < F.lit(train_percent)


def fold_of(key: Column, num_folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..num_folds-1, a hash of the key independent of the split."""
    return F.pmod(F.xxhash64(F.lit(FOLD_SALT), key), F.lit(num_folds)).cast("int")


def assemble(
    rows: DataFrame,
    key: str,
    numeric: Sequence[str],
    encoded: Sequence[str],
    slots: DataFrame,
    width: int,
    label: str = "label",
) -> DataFrame:
    """``(key, features array<double>, label, has_null)`` for every row.

    The ``numeric`` columns come first, then ``width`` indicators of the levels
    in the ``encoded`` columns, at the places that ``slots`` gives (attribute,
    level, slot).  ``has_null`` marks rows with any null feature.
    """
    hot = level_slots(rows, key, encoded, slots)
    numbers = F.array(*[F.col(c).cast("double") for c in numeric])
    places = F.coalesce("slots", F.array().cast("array<int>"))
    return rows.join(hot, key, "left").select(
        F.col(key),
        F.concat(numbers, indicator_array(places, width)).alias("features"),
        F.col(label).cast("int").alias(label),
        F.exists(numbers, lambda x: x.isNull()).alias("has_null"),
    )


def top_k_slots(scores: Sequence[dict], k: int = 50) -> list[dict]:
    """The ``k`` slots with the smallest p-value (ties: lower position), by position.

    Each kept slot gets ``selected_index``, its place in the reduced vector.
    """
    ranked = sorted(scores, key=lambda s: (s["p_value"], s["position"]))[:k]
    kept = sorted(ranked, key=lambda s: s["position"])
    return [dict(s, selected_index=i) for i, s in enumerate(kept)]


def reduce_vector(features: Column, positions: Sequence[int]) -> Column:
    """An ML vector of the chosen array positions, in the given order."""
    return array_to_vector(F.array(*[features.getItem(p) for p in positions]))


def slot_categories(rows: DataFrame, features: str = "features", max_categories: int = 4) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values and their category indices.

    Value 0.0 gets index 0 when it occurs; other values follow in ascending
    order.  Rows: ``(selected_index, value, category_index)``.
    """
    from pyspark.sql import Window

    values = rows.select(F.posexplode(features).alias("selected_index", "value")).distinct()
    small = values.groupBy("selected_index").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") <= max_categories
    )
    kept = values.join(small, "selected_index")
    w = Window.partitionBy("selected_index").orderBy((F.col("value") != 0.0), F.col("value"))
    return kept.select(
        F.col("selected_index").cast("int"),
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
    )
