"""Pearson chi-square scores of vector slots against a label.

The contingency counts are built with one distributed aggregation over
``(slot, value)`` pairs, with no cap on the number of distinct values per slot.
Only the per-slot summary (one row per slot) is turned into a p-value, by the
upper tail of the chi-square distribution evaluated as one minus the regularized
lower incomplete gamma function, the way common statistics libraries do.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = 1e-14
_TINY = 1e-300


def _prefactor(a: float, x: float) -> float:
    return math.exp(-x + a * math.log(x) - math.lgamma(a))


def _lower_series(a: float, x: float) -> float:
    """Summed until terms no longer matter; they shrink once n exceeds x - a."""
    term = total = 1.0 / a
    for n in count(1):
        term *= x / (a + n)
        total += term
        if term <= _EPS * total:
            return _prefactor(a, x) * total


def _upper_fraction(a: float, x: float) -> float:
    """Upper regularized gamma by a continued fraction (modified Lentz).

    It converges for x above a + 1, after about the square root of a steps at worst.
    """
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            return _prefactor(a, x) * h


def regularized_gamma_p(a: float, x: float) -> float:
    """P(a, x), the regularized lower incomplete gamma function, for finite a > 0."""
    if x <= 0:
        return 0.0
    if math.isinf(x):
        return 1.0
    if x >= a + 1.0:
        return 1.0 - _upper_fraction(a, x)
    return _lower_series(a, x)


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Upper tail probability of the chi-square distribution; 1 for zero dof."""
    if dof <= 0 or statistic is None or math.isnan(statistic):
        return 1.0
    return 1.0 - regularized_gamma_p(dof / 2.0, statistic / 2.0)


def chi_square_statistics(rows: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Per 0-based slot position: Pearson statistic and degrees of freedom.

    Every (slot, value) pair is counted per class, combined inside each task
    before the shuffle.  With o the count of a value in a class, r that of the
    value, c that of the class and n that of the slot, the statistic is
    n * (sum of o * o / (r * c) - 1), so one more aggregation per slot suffices.
    """
    labelled = rows.where(F.col(label).isNotNull())
    classes = sorted(r[0] for r in labelled.select(label).distinct().collect())
    if not classes:
        return rows.sparkSession.createDataFrame([], "position int, statistic double, dof int")
    cells = labelled.select(F.posexplode(features).alias("position", "value"), F.col(label).alias("y")).groupBy(
        "position", "value"
    ).agg(F.count("*").alias("r"), *[F.count_if(F.col("y") == c).alias(f"o{i}") for i, c in enumerate(classes)])
    slots = cells.groupBy("position").agg(
        F.count("*").alias("n_values"), F.sum("r").alias("n"),
        *[F.sum(f"o{i}").alias(f"c{i}") for i in range(len(classes))],
        *[F.sum(F.col(f"o{i}") * F.col(f"o{i}") / F.col("r")).alias(f"s{i}") for i in range(len(classes))],
    )
    shares = sum((F.col(f"s{i}") / F.col(f"c{i}") for i in range(len(classes))), F.lit(0.0))
    dof = (F.col("n_values") - 1) * (len(classes) - 1)
    return slots.select(
        "position",
        F.when(dof > 0, F.greatest(F.col("n") * (shares - 1), F.lit(0.0))).otherwise(0.0).alias("statistic"),
        dof.cast("int").alias("dof"),
    )


def chi_square_scores(rows: DataFrame, features: str = "features", label: str = "label") -> list[dict]:
    """Statistic, dof and p-value of every slot, ordered by position.

    The statistics are computed on the cluster; the per-slot summary has one row
    per slot (bounded by the vector width) and gets its p-value on the driver.
    """
    stats = chi_square_statistics(rows, features, label).orderBy("position").collect()
    return [
        {
            "position": r["position"],
            "statistic": float(r["statistic"]),
            "dof": int(r["dof"]),
            "p_value": chi_square_p_value(float(r["statistic"]), int(r["dof"])),
        }
        for r in stats
    ]
