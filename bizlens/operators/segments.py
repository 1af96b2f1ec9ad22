"""Segment-level aggregates: adoption rates and totals per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_rate(
    df: DataFrame,
    segments: Sequence[str],
    label: str = "label",
    keep_zero: bool = False,
) -> DataFrame:
    """Members, adopters and adoption percentage per segment, in one aggregation.

    ``n_new`` counts rows whose label is 1, ``n_all`` all rows, and
    ``percentage`` is ``n_new / n_all * 100`` unrounded.  Segments without an
    adopter are dropped unless ``keep_zero``.
    """
    out = (
        df.groupBy(*segments)
        .agg(
            F.count_if(F.col(label) == 1).alias("n_new"),
            F.count(F.lit(1)).alias("n_all"),
        )
        .withColumn("percentage", (F.col("n_new") / F.col("n_all")) * F.lit(100.0))
    )
    if not keep_zero:
        out = out.where(F.col("n_new") > 0)
    return out
