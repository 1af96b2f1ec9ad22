"""Classification metrics as DataFrame aggregations.

Curve areas are exact: scores are grouped, ordered and accumulated with the
range-parallel running sums of ``bizlens.operators.indexing``, so neither the
rows nor the distinct scores ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.indexing import running_totals


def confusion(df: DataFrame, prediction: str = "prediction", label: str = "label") -> dict:
    """Confusion counts of 0/1 predictions against 0/1 labels, in one aggregation."""
    p, y = F.col(prediction) == 1, F.col(label) == 1
    row = df.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
    ).first()
    return {k: int(row[k]) for k in ("tp", "fp", "fn", "tn")}


def hard_areas(tp: int, fp: int, fn: int, tn: int) -> dict:
    """Accuracy and the curve areas of a single hard-prediction operating point.

    With one point, the ROC area is the mean of recall and true-negative rate
    and the precision-recall area joins (0, P), (R, P) and (1, prevalence).
    """
    n = tp + fp + fn + tn
    pos, neg = tp + fn, tn + fp
    accuracy = (tp + tn) / n if n else float("nan")
    if pos == 0:
        roc = pr = 0.0
    elif neg == 0:
        roc = pr = 1.0
    else:
        recall = tp / pos
        prevalence = pos / n
        precision = tp / (tp + fp) if (tp + fp) else prevalence
        tnr = tn / neg
        roc = (recall + tnr) / 2
        pr = recall * precision + (1 - recall) * (precision + prevalence) / 2
    return {
        "n": n, "tp": tp, "fp": fp, "fn": fn, "tn": tn,
        "accuracy": accuracy, "test_error": 1 - accuracy,
        "area_roc": roc, "area_pr": pr,
    }


def curve_areas(df: DataFrame, score: str, label: str = "label") -> dict:
    """Exact ROC and precision-recall areas of a continuous score.

    Every distinct score is a threshold (equal scores share one point).  The ROC
    curve runs through (0, 0), each (false-positive rate, recall) and (1, 1);
    the PR curve starts at (0, first precision).  No negatives gives 1 for both,
    no positives 0.
    """
    one = df.withColumn("_g", F.lit(0))
    return curve_areas_by(one, "_g", score, label).get(0, {"n": 0, "n_pos": 0, "area_roc": 0.0, "area_pr": 0.0})


def curve_areas_by(df: DataFrame, group: str, score: str, label: str = "label") -> dict:
    """``curve_areas`` for every value of ``group`` in one ordered pass.

    Points are ordered by group, then score descending, and accumulated with
    range-parallel running sums; a group's counts start where the previous
    group's end.  The number of groups must be small (their totals are
    collected); the rows and points per group are not limited.
    """
    points = (
        df.where(F.col(score).isNotNull())
        .groupBy(F.col(group).alias("g"), F.col(score).alias("s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    per_group = {
        r["g"]: (int(r["P"]), int(r["N"]))
        for r in points.groupBy("g").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()
    }
    cum, _ = running_totals(points, [("g", True), ("s", False)], ["pos", "neg"])
    before, acc = {}, (0, 0)
    for g in sorted(per_group):
        before[g] = acc
        acc = (acc[0] + per_group[g][0], acc[1] + per_group[g][1])
    start_pos = F.element_at(F.create_map(*[x for g, v in before.items() for x in (F.lit(g), F.lit(v[0]))]), F.col("g"))
    start_neg = F.element_at(F.create_map(*[x for g, v in before.items() for x in (F.lit(g), F.lit(v[1]))]), F.col("g"))
    tp, fp = F.col("pos_cum") - start_pos, F.col("neg_cum") - start_neg
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    precision0 = F.when((tp0 + fp0) > 0, tp0 / (tp0 + fp0)).otherwise(precision)
    sums = cum.groupBy("g").agg(
        F.sum(F.col("neg") * (tp + tp0)).alias("roc"),
        F.sum(F.col("pos") * (precision + precision0)).alias("pr"),
    ).collect()
    out = {}
    for r in sums:
        P, N = per_group[r["g"]]
        if P == 0 or N == 0:
            area_roc = area_pr = 1.0 if P > 0 else 0.0
        else:
            area_roc = float(r["roc"]) / (2.0 * P * N)
            area_pr = float(r["pr"]) / (2.0 * P)
        out[r["g"]] = {"n": P + N, "n_pos": P, "area_roc": area_roc, "area_pr": area_pr}
    return out
