"""Cross-validated parameter search over a pipeline, with a fixed fold column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame


def cross_validate(
    train: DataFrame,
    estimator: Estimator,
    grid: Sequence[dict],
    fold_col: str = "fold",
    num_folds: int = 10,
    parallelism: int = 4,
    seed: int = 974,
) -> CrossValidatorModel:
    """Fit every grid setting on each fold's complement and refit the best.

    Folds come from ``fold_col`` (values ``0..num_folds-1``), so they are fixed
    by the data rather than drawn at fit time.  Settings are scored by exact ROC
    area of the label-1 score; ``parallelism`` fits run concurrently.  Every
    parameter in the grid must belong to a stage of ``estimator``, otherwise it
    would silently have no effect.
    """
    stages = getattr(estimator, "getStages", lambda: [])()
    for setting in grid:
        for param in setting:
            if param.parent not in {getattr(s, "uid", None) for s in stages} | {estimator.uid}:
                raise ValueError(f"grid parameter {param.name} belongs to no stage of the estimator")
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=list(grid),
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0),
        foldCol=fold_col,
        numFolds=num_folds,
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(train)


def best_params(cv_model: CrossValidatorModel, grid: Sequence[dict]) -> list[dict]:
    """Each setting with its mean metric and whether it won (ties: first setting)."""
    means = list(cv_model.avgMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    return [
        {"params": {p.name: v for p, v in setting.items()}, "mean_metric": float(means[i]), "is_best": i == best}
        for i, setting in enumerate(grid)
    ]
