"""Tree learners over the reduced feature vectors.

Each model is a ``PipelineModel``: the slot indexer (fitted once on all reduced
rows, marking slots with at most four values as categorical) followed by the
classifier fitted on the training rows.  Labels enter as the original 0/1
classes, so ``probability[1]`` is always the probability of label 1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 974
MAX_CATEGORIES = 4
INDEXED = "indexed_features"

_TREE_DEFAULTS = dict(maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0)


def slot_indexer(rows: DataFrame, features: str = "features") -> VectorIndexerModel:
    """Fit the categorical slot indexer (at most four values per categorical slot)."""
    return VectorIndexer(
        inputCol=features, outputCol=INDEXED, maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    ).fit(rows)


def decision_tree(seed: int = SEED) -> DecisionTreeClassifier:
    """One Gini tree, depth at most 5."""
    return DecisionTreeClassifier(
        featuresCol=INDEXED, labelCol="label", impurity="gini", seed=seed, **_TREE_DEFAULTS
    )


def random_forest(num_trees: int = 10, seed: int = SEED, subset: str = "auto") -> RandomForestClassifier:
    """Bootstrapped Gini trees, each split choosing among about sqrt(slots) slots."""
    return RandomForestClassifier(
        featuresCol=INDEXED, labelCol="label", impurity="gini", numTrees=num_trees,
        featureSubsetStrategy=subset, bootstrap=True, subsamplingRate=1.0, seed=seed,
        **_TREE_DEFAULTS,
    )


def boosted_trees(max_iter: int = 10, seed: int = SEED, features: str = INDEXED) -> GBTClassifier:
    """Gradient-boosted regression trees on logistic loss, step size 0.1."""
    return GBTClassifier(
        featuresCol=features, labelCol="label", lossType="logistic", maxIter=max_iter,
        stepSize=0.1, seed=seed, **_TREE_DEFAULTS,
    )


LEARNERS = {
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
}


def fit(indexer: VectorIndexerModel, learner, train: DataFrame) -> PipelineModel:
    """Chain the fitted slot indexer and a learner; fit the learner on ``train``."""
    return Pipeline(stages=[indexer, learner]).fit(train)


def score(model: PipelineModel, rows: DataFrame, key: str = "business_id") -> DataFrame:
    """``(key, label, prediction, probability)`` with probability of label 1.

    prediction is 1 when the probability exceeds one half, else 0.
    """
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        F.col(key),
        F.col("label").cast("int").alias("label"),
        (p1 > 0.5).cast("int").alias("prediction"),
        p1.alias("probability"),
    )


def tree_models(model) -> list:
    """The individual trees of a fitted tree model (a single tree is its own list)."""
    return list(model.trees) if hasattr(model, "trees") else [model]
