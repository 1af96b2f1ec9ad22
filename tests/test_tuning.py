"""Cross-validation helper and flat-field normalization."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from bizlens.ml.tuning import best_params, cross_validate
from bizlens.plans import modeling
from bizlens.sources.tables import nest_flat_fields, read_table


def test_grid_bound_to_another_estimator_is_rejected(spark, sf001):
    data = modeling.modeling_data(spark, sf001)
    inside = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=3, seed=1)
    outside = DecisionTreeClassifier()
    grid = ParamGridBuilder().addGrid(outside.maxDepth, [2, 3]).build()
    with pytest.raises(ValueError):
        cross_validate(data.train, Pipeline(stages=[inside]), grid, num_folds=10)


def test_grid_values_reach_the_model(spark, sf001):
    data = modeling.modeling_data(spark, sf001)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", seed=1)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [1, 4]).build()
    cv = cross_validate(data.train, Pipeline(stages=[tree]), grid, num_folds=10, parallelism=2)
    report = best_params(cv, grid)
    assert sum(r["is_best"] for r in report) == 1
    best_depth = [r["params"]["maxDepth"] for r in report if r["is_best"]][0]
    assert cv.bestModel.stages[-1].getOrDefault("maxDepth") == best_depth


def test_flat_dotted_business_matches_nested(spark, odd):
    nested = read_table(spark, odd, "business")
    flat = nested.select(
        *[F.col(c) for c in nested.columns if c not in ("attributes", "hours")],
        *[F.col("attributes").getField(f).alias(f"attributes.{f}") for f in nested.schema["attributes"].dataType.names],
        *[F.col("hours").getField(f).alias(f"hours.{f}") for f in nested.schema["hours"].dataType.names],
    )
    rebuilt = nest_flat_fields(flat)
    assert rebuilt.columns == nested.columns
    # Structs whose fields are all null come back null: flat columns cannot tell them apart.
    canonical = nested.withColumn(
        "attributes",
        F.when(F.exists(F.array(*[F.col("attributes").getField(f) for f in nested.schema["attributes"].dataType.names]),
                        lambda x: x.isNotNull()), F.col("attributes")),
    ).withColumn(
        "hours",
        F.when(F.exists(F.array(*[F.col("hours").getField(f) for f in nested.schema["hours"].dataType.names]),
                        lambda x: x.isNotNull()), F.col("hours")),
    )
    assert rebuilt.exceptAll(canonical).count() == 0 and canonical.exceptAll(rebuilt).count() == 0
