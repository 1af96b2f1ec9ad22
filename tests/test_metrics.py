"""Curve areas, hard-prediction areas and chi-square scores on fixed small inputs."""

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from bizlens.ml import metrics
from bizlens.ml.chisq import chi_square_p_value, chi_square_scores


def _scored(spark, pos, neg):
    rows = [(s, 1) for s in pos] + [(s, 0) for s in neg]
    return spark.createDataFrame(rows, "score double, label int")


def test_curve_areas_with_ties(spark):
    df = _scored(spark, [0.9, 0.8, 0.6, 0.4, 0.3], [0.8, 0.4, 0.2, 0.1, 0.1])
    r = metrics.curve_areas(df, "score")
    assert r["n"] == 10 and r["n_pos"] == 5
    assert r["area_roc"] == pytest.approx(0.8, abs=1e-12)
    assert r["area_pr"] == pytest.approx(0.788095, abs=1e-6)


def test_curve_areas_single_class(spark):
    assert metrics.curve_areas(_scored(spark, [0.2, 0.5], []), "score")["area_roc"] == 1.0
    r = metrics.curve_areas(_scored(spark, [], [0.2, 0.5]), "score")
    assert (r["area_roc"], r["area_pr"]) == (0.0, 0.0)


def test_curve_areas_agree_with_mllib(spark):
    rnd = random.Random(3)
    pos = [round(rnd.random(), 2) for _ in range(400)]
    neg = [round(rnd.random() ** 1.5, 2) for _ in range(500)]
    df = _scored(spark, pos, neg)
    r = metrics.curve_areas(df.repartition(5), "score")
    vec = df.select(array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("raw"),
                    F.col("label").cast("double").alias("label"))
    for name, key in (("areaUnderROC", "area_roc"), ("areaUnderPR", "area_pr")):
        want = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName=name, numBins=0).evaluate(vec)
        assert r[key] == pytest.approx(want, abs=1e-9)


def test_hard_areas_fixtures():
    r = metrics.hard_areas(tp=3, fp=1, fn=2, tn=4)
    assert (r["accuracy"], r["area_roc"], r["area_pr"]) == pytest.approx((0.7, 0.7, 0.7))
    r = metrics.hard_areas(tp=4, fp=2, fn=1, tn=3)
    assert (r["area_roc"], r["area_pr"]) == pytest.approx((0.7, 0.65))
    r = metrics.hard_areas(tp=0, fp=0, fn=5, tn=5)
    assert (r["area_roc"], r["area_pr"]) == pytest.approx((0.5, 0.5))
    assert metrics.hard_areas(tp=3, fp=0, fn=2, tn=0)["area_roc"] == 1.0
    assert metrics.hard_areas(tp=0, fp=2, fn=0, tn=3)["area_pr"] == 0.0


def test_chi_square_example_and_mllib(spark):
    rows = [([1.0, 5.0], 1)] * 3 + [([1.0, 5.0], 0)] + [([0.0, 5.0], 1)] * 2 + [([0.0, 5.0], 0)] * 4
    scores = chi_square_scores(spark.createDataFrame(rows, "features array<double>, label int"))
    assert scores[0]["statistic"] == pytest.approx(1.666667, abs=1e-6)
    assert scores[0]["dof"] == 1 and scores[0]["p_value"] == pytest.approx(0.196706, abs=1e-6)
    assert (scores[1]["statistic"], scores[1]["dof"], scores[1]["p_value"]) == (0.0, 0, 1.0)
    rnd = random.Random(11)
    rows = [([float(rnd.randint(0, 6)), float(rnd.randint(0, 1)), rnd.random()], rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "features array<double>, label int")
    mine = chi_square_scores(df)
    theirs = ChiSquareTest.test(
        df.select(array_to_vector("features").alias("f"), F.col("label").cast("double").alias("y")),
        "f", "y", flatten=True,
    ).orderBy("featureIndex").collect()
    for a, b in zip(mine, theirs):
        assert a["dof"] == b.degreesOfFreedom
        assert a["statistic"] == pytest.approx(b.statistic, rel=1e-9)
        assert a["p_value"] == pytest.approx(b.pValue, abs=1e-12)


def test_p_value_edges():
    assert chi_square_p_value(0.0, 0) == 1.0
    assert chi_square_p_value(1e4, 1) == 0.0
    assert chi_square_p_value(3.0, 3) == pytest.approx(0.391625, abs=1e-6)
    assert not math.isnan(chi_square_p_value(30.0, 40))


def test_importance_ranking_example(spark):
    from bizlens.ml.explain import ranked_importances

    top = ranked_importances([0.125, 0.5, 0.375, 0.0], ["a", "b", "c", "d"], 4)
    df = spark.createDataFrame([(t["rank"], t["feature"], t["importance"]) for t in top], "rank int, f string, i double")
    rows = df.select("f", F.bround(F.col("i") * 100, 2).alias("pct")).orderBy("rank").collect()
    assert [(r.f, r.pct) for r in rows] == [("b", 50.0), ("c", 37.5), ("a", 12.5), ("d", 0.0)]
    assert sum(r.pct for r in rows[:2]) == 87.5
    assert [t["rank"] for t in ranked_importances([0.5, 0.5, 0.0], ["x", "y", "z"], 2)] == [1, 2]
    assert [t["feature"] for t in ranked_importances([0.5, 0.5, 0.0], ["x", "y", "z"], 2)] == ["x", "y"]
