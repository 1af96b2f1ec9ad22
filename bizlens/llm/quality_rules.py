"""A text quality classifier made of readable rules.

Trees are grown over a few statistics of the text.  Each path from a root to a node is a
conjunctive rule, a logistic regression with an absolute-value penalty weighs the rules,
and those with a weight become one Spark expression, so scoring runs without any model.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.session import write_result

_SYMBOLS = "!\"#$%&*+/<=>@[\\]^_`{|}~"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÊÇÑÍÓÁÚÀÂÎÔÛ"
_DIGITS = "0123456789"


class Rule(NamedTuple):
    """Conditions (statistic, is above, threshold) that must all hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            holds = holds & (F.col(name) > threshold if above else F.col(name) <= threshold)
        return holds


class RuleModel(NamedTuple):
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of the positive label, over the columns of ``with_statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """The rows of ``docs`` in a struct ``doc``, and a column for each statistic.

    Null texts count as empty.  What several statistics share is made in steps of its own.
    At the end they pass through an array of one element: Spark would otherwise compute them
    anew for each rule that mentions them when it moves a filter on the score.
    """
    full, kinds = F.col("full"), F.col("kinds")
    length = F.greatest(F.length(full), F.lit(1))
    texts = docs.select(F.struct("*").alias("doc"), F.coalesce(text_column, F.lit("")).alias("full"))
    parts = texts.select(
        "doc", "full",
        # One pass maps each kind of character to one of its own, which is quick to count.
        F.translate(
            "full", _SYMBOLS + _CAPITALS + _DIGITS,
            "#" * len(_SYMBOLS) + "A" * len(_CAPITALS) + "0" * len(_DIGITS)).alias("kinds"),
        F.split(F.trim(F.translate("full", "\n\r\t", "   ")), " +").alias("words"),
    )
    counted = parts.select(
        "doc", "full", "kinds", F.size("words").alias("count"),
        F.size(F.array_distinct("words")).alias("different"))

    def number(of: Column, character: str) -> Column:
        return F.octet_length(of) - F.octet_length(F.replace(of, F.lit(character), F.lit("")))

    return counted.select("doc", F.inline(F.array(F.struct(
        F.col("count").cast("double").alias("n_words"),
        (F.length(full) / F.col("count")).alias("word_length"),
        (F.col("different") / F.col("count")).alias("distinct_words"),
        (F.log1p("different") / F.log1p("count")).alias("vocabulary"),
        (number(kinds, "#") / length).alias("symbols"),
        (number(kinds, "A") / length).alias("capitals"),
        (number(kinds, "0") / length).alias("digits"),
        (number(full, ".") / F.col("count")).alias("stops"),
        (number(full, "\n") / F.col("count")).alias("lines"),
    ))))


def _paths(node, names: list[str], conditions: tuple = ()) -> list[Rule]:
    """A rule for each node below a tree's root."""
    rules = [Rule(conditions)] if conditions else []
    if node.subtreeDepth() > 0:
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        rules += _paths(node.leftChild(), names, (*conditions, (name, False, threshold)))
        rules += _paths(node.rightChild(), names, (*conditions, (name, True, threshold)))
    return rules


def fit_rules(labelled: DataFrame, text_column: str = "text", label_column: str = "label",
              sample_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 17) -> RuleModel:
    """Learn rules from texts labelled 0 or 1.

    At most about ``sample_rows`` labelled rows are used, chosen by a hash of the text.
    Rows without a label are left out.  With one label only, or none, there is nothing to
    tell apart: the model has no rules and gives every text the share of label 1, smoothed.
    """
    rows = labelled.select(
        F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label")
    ).where("label IS NOT NULL")
    share = min(1.0, sample_rows / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    sample = write_result(
        with_statistics(chosen, "text").select("doc.label", "*").drop("doc"), "quality_rules", "sample")
    size, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, size):
        odds = (positive + 1) / (size - positive + 1)
        return RuleModel(math.log(odds), {})

    names = [c for c in sample.columns if c != "label"]
    measured = sample.select("*", array_to_vector(F.array(*names)).alias("measured"))
    forest = RandomForestClassifier(
        featuresCol="measured", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(measured)
    roots = [tree._java_obj.rootNode() for tree in forest.trees]
    rules = list(dict.fromkeys(rule for root in roots for rule in _paths(root, names)))
    if not rules:
        return RuleModel(math.log(positive / (size - positive)), {})
    held = F.array(*[r.column().cast("double") for r in rules])
    ruled = sample.select("label", array_to_vector(held).alias("held"))
    lasso = LogisticRegression(
        featuresCol="held", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(ruled)
    return RuleModel(
        float(lasso.intercept),
        {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w != 0})


def score_quality(docs: DataFrame, model: RuleModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every whole text.

    Null and empty texts are scored by their statistics like any other; repeated rows each
    come back; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return with_statistics(source, "text").select("doc.doc_id", model.score().alias("score"))


def keep_above(docs: DataFrame, model: RuleModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``."""
    return with_statistics(docs, text_column).where(model.score() >= threshold).select("doc.*")
