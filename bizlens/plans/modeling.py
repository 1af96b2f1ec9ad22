"""Modelling jobs: from the feature table to evaluated, explained tree models.

``modeling_data`` prepares everything the learners share once per session and
input folder: the assembled vectors, chi-square scores, the selected slots and
the reduced vectors with their split and fold.  The assembled and reduced tables
are written as reliable checkpoints below ``spark.checkpoint.dir``, which cuts
their lineage (a lost executor recomputes from the checkpoint, not from the raw
inputs) and lets every model read them without recomputing the feature table.
Fitted models are kept in the same session and saved below the checkpoint root.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.ml import explain, metrics, models
from bizlens.ml.chisq import chi_square_scores
from bizlens.ml.tuning import best_params, cross_validate
from bizlens.ml.prepare import NUM_FOLDS, assemble, fold_of, in_train, reduce_vector, slot_categories, top_k_slots
from bizlens.operators.encoding import collect_levels, indicator_name
from bizlens.plans.cohort import ENCODED_COLUMNS, STATUS_FLAGS, business_cohort
from bizlens.plans.encoding import attribute_levels
from bizlens.plans.features import (
    FEATURE_COLUMNS,
    FEATURE_INPUTS,
    ROLLUP_COLUMNS,
    encoded_snapshot,
    feature_table_snapshot,
    scoring_rows,
)
from bizlens.plans.profiles import hours_features
from bizlens.session import run_folder, write_result
from bizlens.sources.tables import input_version, load_inputs

log = logging.getLogger(__name__)

TOP_K = 50
MODEL_NAMES = ("decision_tree", "random_forest", "boosted_trees")
# The separate boosted model whose importances are reported: default settings.
IMPORTANCE_ROUNDS = 20
HOURS_COLUMNS = ("days_open", "full_days", "weekly_hours")


@dataclass
class ModelingData:
    """Inputs shared by every learner for one input folder."""

    names: list[str]
    assembled: DataFrame
    n_left_out: int
    scores: list[dict]
    selected: list[dict]
    reduced: DataFrame
    folder: str
    fit_on: str = "all"
    fitted: dict = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)

    @property
    def train(self) -> DataFrame:
        return self.reduced.where("in_train")

    @property
    def test(self) -> DataFrame:
        return self.reduced.where("NOT in_train")

    @property
    def selected_names(self) -> list[str]:
        return [s["feature"] for s in self.selected]


_CACHE: dict[tuple, ModelingData] = {}
_CACHE_LOCK = threading.Lock()


def indicator_slots(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """The indicator block: attribute, level and slot of each indicator, and their names."""
    cohort = business_cohort(load_inputs(spark, base_dir, names=("business",)).business)
    pairs = collect_levels(attribute_levels(cohort), ENCODED_COLUMNS)
    slots = spark.createDataFrame(
        [(a, lv, i) for i, (a, lv) in enumerate(pairs)], "attribute string, level string, slot int")
    return slots, [indicator_name(a, lv) for a, lv in pairs]


def modeling_data(spark: SparkSession, base_dir: str, k: int = TOP_K, fit_on: str = "all") -> ModelingData:
    """Prepare the vectors every learner uses, once for each state of the input files.

    ``fit_on='all'`` scores and selects slots over every feature row, as the
    listed jobs require; ``fit_on='train'`` uses only training rows, so the
    held-out rows never influence selection or the slot indexer (no label
    leakage into reported test scores).
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    version = input_version(spark, base_dir, FEATURE_INPUTS)
    cache_key = (spark.sparkContext.applicationId, base_dir, version, k, fit_on)
    with _CACHE_LOCK:
        if cache_key in _CACHE:
            return _CACHE[cache_key]
        folder = run_folder(spark, "modeling")
        slots, indicators = indicator_slots(spark, base_dir)
        names = [*FEATURE_COLUMNS, *indicators]
        vectors = assemble(
            encoded_snapshot(spark, base_dir), "business_id", FEATURE_COLUMNS, ENCODED_COLUMNS, slots, len(indicators)
        ).checkpoint(eager=True)
        n_left_out = vectors.where("has_null").count()
        assembled = vectors.where("NOT has_null").drop("has_null")
        scoring = assembled if fit_on == "all" else assembled.where(in_train(F.col("business_id")))
        scores = chi_square_scores(scoring)
        for s in scores:
            s["feature"] = names[s["position"]]
        selected = top_k_slots(scores, k)
        positions = [s["position"] for s in selected]
        reduced = assembled.select(
            "business_id",
            reduce_vector(F.col("features"), positions).alias("features"),
            F.col("label").cast("double").alias("label"),
            in_train(F.col("business_id")).alias("in_train"),
            fold_of(F.col("business_id")).alias("fold"),
        ).checkpoint(eager=True)
        slots.write.parquet(f"{folder}/levels")
        spark.createDataFrame(
            list(enumerate(positions)), "selected_index int, position int").write.parquet(f"{folder}/selected")
        data = ModelingData(names, assembled, n_left_out, scores, selected, reduced, folder, fit_on=fit_on)
        _CACHE[cache_key] = data
        return data


def fitted_model(data: ModelingData, name: str):
    """The learner ``name`` fitted on the shared training rows (once per session).

    The stored model comes back.  A freshly fitted forest refers to its session through its
    training summary and cannot be sent to tasks once that session has observed metrics.
    """
    with data.lock:
        if name not in data.fitted:
            if "indexer" not in data.fitted:
                data.fitted["indexer"] = models.slot_indexer(data.reduced if data.fit_on == "all" else data.train)
            model = models.fit(data.fitted["indexer"], models.LEARNERS[name](), data.train)
            model.write().save(f"{data.folder}/models/{name}")
            data.fitted[name] = PipelineModel.load(f"{data.folder}/models/{name}")
        return data.fitted[name]


def predictions(data: ModelingData, name: str) -> DataFrame:
    """Test-row predictions of learner ``name``."""
    return models.score(fitted_model(data, name), data.test)


def score_businesses(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Predictions of the model ``name`` stored in ``folder`` for encoded feature rows.

    Everything comes from files: the attribute levels and the selected slots lie beside
    the model, so any later process can score.  Levels that the model does not know set
    no indicator.  Rows with a null feature are left out.  ``has_status`` says whether
    the business has a label.
    """
    levels = spark.read.parquet(f"{folder}/levels")
    selected = spark.read.parquet(f"{folder}/selected").orderBy("selected_index").collect()
    vectors = assemble(rows, "business_id", FEATURE_COLUMNS, ENCODED_COLUMNS, levels, levels.count())
    reduced = vectors.where("NOT has_null").select(
        "business_id", reduce_vector(F.col("features"), [s["position"] for s in selected]).alias("features"), "label")
    scored = models.score(PipelineModel.load(f"{folder}/models/{name}"), reduced)
    return scored.select("business_id", F.col("label").isNotNull().alias("has_status"), "prediction", "probability")


# Jobs over a folder of raw inputs.


def assemble_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vector of feature values per feature row without nulls, with its label."""
    data = modeling_data(spark, base_dir)
    log.warning("assemble_features: %d feature rows left out for null values", data.n_left_out)
    return data.assembled


def train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training/test assignment of every feature row, a hash of its business id."""
    rows = feature_table_snapshot(spark, base_dir)
    return rows.select("business_id", in_train(F.col("business_id")).alias("in_train"))


def fold_assignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validation fold of every training row, independent of the split."""
    rows = feature_table_snapshot(spark, base_dir)
    return rows.where(in_train(F.col("business_id"))).select(
        "business_id", fold_of(F.col("business_id")).alias("fold")
    )


def label_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per label value."""
    rows = feature_table_snapshot(spark, base_dir)
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def label_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label classes numbered by descending frequency (ties: label 0 first)."""
    counts = label_balance_job(spark, base_dir).collect()
    ordered = sorted(counts, key=lambda r: (-r["n"], r["label"]))
    return spark.createDataFrame(
        [(r["label"], r["n"], i) for i, r in enumerate(ordered)], "label int, n bigint, class_index int"
    )


def chi_square_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square statistic, dof and p-value of every vector slot against the label."""
    data = modeling_data(spark, base_dir)
    return spark.createDataFrame(
        [(s["position"], s["feature"], s["statistic"], s["dof"], s["p_value"]) for s in data.scores],
        "position int, feature string, statistic double, dof int, p_value double",
    )


def select_top_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 slots most dependent on the label, in their original order."""
    data = modeling_data(spark, base_dir)
    return spark.createDataFrame(
        [(s["feature"], s["position"], s["p_value"], s["selected_index"]) for s in data.selected],
        "feature string, position int, p_value double, selected_index int",
    )


def categorical_slot_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category indices of reduced-vector slots holding at most four values."""
    from pyspark.ml.functions import vector_to_array

    data = modeling_data(spark, base_dir)
    names = spark.createDataFrame(
        [(s["selected_index"], s["feature"]) for s in data.selected], "selected_index int, feature string"
    )
    cats = slot_categories(data.reduced.select(vector_to_array("features").alias("features")))
    return cats.join(F.broadcast(names), "selected_index").select(
        "selected_index", "feature", "value", "category_index"
    )


def decision_tree_eval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of one classification tree."""
    return predictions(modeling_data(spark, base_dir), "decision_tree")


def random_forest_eval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a ten-tree random forest."""
    return predictions(modeling_data(spark, base_dir), "random_forest")


def boosted_trees_eval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of ten rounds of gradient-boosted trees."""
    return predictions(modeling_data(spark, base_dir), "boosted_trees")


def score_businesses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted adoption of all cohort businesses with events, by the stored boosted model."""
    data = modeling_data(spark, base_dir)
    fitted_model(data, "boosted_trees")
    rows = scoring_rows(load_inputs(spark, base_dir, names=FEATURE_INPUTS))
    return write_result(score_businesses(spark, data.folder, "boosted_trees", rows), "score_businesses")


def compare_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error, hard-prediction areas and score ROC area of the three learners."""
    data = modeling_data(spark, base_dir)
    out = []
    for name in MODEL_NAMES:
        scored = predictions(data, name).persist()
        hard = metrics.hard_areas(**metrics.confusion(scored))
        soft = metrics.curve_areas(scored, "probability")
        scored.unpersist()
        out.append((name, hard["n"], hard["test_error"], hard["area_pr"], hard["area_roc"], soft["area_roc"]))
    return write_result(spark.createDataFrame(
        out,
        "model string, n_test bigint, test_error double, area_pr_hard double, "
        "area_roc_hard double, area_roc_score double",
    ), "compare_models")


def model_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots read, trees, depth and size of each fitted model."""
    data = modeling_data(spark, base_dir)
    rows = [explain.describe(n, fitted_model(data, n).stages[-1]) for n in MODEL_NAMES]
    return spark.createDataFrame(
        [(r["model"], r["num_features"], r["num_trees"], r["max_depth"], r["total_nodes"]) for r in rows],
        "model string, num_features int, num_trees int, max_depth int, total_nodes bigint",
    )


def _feature_sets(data: ModelingData, hours: DataFrame) -> tuple[DataFrame, list[dict], dict[str, list[int]]]:
    """Rows with the opening hours appended, the scores of all slots, and the slots of each set."""
    values = F.array(*[F.col(c).cast("double") for c in HOURS_COLUMNS])
    rows = data.assembled.join(hours, "business_id", "left").select(
        "business_id", "features", "label", F.coalesce(values, F.array_repeat(F.lit(0.0), len(HOURS_COLUMNS))).alias("hours"))
    width = len(data.names)
    added = chi_square_scores(rows.select("business_id", F.col("hours").alias("features"), "label"))
    scores = data.scores + [dict(s, position=width + s["position"], feature=HOURS_COLUMNS[s["position"]]) for s in added]
    known = range(width)
    first_indicator = len(FEATURE_COLUMNS)

    def without(columns: Sequence[str], last: int = width) -> list[int]:
        return [i for i in known if i < last and (i >= first_indicator or data.names[i] not in columns)]

    sets = {
        "all": list(known),
        "no_events": without(ROLLUP_COLUMNS),
        "no_status": without(STATUS_FLAGS),
        "no_attributes": without(["num_of_categories"], first_indicator),
        "plus_hours": list(range(width + len(HOURS_COLUMNS))),
    }
    return rows.withColumn("features", F.concat("features", "hours")).drop("hours"), scores, sets


def feature_block_ablation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error and ROC area of the boosted model without each block of features, and with hours.

    Each set keeps the slots most dependent on the label, so a block that is left out makes
    room for others.
    """
    data = modeling_data(spark, base_dir)
    hours = hours_features(load_inputs(spark, base_dir, names=("business",)).business)
    rows, scores, sets = _feature_sets(data, hours)
    out = []
    for name, slots in sets.items():
        chosen = set(slots)
        kept = [s["position"] for s in top_k_slots([s for s in scores if s["position"] in chosen], TOP_K)]
        if name == "all":
            scored = predictions(data, "boosted_trees")
        else:
            reduced = write_result(rows.select(
                "business_id", reduce_vector(F.col("features"), kept).alias("features"),
                F.col("label").cast("double").alias("label"), in_train(F.col("business_id")).alias("in_train"),
            ), "feature_block_ablation", name)
            model = models.fit(models.slot_indexer(reduced), models.boosted_trees(), reduced.where("in_train"))
            scored = models.score(model, reduced.where("NOT in_train"))
        scored = write_result(scored, "feature_block_ablation", "scored")
        hard = metrics.hard_areas(**metrics.confusion(scored))
        area = metrics.curve_areas(scored, "probability")["area_roc"]
        out.append((name, len(slots), len(kept), hard["test_error"], area))
    return spark.createDataFrame(
        out, "feature_set string, n_slots int, n_selected int, test_error double, area_roc double")


def _importance_model(data: ModelingData):
    with data.lock:
        if "importance_gbt" not in data.fitted:
            from pyspark.ml.functions import array_to_vector

            vectors = data.assembled.select(
                array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
            )
            learner = models.boosted_trees(max_iter=IMPORTANCE_ROUNDS, features="features")
            data.fitted["importance_gbt"] = learner.fit(vectors)
        return data.fitted["importance_gbt"]


def gbt_importance_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top fifteen slots by importance in a default boosted model over all slots."""
    data = modeling_data(spark, base_dir)
    imp = explain.averaged_importances(_importance_model(data))
    top = explain.ranked_importances(imp, data.names, 15)
    df = spark.createDataFrame(
        [(t["rank"], t["feature"], t["position"], t["importance"]) for t in top],
        "rank int, feature string, position int, importance double",
    )
    return df.select("rank", "feature", "position", F.bround(F.col("importance") * 100, 2).alias("importance_pct"))


def importance_mass_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed rounded importance percentages of the top five and top ten slots."""
    ranking = gbt_importance_ranking_job(spark, base_dir)
    return ranking.agg(
        F.sum(F.when(F.col("rank") <= 5, F.col("importance_pct")).otherwise(0.0)).alias("top5_pct"),
        F.sum(F.when(F.col("rank") <= 10, F.col("importance_pct")).otherwise(0.0)).alias("top10_pct"),
    )


def boosting_round_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training log loss and held-out ROC area after each boosting round."""
    data = modeling_data(spark, base_dir)
    pipeline = fitted_model(data, "boosted_trees")
    indexer, gbt = pipeline.stages[0], pipeline.stages[-1]
    weights = list(gbt.treeWeights)
    scored = indexer.transform(data.reduced)
    for i, tree in enumerate(gbt.trees):
        tree = tree.copy()
        tree.setFeaturesCol(models.INDEXED).setPredictionCol(f"_t{i}")
        scored = tree.transform(scored)
    margin = F.lit(0.0)
    cols = []
    for i, w in enumerate(weights):
        margin = margin + F.lit(w) * F.col(f"_t{i}")
        cols.append((1.0 / (1.0 + F.exp(-2.0 * margin))).alias(f"_p{i + 1}"))
    probs = scored.select("label", "in_train", *cols).persist()
    y = F.col("label")
    losses = probs.where("in_train").agg(*[
        F.avg(-(y * F.log(F.col(f"_p{r}")) + (1 - y) * F.log(1 - F.col(f"_p{r}")))).alias(f"l{r}")
        for r in range(1, len(weights) + 1)
    ]).first()
    rounds = probs.where("NOT in_train").select(
        "label",
        F.inline(F.array(*[
            F.struct(F.lit(r).alias("round"), F.col(f"_p{r}").alias("p")) for r in range(1, len(weights) + 1)
        ])),
    )
    areas = metrics.curve_areas_by(rounds, "round", "p")
    out = [(r, float(losses[f"l{r}"]), areas[r]["area_roc"]) for r in range(1, len(weights) + 1)]
    probs.unpersist()
    return spark.createDataFrame(out, "round int, train_log_loss double, test_area_roc double")


def _cross_validated(spark: SparkSession, base_dir: str):
    data = modeling_data(spark, base_dir)
    with data.lock:
        if "cv" not in data.fitted:
            indexer = data.fitted.get("indexer") or models.slot_indexer(data.reduced)
            data.fitted["indexer"] = indexer
            rf = models.random_forest()
            pipeline = Pipeline(stages=[indexer, rf])
            grid = ParamGridBuilder().addGrid(rf.featureSubsetStrategy, ["auto", "sqrt"]).build()
            cv_model = cross_validate(data.train, pipeline, grid, fold_col="fold", num_folds=NUM_FOLDS,
                                      seed=models.SEED)
            cv_model.bestModel.write().save(f"{data.folder}/models/tuned_forest")
            data.fitted["cv"] = (cv_model, grid)
        return data, data.fitted["cv"]


def cross_validate_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold choice of the forest's feature-subset strategy and its test ROC area."""
    data, (cv_model, grid) = _cross_validated(spark, base_dir)
    test_area = metrics.curve_areas(models.score(cv_model.bestModel, data.test), "probability")["area_roc"]
    rows = [
        (r["params"]["featureSubsetStrategy"], r["mean_metric"], r["is_best"], test_area if r["is_best"] else None)
        for r in best_params(cv_model, grid)
    ]
    return spark.createDataFrame(
        rows, "feature_subset_strategy string, mean_area_roc double, is_best boolean, test_area_roc double"
    )


def tuned_importances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten reduced slots by importance in the tuned, refitted forest."""
    data, (cv_model, _) = _cross_validated(spark, base_dir)
    forest = cv_model.bestModel.stages[-1]
    imp = explain.averaged_importances(forest)
    top = explain.ranked_importances(imp, data.selected_names, 10)
    return spark.createDataFrame(
        [(t["rank"], t["position"], t["feature"], t["importance"]) for t in top],
        "rank int, selected_index int, feature string, importance double",
    )


def hard_prediction_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy and hard curve areas of the rule avg_stars >= 4."""
    rows = feature_table_snapshot(spark, base_dir)
    rated = rows.where(F.col("avg_stars").isNotNull()).select(
        (F.col("avg_stars") >= 4.0).cast("int").alias("prediction"), "label"
    )
    r = metrics.hard_areas(**metrics.confusion(rated))
    cols = ["n", "tp", "fp", "fn", "tn", "accuracy", "test_error", "area_roc", "area_pr"]
    return spark.createDataFrame(
        [tuple(r[c] for c in cols)],
        "n bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
        "test_error double, area_roc double, area_pr double",
    )


def binary_curve_areas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC and PR areas of avg_stars as a score of the label."""
    rows = feature_table_snapshot(spark, base_dir)
    r = metrics.curve_areas(rows, "avg_stars")
    return spark.createDataFrame(
        [(r["n"], r["n_pos"], r["area_roc"], r["area_pr"])],
        "n bigint, n_pos bigint, area_roc double, area_pr double",
    )
