"""Laws of the modelling jobs at sf0.01 and model quality at sf0.1."""

import pytest
from sqlcheck import data_dir
from pyspark.ml.feature import VectorIndexerModel

from bizlens.plans import features, modeling


def test_split_and_folds_are_fixed_functions_of_the_key(spark, sf001):
    a = {r.business_id: r.in_train for r in modeling.train_test_split_job(spark, sf001).collect()}
    b = {r.business_id: r.in_train for r in modeling.train_test_split_job(spark, sf001).collect()}
    assert a == b and 0.55 < sum(a.values()) / len(a) < 0.85
    folds = {r.business_id: r.fold for r in modeling.fold_assignment_job(spark, sf001).collect()}
    assert set(folds) == {k for k, v in a.items() if v}
    assert set(folds.values()) <= set(range(10))


def test_assembly_selection_and_slots(spark, sf001):
    from bizlens.plans.encoding import attribute_levels_job

    data = modeling.modeling_data(spark, sf001)
    width = {len(r.features) for r in data.assembled.select("features").collect()}
    assert width == {22 + attribute_levels_job(spark, sf001).count()} == {len(data.names)}
    sel = modeling.select_top_features_job(spark, sf001).orderBy("selected_index").collect()
    assert len(sel) == min(50, len(data.names))
    assert [r.position for r in sel] == sorted(r.position for r in sel)
    worst_kept = max(r.p_value for r in sel)
    kept = {r.position for r in sel}
    assert all(s["p_value"] >= worst_kept for s in data.scores if s["position"] not in kept)
    slots = modeling.categorical_slot_index_job(spark, sf001).collect()
    indexer = modeling.fitted_model(data, "decision_tree").stages[0]
    assert isinstance(indexer, VectorIndexerModel)
    maps = indexer.categoryMaps
    assert {r.selected_index for r in slots} == set(maps)
    for r in slots:
        assert maps[r.selected_index][r.value] == r.category_index


def test_compare_models_matches_model_rows(spark, sf001):
    from bizlens.ml import metrics

    cmp = {r.model: r for r in modeling.compare_models_job(spark, sf001).collect()}
    for name in modeling.MODEL_NAMES:
        rows = getattr(modeling, f"{name}_eval_job")(spark, sf001)
        hard = metrics.hard_areas(**metrics.confusion(rows))
        assert cmp[name].n_test == rows.count()
        assert cmp[name].test_error == pytest.approx(hard["test_error"], abs=1e-9)
        assert cmp[name].area_roc_score == pytest.approx(metrics.curve_areas(rows, "probability")["area_roc"], abs=1e-9)
    curve = modeling.boosting_round_curve_job(spark, sf001).orderBy("round").collect()
    assert len(curve) == 10
    assert curve[-1].train_log_loss < curve[0].train_log_loss
    assert curve[-1].train_log_loss < 0.6931471805599453
    assert curve[-1].test_area_roc == pytest.approx(cmp["boosted_trees"].area_roc_score, abs=1e-9)
    summary = {r.model: r for r in modeling.model_summary_job(spark, sf001).collect()}
    assert summary["decision_tree"].num_trees == 1 and summary["random_forest"].num_trees == 10
    assert all(r.max_depth <= 5 and r.total_nodes >= r.num_trees for r in summary.values())


def test_models_do_not_hold_their_session(spark, sf001):
    # A training summary would, and such a session cannot always be sent to tasks.
    data = modeling.modeling_data(spark, sf001)
    assert not modeling.fitted_model(data, "random_forest").stages[-1].hasSummary


def test_importances(spark, sf001):
    ranking = modeling.gbt_importance_ranking_job(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in ranking] == list(range(1, 16))
    pct = [r.importance_pct for r in ranking]
    assert pct == sorted(pct, reverse=True) and sum(pct) <= 100.05
    mass = modeling.importance_mass_job(spark, sf001).first()
    assert mass.top5_pct == pytest.approx(sum(pct[:5])) and mass.top10_pct == pytest.approx(sum(pct[:10]))


def test_label_index_orders_by_frequency(spark, sf001):
    rows = modeling.label_index_job(spark, sf001).collect()
    by_index = sorted(rows, key=lambda r: r.class_index)
    assert [r.class_index for r in by_index] == list(range(len(rows)))
    assert by_index[0].n >= by_index[-1].n
    assert sum(r.n for r in rows) == features.feature_table_job(spark, sf001).count()


@pytest.mark.slow
def test_model_quality_on_larger_tables(spark):
    sf01 = data_dir("sf0.1")
    cmp = {r.model: r for r in modeling.compare_models_job(spark, sf01).collect()}
    bounds = {"decision_tree": (0.66, 0.70), "random_forest": (0.68, 0.75), "boosted_trees": (0.68, 0.75)}
    for name, (acc, auc) in bounds.items():
        rows = getattr(modeling, f"{name}_eval_job")(spark, sf01)
        n = rows.count()
        majority = max(rows.where("label = 1").count(), rows.where("label = 0").count()) / n
        accuracy = 1 - cmp[name].test_error
        assert n >= 300 and accuracy >= acc and accuracy >= majority + 0.03
        assert cmp[name].area_roc_score >= auc
    cv = {r.feature_subset_strategy: r for r in modeling.cross_validate_forest_job(spark, sf01).collect()}
    assert sum(r.is_best for r in cv.values()) == 1
    assert max(r.mean_area_roc for r in cv.values()) >= 0.72


def test_selection_can_be_fitted_on_training_rows_only(spark, sf001):
    from bizlens.ml import metrics

    data = modeling.modeling_data(spark, sf001, fit_on="train")
    assert data is not modeling.modeling_data(spark, sf001)
    assert len(data.selected) == min(50, len(data.names))
    rows = modeling.predictions(data, "decision_tree")
    assert rows.count() == data.test.count()
    assert 0.0 <= metrics.curve_areas(rows, "probability")["area_roc"] <= 1.0
