"""Model descriptions and feature importances."""

from __future__ import annotations

from collections.abc import Sequence


def averaged_importances(model) -> list[float]:
    """Per-slot impurity importance: each tree's gains normalised, averaged, renormalised.

    A tree without splits contributes nothing; the result sums to 1 unless no
    tree split at all.
    """
    from bizlens.ml.models import tree_models

    trees = tree_models(model)
    width = model.numFeatures
    total = [0.0] * width
    for tree in trees:
        imp = tree.featureImportances.toArray()
        for i, v in enumerate(imp):
            total[i] += float(v)
    s = sum(total)
    return [v / s for v in total] if s > 0 else total


def ranked_importances(importances: Sequence[float], names: Sequence[str], k: int) -> list[dict]:
    """Top ``k`` slots by importance (ties: lower position) with rank from 1."""
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], i))[:k]
    return [
        {"rank": r, "position": i, "feature": names[i], "importance": importances[i]}
        for r, i in enumerate(order, start=1)
    ]


def describe(name: str, model) -> dict:
    """Model kind, slots read, tree count, deepest tree and total nodes."""
    from bizlens.ml.models import tree_models

    trees = tree_models(model)
    return {
        "model": name,
        "num_features": int(model.numFeatures),
        "num_trees": len(trees),
        "max_depth": max(int(t.depth) for t in trees),
        "total_nodes": sum(int(t.numNodes) for t in trees),
    }
