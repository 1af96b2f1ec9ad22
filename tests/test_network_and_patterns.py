"""Influence, neighbours and patterns against plain computations on small tables."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from bizlens.plans.modeling import compare_models_job, feature_block_ablation_job
from bizlens.plans.nearby import nearest_neighbours
from bizlens.plans.network import influential_reviewers
from bizlens.plans.patterns import adopter_patterns


def test_influence_of_two_users(spark):
    users = spark.createDataFrame([("a", " b,b , a,None"), ("b", "None")], "user_id string, friends string")
    got = {r.user_id: (r.n_listed_by, round(r.influence, 3)) for r in influential_reviewers(users).collect()}
    assert got == {"a": (0, 0.702), "b": (1, 1.298)}
    assert influential_reviewers(users.limit(0)).count() == 0


def test_influence_solves_its_equations(spark):
    rng = random.Random(6)
    n = 60
    friends = [[j for j in range(n) if j != i and rng.random() < 2 / (j + 1)] if i % 7 else [] for i in range(n)]
    users = spark.createDataFrame(
        [(f"u{i}", ", ".join(f"u{j}" for j in f)) for i, f in enumerate(friends)], "user_id string, friends string")
    share = np.array([[1 / n if not f else (j in f) / len(f) for f in friends] for j in range(n)])
    exact = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15))
    got = {r.user_id: r.influence for r in influential_reviewers(users).collect()}
    assert [got[f"u{i}"] for i in range(n)] == pytest.approx(exact.tolist(), rel=1e-3)


def test_nearest_neighbours_match_all_distances(spark):
    rng = random.Random(9)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(47 + rng.gauss(0, .01), 8 + rng.gauss(0, .01)) for _ in range(60)]
    places += [(10.0, 179.99), (10.0, -179.99), (90.0, 5.0), (90.0, -100.0)] + [(1.5, 2.5)] * 20
    rows = [(f"p{i:03}", *place) for i, place in enumerate(places)]

    def km(a, b):
        (la, lo), (lb, mo) = (map(math.radians, p[1:]) for p in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(h)), 6)

    want = {(a[0], b[0]) for a in rows for b in sorted((b for b in rows if b != a), key=lambda b: (km(a, b), b[0]))[:4]}
    table = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = nearest_neighbours(table, 4).collect()
    assert {(r.id, r.neighbour) for r in got} == want and len(got) == len(want)
    few = nearest_neighbours(table.limit(3), 4).collect()
    assert len(few) == 6


def test_patterns_match_a_count_of_all_sets(spark):
    rng = random.Random(1)
    members = [(rng.randrange(2), [x for x in "abcdef" if rng.random() < .6]) for _ in range(80)] + [(1, []), (0, [])]
    got = {r.pattern: tuple(r)[1:4] for r in adopter_patterns(
        spark.createDataFrame(members, "label int, items array<string>")).collect()}
    want = {}
    for size in range(2, 7):
        for items in combinations("abcdef", size):
            held = [label for label, has in members if set(items) <= set(has)]
            if sum(held) >= 10:
                want[" | ".join(items)] = (size, sum(held), len(held))
    assert got == want and len(want) > 5


def test_every_feature_set_predicts(spark, sf001):
    rows = {r.feature_set: r for r in feature_block_ablation_job(spark, sf001).collect()}
    whole = rows["all"]
    boosted = next(r for r in compare_models_job(spark, sf001).collect() if r.model == "boosted_trees")
    assert (whole.test_error, whole.area_roc) == pytest.approx((boosted.test_error, boosted.area_roc_score))
    removed = {name: whole.n_slots - r.n_slots for name, r in rows.items()}
    assert (removed["no_events"], removed["no_status"], removed["plus_hours"]) == (14, 7, -3)
    assert rows["no_attributes"].n_slots == 21
    assert all(r.n_selected == min(50, r.n_slots) and 0 <= r.area_roc <= 1 for r in rows.values())
