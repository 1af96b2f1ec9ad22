"""Suggested businesses: their rules on small tables, their quality on a larger one."""

import random
from collections import Counter, defaultdict

import pytest
from sqlcheck import data_dir

from bizlens.plans import recommend
from bizlens.plans.recommend import latest_visits, recommend_businesses, suggest, visits_of
from bizlens.sources.tables import load_inputs

REVIEWS = "user_id string, business_id string, date string"


def test_visits_and_the_latest(spark):
    reviews = spark.createDataFrame([
        ("a", "x", "2020-01-02 00:00:00"), ("a", "x", "2020-01-01 00:00:00"), ("a", "y", "2020-01-01 00:00:00"),
        ("a", "z", "oops"), ("b", "x", "2020-01-01 00:00:00"), (None, "x", "2020-01-01 00:00:00"), ("c", None, None),
    ], REVIEWS)
    visits = visits_of(reviews)
    assert {(r.user_id, r.business_id, r.visited_at.day) for r in visits.collect()} == {
        ("a", "x", 1), ("a", "y", 1), ("b", "x", 1)}
    assert [tuple(r) for r in latest_visits(visits).collect()] == [("a", "y")]


def test_suggestions_are_new_and_follow_taste(spark):
    rng = random.Random(3)
    pairs = {(f"u{u:02}", f"b{b:02}") for u in range(40) for b in range(40) if u % 2 == b % 2 and rng.random() < .4}
    pairs |= {("all", f"b{b:02}") for b in range(38)} | {("one", "b00")}
    got = defaultdict(list)
    for r in suggest(spark.createDataFrame(sorted(pairs), "user_id string, business_id string")).orderBy(
            "user_id", "rank").collect():
        got[r.user_id].append(r)
    assert set(got) == {user for user, _ in pairs}
    for user, rows in got.items():
        assert [r.rank for r in rows] == list(range(1, (2 if user == "all" else 10) + 1))
        assert not {(user, r.business_id) for r in rows} & pairs
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    alike = [int(r.business_id[1:]) % 2 == int(user[1:]) % 2 for user, rows in got.items() if user[0] == "u" for r in rows]
    assert sum(alike) > .9 * len(alike)


def test_candidates_hold_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(recommend, "FEW_CANDIDATES", 0)
    rng = random.Random(5)
    taste = lambda: [rng.gauss(0, 1) for _ in range(recommend.TASTES)]
    own = {u: (rng.choice([2, 11]), taste()) for u in range(300)} | {300: (2, [0.0] * recommend.TASTES)}
    places = {b: taste() for b in range(1500)}
    got = defaultdict(dict)
    for r in recommend.candidates(
            spark.createDataFrame([(u, n, t) for u, (n, t) in own.items()], "user int, asked int, features array<float>"),
            spark.createDataFrame(list(places.items()), "business int, features array<float>")).collect():
        got[r.user][r.business] = r.score
    for user, (asked, mine) in own.items():
        scores = {b: sum(x * y for x, y in zip(mine, t)) for b, t in places.items()}
        best = sorted(scores.values(), reverse=True)[:asked]
        assert sorted(got[user].values(), reverse=True)[:asked] == pytest.approx(best, abs=1e-5)
    assert sum(map(len, got.values())) < .1 * len(own) * len(places)


def test_no_visits_no_suggestions(spark):
    tried, share, final = recommend_businesses(spark.createDataFrame([("a", "x", "oops")], REVIEWS))
    assert tried.count() == final.count() == 0 and tuple(share.first()) == (0, 0, None)


def test_hits_against_the_most_visited(spark):
    reviews = load_inputs(spark, data_dir("sf0.1"), names=("reviews",)).keyed("reviews", "user_id")
    tried, share, final = recommend_businesses(reviews)
    visits = visits_of(reviews).toPandas()
    held_out = dict(latest_visits(visits_of(reviews)).collect())
    own = defaultdict(set)
    for user, business in zip(visits.user_id, visits.business_id):
        if held_out.get(user) != business:
            own[user].add(business)
    order = [b for b, _ in Counter(b for seen in own.values() for b in seen).most_common()]
    reached = sum(b in [x for x in order if x not in own[user]][:10] for user, b in held_out.items())
    assert share.first().n_users == len(held_out) and 2 * share.first().n_hits >= reached
    assert tried.count() == 10 * len(held_out) and final.select("user_id").distinct().count() == visits.user_id.nunique()
