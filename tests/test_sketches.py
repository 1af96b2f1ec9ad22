"""Approximate jobs checked against exact answers within their stated bounds."""

from pyspark.sql import functions as F

from bizlens.plans import activity
from bizlens.plans.features import ROLLUP_COLUMNS, feature_table_snapshot
from bizlens.sources.tables import load_inputs


def test_distinct_reviewers_within_bounds(spark, sf001):
    est = {r.business_id: r for r in activity.approx_distinct_reviewers_job(spark, sf001).collect()}
    reviews = load_inputs(spark, sf001, names=("reviews",)).reviews.where("business_id IS NOT NULL")
    exact = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("m")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[r.business_id]
        assert e.n_reviews == r.n
        assert abs(e.reviewers_estimate - r.m) <= max(2, 0.15 * r.m)


def _rank_ok(values, v, q, n):
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= (q - 0.01) * n and lt <= (q + 0.01) * n


def test_star_quantiles_rank_bounds(spark, odd):
    rows = activity.approx_star_quantiles_by_state_job(spark, odd).collect()
    i = load_inputs(spark, odd, names=("business", "reviews"))
    joined = i.reviews.where("stars IS NOT NULL").join(i.business.select("business_id", "state"), "business_id")
    by_state = {}
    for r in joined.select("state", "stars").collect():
        by_state.setdefault(r.state, []).append(r.stars)
    assert {r.state for r in rows} == set(by_state)
    for r in rows:
        vals = by_state[r.state]
        assert r.n_reviews == len(vals) and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, q, len(vals))


def test_feature_deciles_rank_bounds(spark, sf001):
    rows = activity.feature_deciles_job(spark, sf001).collect()
    table = feature_table_snapshot(spark, sf001).collect()
    assert len(rows) == 9 * len(ROLLUP_COLUMNS)
    for feat in ROLLUP_COLUMNS:
        vals = [float(t[feat]) for t in table if t[feat] is not None]
        mine = sorted((r.q, r.value) for r in rows if r.feature == feat)
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        for q, v in mine:
            assert _rank_ok(vals, v, q, len(vals))
