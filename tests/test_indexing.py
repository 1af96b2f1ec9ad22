"""Range-parallel numbering and running sums against a brute-force order."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from bizlens.operators import indexing


def test_ordinal_index_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:05d}", rnd.choice([0.0, 12.5, 50.0, 100.0]), rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, pct double, n long").repartition(7)
    got = indexing.ordinal_index(df, [("pct", False), ("k", True)], name="rank", ranges=8)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.k, r.rank) for r in got.orderBy("rank").collect()] == [(r[0], i + 1) for i, r in enumerate(want)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 3)), min_size=1, max_size=300))
def test_running_totals_match_cumsum(spark, values):
    rows = [(i, s, c) for i, (s, c) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, s long, c long").repartition(3)
    got, totals = indexing.running_totals(df, [("s", False), ("id", True)], ["c"], ranges=4)
    assert totals == {"c": sum(r[2] for r in rows)}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum, want = 0, {}
    for r in order:
        cum += r[2]
        want[r[0]] = cum
    assert {r.id: r.c_cum for r in got.collect()} == want


def test_index_does_not_depend_on_partitioning(spark, sf001):
    from bizlens.plans.encoding import row_index_job

    a = {r.business_id: r.row_index for r in row_index_job(spark, sf001).collect()}
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)
