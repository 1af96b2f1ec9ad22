"""Properties: partition-independence, idempotence and one-hot block sums."""

from hypothesis import given, settings
from hypothesis import strategies as st

from bizlens.operators.cleaning import first_row_per_key
from bizlens.plans.cohort import ENCODED_COLUMNS
from bizlens.plans.encoding import attribute_levels_job, entity_features_job

_text = st.one_of(st.none(), st.sampled_from(["TRUE", "FALSE", "true", " TRUE", "", "é", "b"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", None]), _text, _text), min_size=1, max_size=40),
       st.integers(1, 6))
def test_first_row_per_key_is_stable(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, a string, b string")
    once = first_row_per_key(df.where("k IS NOT NULL"), "k")
    again = first_row_per_key(df.repartition(parts).where("k IS NOT NULL"), "k")
    twice = first_row_per_key(once, "k")
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in twice.collect())

    def order(v):
        return (v is None, v or "")

    for k, a, b in got:
        candidates = [(x, y) for kk, x, y in rows if kk == k]
        assert (a, b) == min(candidates, key=lambda t: (order(t[0]), order(t[1])))


def test_each_one_hot_block_sums_to_one(spark, odd):
    from bizlens.operators.encoding import storable_names

    wide = entity_features_job(spark, odd)
    levels = attribute_levels_job(spark, odd).orderBy("attribute", "position").collect()
    ordered = [r for c in ENCODED_COLUMNS for r in levels if r.attribute == c]
    names = storable_names([f"{r.attribute}_{r.level}" for r in ordered])
    assert wide.columns[2:] == names
    blocks = {c: [n for n, r in zip(names, ordered) if r.attribute == c] for c in ENCODED_COLUMNS}
    for row in wide.collect():
        for c, cols in blocks.items():
            assert sum(row[x] for x in cols) == 1, (row.business_id, c)
