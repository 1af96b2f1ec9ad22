import random

from pyspark.sql import functions as F

from bizlens.llm.sharding import minimax_cuts, shard_documents


def plain_capacity(sizes, shards):
    """The smallest capacity, by trying all of them."""
    capacity = max(sizes)
    while True:
        used, free = 1, capacity
        for size in sizes:
            if size > free:
                used, free = used + 1, capacity
            free -= size
        if used <= shards:
            return capacity
        capacity += 1


def test_cuts_are_the_best_whatever_the_detail(spark):
    rng = random.Random(4)
    for shards, detail in ((3, 2), (7, 5), (40, 3)):
        sizes = [rng.choice([1, 5, 16, 90, rng.randrange(1, 700)]) for _ in range(300)]
        ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
        groups = spark.createDataFrame([(e,) for e in ends], "end long")
        cuts = minimax_cuts(groups, ends[-1], shards, detail)
        assert set(cuts) <= set(ends) and cuts[-1] == ends[-1] and len(cuts) == shards
        widest = max(b - a for a, b in zip([0, *cuts], cuts, strict=False))
        assert widest == plain_capacity(sizes, shards)


def check_shards(docs, shards):
    rows = shard_documents(docs, shards).collect()
    assert len(rows) == docs.count()
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r)
    assert all(0 <= shard < shards for shard in held)
    for members in held.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    texts = {}
    for r in rows:
        texts.setdefault(r.document.text or "", set()).add(r.shard)
    assert all(len(found) == 1 for found in texts.values())
    return {s: sum(len((r.document.text or "").encode()) + 16 for r in m) for s, m in held.items()}


def test_shards_are_even_although_one_text_fills_a_third(spark):
    rng = random.Random(8)
    rows = [(i, f"{i} " + "é" * rng.randrange(80)) for i in range(2000)] + [(5000 + i, "the same text " * 4) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    sizes = check_shards(docs, 9)
    largest = max(sizes, key=sizes.get)
    others = [size for shard, size in sizes.items() if shard != largest]
    assert len(others) == 8 and max(others) < 1.1 * min(others)


def test_odd_rows_get_a_slot(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "x " * 300_000), (3, "a"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_shards(docs, 40)
    check_shards(docs, 1)
    assert shard_documents(docs.limit(0), 5).count() == 0
