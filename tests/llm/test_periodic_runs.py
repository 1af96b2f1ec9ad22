import hashlib
import random

from pyspark.sql import functions as F

from bizlens.llm.periodic_runs import collapse, collapse_runs, find_runs, run_digests


def plain_runs(words):
    """All runs, by comparing each word with the one a period before, for every period."""
    found = {}
    n = len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, min(end, n) - start), period)  # the smallest comes first
            start = max(end - period + 1, start + 1)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_comparison_at_every_period():
    rng = random.Random(11)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice([b"a", b"b", b"c"][:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 14))]
            words += part * rng.choice([1, 1, 2, 3, 5, 12]) + part[:rng.randrange(len(part))]
        assert find_runs(words) == plain_runs(words), words


def test_long_texts_and_collapsing():
    assert find_runs([b"x"] * 300_000) == [(0, 300_000, 1)]
    words = [b"start", *[b"%d" % i for i in range(50_000)] * 3, b"end"]
    assert find_runs(words) == [(1, 150_000, 50_000)]
    assert collapse(words, find_runs(words)) == b" ".join([*words[:50_001], b"end"])


def test_summary_of_odd_documents(spark):
    rows = [(1, "go on " * 12), (1, "go on " * 12), (2, None), (3, ""), (None, " \t\n"), (4, "é x " * 9 + "y " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = run_digests(collapse_runs(docs)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    assert tuple(found[1])[1:6] == (1, 0, 24, 2, 12_000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,24,2\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"go on").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    for i in (2, 3, None):
        assert tuple(found[i])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(found[4])[1:6] == (1, 18, 30, 1, 30_000)
    assert run_digests(collapse_runs(docs.limit(0))).count() == 0
