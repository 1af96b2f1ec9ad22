import base64
import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from bizlens.llm import ngram_lm
from bizlens.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents
from bizlens.llm.decontaminate import MASKS, _one_per_stretch, _windows, drop_contaminated, find_overlaps
from bizlens.llm.jobs import rank_file, table, token_ids_job
from bizlens.llm.ngram_lm import LEVEL_COUNTS, PAIR_WEIGHT, NgramFilter, score_texts
from bizlens.llm.quality_rules import fit_rules, keep_above, score_quality

ODD_TEXTS = [
    None, "", " ", "a\u0085b  c\xa0 d   e", "x\x1c\x1d y", "​ 　 q", "é́  \r\n\t z", "<|endoftext|> hi",
    "𝟘𝟙²½Ⅷ", "﻿", "a" * 5000, "don't Don'T 'S''s", "é è  ê\xa0 b \xa0 ß ", "trail   ", "\n\n a\n\n", "日本 語　テ",
    "🙂 word, word: " * 9000]


def test_token_ids_equal_those_of_tiktoken_and_decode_back(spark):
    with open(rank_file(), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    want = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs, rank_file()), rank_file()).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.frombuffer(got[i].token_ids, "<u4")
        assert ids.tolist() == want.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
        starts = np.frombuffer(got[i].char_starts, "<u4")
        for at, start in enumerate(starts[:200].tolist()):
            before = want.decode_bytes(ids[:at].tolist())
            whole = len(before.decode("utf-8", "ignore"))
            assert start == whole, (text, at)
    assert encode_documents(docs.limit(0), rank_file()).count() == 0


def test_token_fingerprints_cover_the_offsets(spark, sf0001):
    with open(rank_file(), "rb") as file:
        coder = ByteBpe(file.read())
    got = {r.doc_id: r.char_starts_sha256 for r in token_ids_job(spark, sf0001).collect()}
    for row in table(spark, sf0001, "documents").limit(20).collect():
        starts, at = [], 0
        for token in coder.encode(pa.array([row.text or ""]))[0]:
            starts.append(len((row.text or "").encode()[:at].decode("utf-8", "ignore")))
            at += len(coder.decode(np.array([token])))
        assert got[row.doc_id] == hashlib.sha256(np.array(starts, "<u4").tobytes()).hexdigest()


def test_a_run_of_tokens_may_split_a_character():
    with open(rank_file(), "rb") as file:
        coder = ByteBpe(file.read())
    ids = coder.encode(pa.array(["🙂🙃"]))[0]
    assert b"".join(coder.decode(ids[i:i + 1]) for i in range(len(ids))) == "🙂🙃".encode()


def test_language_model_base_score_is_exact(spark):
    rng = random.Random(2)
    vocabulary = [f"W{int(rng.paretovariate(0.6))}" for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(60)]
    texts += [None, "", "\x0b W1\nw1\tÉ é ", texts[0], "unseen words", "w1 " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    training = F.col("doc_id") % 3 != 2
    words = {i: "".join(c.lower() if c.isascii() else c for c in t or "").split() + ["\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if i % 3 != 2 for w in own)
    total, n = sum(counts.values()) + len(counts) + 1, sum(counts.values())
    for head in (5, 200_000):  # with and without words that are joined
        got = {r.doc_id: r for r in score_texts(docs, training, head_words=head).collect()}
        for i, own in words.items():
            base = sum(math.log10((counts[w] + 1) / total) for w in own)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n)
            assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
            assert got[i].score < 0
    seen = sum(got[i].score for i in got if i % 3 != 2)
    assert seen > sum(got[i].base_score for i in got if i % 3 != 2)
    assert score_texts(docs.limit(0), training).count() == 0
    assert score_texts(docs, F.lit(False)).where("n_known = 0").count() == len(texts)


def test_ngram_filters_of_any_size_read_counts_equally_well():
    rng = np.random.default_rng(1)
    for size in (10_000, 1_000_000):
        hashes = rng.integers(0, 2**64, 2 * size, np.uint64)
        counts = rng.integers(1, 2000, size)
        grams = NgramFilter.of(hashes[:size], counts)
        levels = grams.levels(hashes[:size])
        assert (levels >= np.frexp(counts)[1]).all()
        assert (levels > np.frexp(counts)[1]).mean() < 0.02
        assert (grams.levels(hashes[size:]) > 0).mean() < 0.02


def test_language_model_score_follows_the_counts_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "_GROUP_BYTES", 20_000)
    monkeypatch.setattr(ngram_lm, "_SEGMENT_BYTES", 5_000)
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 50_000}" for _ in range(100)) for _ in range(500)]
    words = [["\n", *t.split(), "\n"] for t in texts]
    learned = [w for i, w in enumerate(words) if i % 4]
    ones = Counter(x for w in learned for x in w[1:])
    pairs = Counter(p for w in learned for p in itertools.pairwise(w))
    total = sum(ones.values()) + len(ones) + 1

    def score(own):
        for a, b in itertools.pairwise(own):
            before, one, two = (LEVEL_COUNTS[n.bit_length()] for n in (ones[a], ones[b], pairs[a, b]))
            alone = (one + 1) / total
            yield math.log10(PAIR_WEIGHT * min(two, one, before) / before + (1 - PAIR_WEIGHT) * alone if before else alone)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    off = [abs(got[i] / sum(score(own)) - 1) for i, own in enumerate(words)]
    assert max(off) < 0.1 and sum(off) / len(off) < 0.01


def test_leaks_are_found_despite_substitutions(spark):
    rng = random.Random(4)
    vocabulary = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(3000)]
    items = [rng.choices(vocabulary, k=k) for k in (14, 30, 60, 200)]
    docs, leaks = [], set()
    for i in range(80):
        text = rng.choices(vocabulary, k=150)
        if i % 4 == 0:
            item = i // 4 % 4
            passage = list(items[item])
            if i % 8 == 0 and item:
                for at in range(7, len(passage), 11):
                    passage[at] = "changed"
            text[50:50] = passage
            leaks.add((i, item))
        docs.append((i, ", ".join(text).upper()))
    docs += [(100, None), (101, ""), (102, " ".join(items[1][:12])), (None, " ".join(items[2])), (103, "x " * 50_000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, ""), (11, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_overlaps(table, tests).collect()}
    assert found == leaks | {(None, 2)}
    kept = [r.doc_id for r in drop_contaminated(table, tests).collect()]
    assert sorted(kept) == sorted({d for d, _ in docs if d is not None} - {d for d, _ in leaks})
    assert find_overlaps(table, tests.limit(0)).count() == find_overlaps(table.limit(0), tests).count() == 0


def test_long_passages_are_measured_to_their_end(spark):
    item = [f"w{i}" for i in range(400)]
    changed = ["other" if i % 40 == 20 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame(
        [(1, " ".join(["before", *item, "after"])), (2, " ".join(changed)), (3, " ".join(item[100:250])), (4, " ".join(item[:90]))],
        "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {tuple(r) for r in find_overlaps(docs, tests).collect()} == {(1, 7, 400), (2, 7, 390), (3, 7, 150), (4, 7, 90)}
    assert {r.doc_id for r in find_overlaps(docs, tests, min_words=120).collect()} == {1, 2, 3}


def test_short_items_are_found_when_copied_whole(spark):
    docs = spark.createDataFrame([
        (1, "He asked: what is the capital of Peru? Nobody knew."), (2, "What is the capital city of Peru?"),
        (3, "The capital of Peru"), (4, "one two three four five six seven eight nine"), (5, "Lima"), (6, "")],
        "doc_id long, text string")
    tests = spark.createDataFrame([
        (1, "What is the capital of Peru?"), (2, "one two three four five six seven eight nine"), (3, "lima!"),
        (4, "one two three four five six seven eight nine ten"), (5, "?")], "item_id long, text string")
    found = {tuple(r) for r in find_overlaps(docs, tests).collect()}
    assert found == {(1, 1, 6), (4, 2, 9), (5, 3, 1)}
    # The item of one word is reported, but no reason to drop a document.
    assert {r.doc_id for r in drop_contaminated(docs, tests).collect()} == {2, 3, 5, 6}


def test_long_runs_of_one_word_meet_in_few_places(spark):
    docs = spark.createDataFrame([(1, "yes " * 4000 + "that is all"), (2, "yes " * 9)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "Yes " * 600), (2, "Yes")], "item_id long, text string")
    assert {tuple(r) for r in find_overlaps(docs, tests).collect()} == {(1, 1, 600), (1, 2, 1), (2, 2, 1)}
    assert _one_per_stretch(_windows(docs, MASKS).where("seed IS NOT NULL")).count() < 3 * 4000 / 10
    assert {r.doc_id for r in drop_contaminated(docs, tests).collect()} == {2}


def test_overlaps_match_a_search_for_common_passages(spark):
    rng = random.Random(13)
    words = [f"w{i}" for i in range(60)]
    docs = [[rng.choice(words) for _ in range(rng.randrange(1, 120))] for _ in range(60)]
    items = [[rng.choice(words) for _ in range(rng.randrange(14, 40))] for _ in range(12)]
    for doc in docs[::2]:
        item = rng.choice(items)
        start = rng.randrange(len(item) - 8)
        at = rng.randrange(len(doc))
        doc[at:at] = item[start:start + rng.randrange(8, 30)]

    def longest(a, b):
        best = 0
        for shift in range(-len(b), len(a)):
            run = 0
            for i in range(max(shift, 0), min(len(a), len(b) + shift)):
                run = run + 1 if a[i] == b[i - shift] else 0
                best = max(best, run)
        return best

    def rows(texts):
        return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")

    # A passage without substitutions; those found beyond that join two passages over one.
    got = {(r.doc_id, r.item_id): r.matching_words for r in find_overlaps(
        rows(docs).withColumnRenamed("id", "doc_id"), rows(items).withColumnRenamed("id", "item_id")).collect()}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            length = longest(doc, item)
            if length >= 13 or (i, j) in got:
                assert got[i, j] >= max(length, 13), (i, j)


def test_quality_rules_separate_held_out_texts(spark):
    rng = random.Random(6)

    def text(good):
        words = [f"word{rng.randrange(500)}" for _ in range(rng.randrange(20, 200))]
        return ". ".join(words) if good else " ".join(w + "$$#" for w in words)

    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("digits", F.lit("clash"))
    model = fit_rules(docs.where("doc_id < 300").withColumn("label", F.col("good").cast("int")), trees=5)
    assert model.weights
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == good for i, _, good in rows if i >= 300)
    kept = keep_above(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd.limit(0), model).count() == 0


def test_quality_rules_without_two_labels_give_the_share(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", None)], "text string, label int")
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert math.isclose(score_quality(docs, fit_rules(rows)).first().score, 0.75)
    assert math.isclose(score_quality(docs, fit_rules(rows.limit(0))).first().score, 0.5)
