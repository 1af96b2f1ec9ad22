import itertools
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.llm.line_dedup import clean_pages, drop_boilerplate_lines
from bizlens.llm.simhash import keep_one_of_each, linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in prints}


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"W{rng.randrange(10**6)}" for _ in range(300)]
    docs = {}
    for i in range(0, 120, 4):
        text = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        for j in range(4):  # copies, some with a word changed
            changed = list(text)
            if j > 1:
                changed[rng.randrange(len(changed))] = "other"
            docs[i + j] = " ".join(changed)
    docs |= {200: None, 201: "", 202: " \n\t", 203: "Éa é", 204: "x " * 60_000}
    table = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in near_duplicates(table).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = plain_components(prints)
    assert {i: r.component_id for i, r in got.items()} == want
    kept = {r.doc_id for r in keep_one_of_each(table).collect()}
    assert kept == set(want.values())


def test_all_pairs_within_four_bits_are_linked(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        p = rng.getrandbits(64)
        prints |= {p} | {p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 3, 4, 5)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {(r.a, r.b) for r in linked_fingerprints(table).collect()}
    want = {
        (a, b) for a, b in itertools.combinations(sorted(signed), 2)
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert got == want


def test_fingerprint_variants_are_not_broadcast(spark, capsys):
    linked_fingerprints(spark.range(9).select(F.col("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_are_not_broadcast(spark, capsys):
    near_duplicates(spark.range(9).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_tables(spark):
    table = spark.createDataFrame(
        [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "only here")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r)[::2] for r in near_duplicates(table).collect())))
    assert got == sorted(map(str, [(7, 7), (7, 7), (None, 7), (None, None)]))
    assert near_duplicates(table.limit(0)).count() == 0
    assert keep_one_of_each(table).count() == 4


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(table, "test").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_lines_go_where_a_site_repeats_them(spark):
    rows = [(i, "a", f"Menu\nstory {i}\n\n  Menu  ") for i in range(20)]
    rows += [(20 + i, "b", f"story {i}" + ("\nMenu" if i == 0 else "")) for i in range(20)]
    rows += [(50, "b", "copied page\nof two lines")] * 10  # one page, stored often
    rows += [(60, None, "Menu"), (61, "a", None), (62, "a", ""), (63, "a", "Menu")]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("site", F.lit(1)).withColumn("line_dedup", F.lit(2)).withColumn("page", F.lit(3))
    got = drop_boilerplate_lines(pages)
    assert got.columns == pages.columns
    found = {r.doc_id: r for r in got.collect()}
    assert found[3].text == "story 3\n"
    counts = {r.page.doc_id: (r.n_lines, r.n_dropped) for r in clean_pages(pages).collect()}
    assert (counts[3], counts[60], counts[61], counts[62], counts[63]) == ((4, 2), (1, 0), (0, 0), (1, 0), (1, 1))
    assert found[20].text == "story 0\nMenu"
    assert found[50].text == "copied page\nof two lines"
    assert [found[i].text for i in (60, 61, 62, 63)] == ["Menu", None, "", ""]
    assert got.count() == len(rows)
    assert drop_boilerplate_lines(pages.limit(0)).count() == 0


def test_a_footer_of_one_section_goes_and_prose_stays(spark):
    rows = []
    for i in range(2000):
        lines = [f"story {i}", f"shared by two: {i // 2}"]
        lines += ["Thank you."] * (i % 200 == 0)  # on 10 pages, half a percent
        lines += ["All rights reserved."] * (i % 20 == 0)  # on 5% of the pages
        rows.append((i, "large", "\n".join(lines)))
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(pages).collect()}
    assert got == {i: text.replace("\nAll rights reserved.", "") for i, _, text in rows}


def test_cleaned_pages_match_a_count_of_every_line(spark):
    rng = random.Random(21)
    common = [f"this line is rather common {i}" for i in range(30)] + ["And.", "To the top"]
    rows = []
    for i in range(400):
        lines = [rng.choice(common) if rng.random() < .3 else f"some words of page {i} {j}" for j in range(rng.randrange(1, 9))]
        rows.append((i, f"site {rng.randrange(3)}", "\n".join(["Home", *lines, " Imprint "])))
    rows += [(1000, "site 0", "long page\n" * 30_000)]

    def keys(text):
        lines = text.split("\n")
        for at, line in enumerate(lines):
            place = at if 2 * at < len(lines) else at - len(lines)
            yield line.strip(), place if len(line.split()) < 4 else None

    held, sites = Counter(), Counter()
    for _, site, text in rows:
        sites[site] += 1
        held.update((site, key) for key in set(keys(text)))
    want = {}
    for i, site, text in rows:
        kept = [line for line, key in zip(text.split("\n"), keys(text), strict=True)
                if not line.strip() or held[site, key] < 5 or held[site, key] / sites[site] <= .04]
        want[i] = "\n".join(kept)
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(pages, max_ratio=.04).collect()}
    assert got == want
    assert not any("Home" in text or "Imprint" in text for text in got.values())
    assert sum("And." in text for text in got.values()) > 20
