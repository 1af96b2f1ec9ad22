"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over a window of words that ignores some positions.  Windows of
test items and of documents that agree at the mask's other positions meet in an equality
join, also when a word in between was changed.  Texts shorter than a mask meet windows of
their own length that agree in all words.  Around each hit the two texts are then
compared word by word, and substitutions are tolerated as long as matches prevail.  Each
hit is followed to the end of the passage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.bloom import BlockedBloomFilter
from bizlens.session import write_result

#: Windows of ten words, of which seven count; no two masks ignore the same places.
MASKS = ("1101100111", "1011011011", "1110111001")
#: Of equal windows that lie closer than so many words, one stands for all.
STRETCH = 16
#: The largest Bloom filter; it holds the seeds of about three million words of test items well.
FILTER_BYTES = 16 << 20
#: Matching words that outweigh one substitution.
MATCHES_PER_SUBSTITUTION = 4


def _words(text: Column) -> Column:
    """The lower-cased runs of letters and digits, each as a 64-bit hash."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(words: Column, at: Column, mask: str, number: int) -> Column:
    """The hash of one window under a mask; null if the window passes the text's end."""
    picked = [F.get(words, at + i) for i, counts in enumerate(mask) if counts == "1"]
    inside = F.get(words, at + len(mask) - 1)
    return F.when(inside.isNotNull(), F.xxhash64(F.lit(number), *picked))


def _context(words: Column, at: Column, reach: Column) -> tuple[Column, Column]:
    """Up to ``reach`` words from a position on, and as many before it, nearest first."""
    length = F.least(at, reach)
    return (
        F.slice(words, at + 1, reach),
        F.reverse(F.slice(words, at - length + 1, length)),
    )


def _windows(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """A row for each word of each text and each mask: key, size, at, mask and the seed hash.

    The outer form keeps Spark from splitting each text again to see whether it has words.
    """
    words = texts.select(F.xxhash64("text").alias("key"), _words(F.col("text")).alias("words"))
    each = words.select("key", "words", F.posexplode_outer("words").alias("at", "word"))
    seeds = F.array(*[_seed(F.col("words"), F.col("at"), m, i) for i, m in enumerate(masks)])
    return each.select("key", F.size("words").alias("size"), "at", F.posexplode(seeds).alias("mask", "seed"))


def _one_per_stretch(windows: DataFrame) -> DataFrame:
    """The first of equal seeds in each stretch of ``STRETCH`` words of a text: key, seed and at.

    Copies of a text count once, and a word repeated on and on gives few windows.
    """
    stretch = F.floor(F.col("at") / STRETCH)
    return windows.groupBy("key", "seed", stretch.alias("stretch")).agg(F.min("at").alias("at")).drop("stretch")


def _extent(a: Column | str, b: Column | str) -> Column:
    """Matching words of the best run that starts two aligned word lists."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    start = F.struct(*[F.lit(0).alias(n) for n in ("score", "matches", "best", "length")])

    def step(run: Column, equal: Column) -> Column:
        score = run["score"] + F.when(equal, 1).otherwise(-MATCHES_PER_SUBSTITUTION)
        matches = run["matches"] + F.when(equal, 1).otherwise(0)
        better = score > run["best"]
        return F.struct(
            score.alias("score"), matches.alias("matches"),
            F.when(better, score).otherwise(run["best"]).alias("best"),
            F.when(better, matches).otherwise(run["length"]).alias("length"))

    return F.aggregate(same, start, step, lambda run: run["length"])


def _passages(hits: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_text, item_text, item_size and matching_words of the longest passage around their hits.

    ``hits`` has doc_text and item_text, the hashes of two texts, and doc_at and item_at.
    Neighbouring hits of one alignment lie in the same passage, so the first stands for all.
    """
    aligned = Window.partitionBy("doc_text", "item_text", F.col("doc_at") - F.col("item_at")).orderBy("doc_at")
    first = hits.select("doc_text", "item_text", "doc_at", "item_at").distinct().withColumn(
        "last", F.lag("doc_at").over(aligned)).where("last IS NULL OR last < doc_at - 1")

    def words_of(texts: DataFrame, key: str, name: str) -> DataFrame:
        # The filter leaves few texts to shuffle; copies of one are merged before that.
        met = BlockedBloomFilter.of(hits.select(key).distinct(), key).may_contain(F.col(key))
        keyed = texts.select(F.xxhash64("text").alias(key), "text").where(met)
        return keyed.dropDuplicates([key]).select(key, _words(F.col("text")).alias(name))

    both = first.join(words_of(items, "item_text", "item_words"), "item_text").join(
        words_of(docs, "doc_text", "doc_words"), "doc_text")
    reach = F.size("item_words")
    doc_after, doc_before = _context(F.col("doc_words"), F.col("doc_at"), reach)
    item_after, item_before = _context(F.col("item_words"), F.col("item_at"), reach)
    return both.select(
        "doc_text", "item_text", reach.alias("item_size"),
        (_extent(doc_after, item_after) + _extent(doc_before, item_before)).alias("matching_words"),
    ).groupBy("doc_text", "item_text", "item_size").agg(F.max("matching_words").alias("matching_words"))


def find_overlaps(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", min_words: int = 13,
                  masks: Sequence[str] = MASKS) -> DataFrame:
    """Documents that hold a passage of a test item.

    ``tests`` has item_id and text.  Returns doc_id, item_id and matching_words, the length
    of the longest common passage without its substituted words, for each pair with at
    least ``min_words``.  Items shorter than that ask for all their words but one, and items
    shorter than a mask for all of them in a row, so an item of one word is found wherever
    that word is.  Case and punctuation do not count.  Null and empty
    texts match nothing, and an empty ``tests`` finds nothing; repeated rows give one pair.
    Other columns are ignored.

    A Bloom filter of the test items' seeds, of bounded size, discards nearly all windows
    of the documents before any shuffle, and only seeds and positions are joined.  Whole
    texts move only where a seed was met.
    """
    tests = tests.select("item_id", "text", F.xxhash64("text").alias("item_text"))
    shortest, size = min(map(len, masks)), F.col("size")
    lengths = [n for n, in tests.select(F.size(_words(F.col("text")))).distinct().collect() if n and n < shortest]
    spaced, masks = len(masks), [*masks, *("1" * n for n in lengths)]
    mask_length = F.get(F.array(*[F.lit(len(m)) for m in masks]), F.col("mask"))
    items = _windows(tests, masks).where((F.col("mask") < spaced) | (size == mask_length))
    wanted = write_result(
        _one_per_stretch(items.where("seed IS NOT NULL")).select(
            F.col("key").alias("item_text"), F.col("at").alias("item_at"), "seed"), "decontaminate", "seeds")
    bloom = BlockedBloomFilter.of(wanted, "seed", max_bytes=FILTER_BYTES)
    source = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("doc_text"))
    hits = _one_per_stretch(_windows(source, masks).where(bloom.may_contain(F.col("seed")))).select(
        F.col("key").alias("doc_text"), F.col("at").alias("doc_at"), "seed")
    met = write_result(hits.join(wanted, "seed").drop("seed"), "decontaminate", "met")
    words = F.col("item_size")
    needed = F.least(F.lit(min_words), F.when(words < shortest, words).otherwise(words - 1))
    found = write_result(
        _passages(met, source, tests).where(F.col("matching_words") >= needed), "decontaminate", "passages")
    return found.join(source.select("doc_id", "doc_text"), "doc_text").join(
        tests.select("item_id", "item_text"), "item_text").groupBy("doc_id", "item_id").agg(
        F.max("matching_words").alias("matching_words"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text_column: str = "text",
                      min_words: int = 13, min_item_words: int = 6) -> DataFrame:
    """The documents that hold no passage of a test item.

    Items of fewer than ``min_item_words`` words are left out: "Yes" may be an answer of a
    test, but a text that says so has not leaked it.  Texts are judged, not ids, so repeated
    or null ids do no harm.
    """
    long_enough = tests.where(F.size(_words(F.col("text"))) >= min_item_words)
    keyed = docs.select(F.xxhash64(text_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = write_result(
        find_overlaps(keyed, long_enough, min_words=min_words)
        .select(F.col("doc_id").alias("contaminated_text")).distinct(),
        "decontaminate", "contaminated")
    return docs.join(
        found, F.xxhash64(docs[text_column]) == found["contaminated_text"], "left_anti")
