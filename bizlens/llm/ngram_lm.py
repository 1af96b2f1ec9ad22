"""Scoring texts with an n-gram language model held in Bloom filters.

The counts of words and word pairs are quantised on a logarithmic scale.  An n-gram of
level L is entered in a filter L times, once with each number from 1 to L; its count is
read back by asking for 1, 2, 3 ... until an answer is no.

The n-grams are divided into segments by their hashes, each with a filter as large as its
entries ask for, so counts are read equally well whatever the size of the corpus.  No task
needs the whole model: texts are taken in groups, each group sends its distinct n-grams to
their segments, and the levels come back to the group.

Exact word counts, which the baseline score needs, take another way: those of the most
frequent words go to the workers, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.session import write_result

#: The token that ends every text.  Words hold no white space, so none equals it.
END = "\n"
#: Counts double from one level to the next.
MAX_LEVEL = 48
#: The count that stands for each level: one for the first, else the middle of its range.
LEVEL_COUNTS = np.array([0, 1] + [1.5 * 2 ** (i - 1) - 0.5 for i in range(2, MAX_LEVEL + 1)])
PROBES = 3
#: With this many bits for each entry, an answer is wrongly yes in about 1% of cases.
BITS_PER_ENTRY = 12
#: Weight of word pairs against single words.
PAIR_WEIGHT = 0.4

_SLICE_BYTES = 8 << 20
#: Text that is scored at a time, and text whose n-grams make up a segment.
_GROUP_BYTES = 4 << 20
_SEGMENT_BYTES = 16 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of some texts, one text after another."""

    words: pa.StringArray  #: distinct tokens, the end first
    codes: np.ndarray  #: the place of each token in ``words``
    text: np.ndarray  #: the number of the text that each token is in


def tokenize(texts: pa.Array) -> Tokens:
    """Words are runs of anything but ASCII white space, A-Z lower-cased; then one end."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(lowered)
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    full = pc.not_equal(words, "")
    words, owner = words.filter(full), owner[full.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    place = np.arange(len(owner)) + owner
    codes = np.zeros(len(owner) + len(texts), np.int64)
    text = np.zeros(len(codes), np.int64)
    codes[place] = coded.indices.to_numpy() + 1
    text[place] = owner
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1) - 1
    text[ends] = np.arange(len(texts))
    return Tokens(pa.concat_arrays([pa.array([END]), coded.dictionary.cast(pa.string())]), codes, text)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as digits of a number, then mixed."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64) + np.uint64(1)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, _ODD))
    return _mix(np.add.reduceat(data * powers[place], offsets[:-1] - offsets[0]))


def ngram_hashes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the hash of the word and of the pair with the one before it.

    The first word of a text follows an end.
    """
    single = word_hashes(tokens.words)[tokens.codes]
    before = np.concatenate((single[:1], single[:-1]))
    first = np.concatenate(([True], tokens.text[1:] != tokens.text[:-1]))
    before[first] = word_hashes(pa.array([END]))[0]
    return single, _mix(before * _ODD + single)


def _text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, whole texts each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + size, "right")))
        yield batch.slice(start, end - start)
        start = end


class NgramFilter(NamedTuple):
    """A log-frequency Bloom filter."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> NgramFilter:
        """Enter distinct n-grams with their counts, which are at least one."""
        levels = np.minimum(np.frexp(counts)[1], MAX_LEVEL)
        bits = np.zeros(max(64, BITS_PER_ENTRY * int(levels.sum())), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in _places(hashes[levels >= level], level, len(bits)):
                bits[place] = True
        return cls(bits)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The quantised count of each n-gram, 0 for those not in the filter."""
        found, alive = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for level in range(1, MAX_LEVEL + 1):
            hit = np.ones(len(alive), bool)
            for place in _places(hashes[alive], level, len(self.bits)):
                hit &= self.bits[place]
            alive = alive[hit]
            if not len(alive):
                break
            found[alive] = level
        return found


def _places(hashes: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits, among ``size``, of n-grams entered with a level."""
    mixed = _mix(hashes + np.uint64(level * int(_ODD) % 2**64))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield ((mixed + np.uint64(i) * step) % np.uint64(size)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """word and n for every distinct token of the column ``text``, ends included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _text_slices(batch, 0, _SLICE_BYTES):
                tokens = tokenize(part.column(0))
                n = np.bincount(tokens.codes, minlength=len(tokens.words))
                yield pa.RecordBatch.from_arrays([tokens.words, pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _distinct_ngrams(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all words and pairs; the place of each token's word, then pair, in them."""
    return np.unique(np.concatenate(ngram_hashes(tokens)), return_inverse=True)


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes, highest bytes first: those repeat, so they take little room when compressed."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def ngram_levels(groups: DataFrame, segment_bits: int) -> DataFrame:
    """The levels of the distinct n-grams of each group of texts: group, segment and levels.

    ``groups`` has group, text and training, which says whether to learn from a text.  The
    first ``segment_bits`` bits of a hash are its segment, so the levels of a group's
    segments, one after another, are in the order of its sorted hashes.
    """

    def ask(texts: pa.Table) -> pa.Table:
        tokens = tokenize(texts["text"].combine_chunks())
        hashes, back = _distinct_ngrams(tokens)
        learned = texts["training"].to_numpy()[tokens.text]
        counts = np.bincount(back, np.concatenate((learned, learned)), len(hashes)).astype(np.uint32)
        own, starts = np.unique(hashes >> np.uint64(64 - segment_bits), return_index=True)
        spans = list(zip(starts, [*starts[1:], len(hashes)], strict=True))
        return pa.table({
            "group": pa.repeat(texts["group"][0], len(own)), "segment": own.astype(np.int32),
            "hashes": pa.array([_pack(hashes[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        asked = [_unpack(x) for x in rows["hashes"].to_pylist()]
        hashes, back = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(back, np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32), len(hashes))
        levels = NgramFilter.of(hashes[counts > 0], counts[counts > 0]).levels(hashes)[back]
        ends = np.cumsum([len(x) for x in asked])
        return pa.table({
            "group": rows["group"], "segment": rows["segment"],
            "levels": pa.array([x.tobytes() for x in np.split(levels, ends[:-1])], pa.binary())})

    asked = groups.groupBy("group").applyInArrow(ask, "group long, segment int, hashes binary, counts binary")
    return asked.groupBy("segment").applyInArrow(answer, "group long, segment int, levels binary")


def _frequent_words(counts: DataFrame, most: int) -> dict[str, int]:
    """The counts of the most frequent words, ``most`` of them or somewhat fewer.

    A histogram of counts, eight steps to a doubling, gives the count from which on words
    are taken, so that no task and not the driver has to sort all words.
    """
    step = F.floor(F.log2("n") * 8)
    least, taken = None, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    if least is None:
        return {}
    return {r["word"]: r["n"] for r in counts.where(step >= least).toLocalIterator()}


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                head_words: int = 200_000) -> DataFrame:
    """The log10 probability of every whole text under a model of the training texts.

    ``training`` says which rows to learn from.  Returns doc_id, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score and score.  The base score adds
    log10((c + 1) / (N + V + 1)) over the tokens, from exact counts; the score mixes word
    pairs and words by the counts that the filter gives.

    Null and empty texts consist of an end.  Repeated rows each come back, and count as often
    in training.  Without training texts every token is unknown.  Other columns are ignored.
    """
    source = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"))
    learned = source.where("training")
    counts = write_result(count_words(learned), "ngram_lm", "words")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_words(counts, head_words))
    total = n_tokens + n_words + 1

    n_bytes = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Ids take part, so that the copies of a text do not all meet in one group.
    groups = source.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bytes // _GROUP_BYTES + 1)).alias("group"),
        "doc_id", F.xxhash64("text").alias("text_key"), "text", "training")
    levels = ngram_levels(groups, max(4, (n_bytes // _SEGMENT_BYTES).bit_length()))

    def run(texts: pa.Table, levels: pa.Table) -> pa.Table:
        found = b"".join(levels.sort_by("segment")["levels"].to_pylist())
        return _score(texts, frequent.value, np.frombuffer(found, np.uint8), total)

    id_type = source.schema["doc_id"].dataType.simpleString()
    scored = write_result(
        groups.groupBy("group").cogroup(levels.groupBy("group")).applyInArrow(
            run, f"doc_id {id_type}, text_key long, n_tokens long, n_known long, base_score double, "
                 "score double, rare array<string>, rare_n array<long>"),
        "ngram_lm", "scored")
    # The words that were not sent to the workers.  Copies of a text share a sum, so it is
    # divided by their number, which is how often its first rare word comes.
    rare = scored.select("text_key", F.posexplode(F.arrays_zip("rare", "rare_n")).alias("at", "r")).select(
        "text_key", (F.col("at") == 0).cast("long").alias("copy"),
        F.col("r.rare").alias("word"), F.col("r.rare_n").alias("times"))
    log_share = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total)))
    joined = rare.join(counts, "word", "left").groupBy("text_key").agg(
        F.sum("copy").alias("copies"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * log_share).alias("score_sum"),
    ).select(
        "text_key", (F.col("known") / F.col("copies")).cast("long").alias("rare_known"),
        (F.col("score_sum") / F.col("copies")).alias("rare_score"))
    return scored.join(joined, "text_key", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score")


def _score(texts: pa.Table, frequent: dict[str, int], levels: np.ndarray, total: int) -> pa.Table:
    """Score a group of texts; ``levels`` are those of its distinct n-grams, in order."""
    rows = texts.num_rows
    tokens = tokenize(texts["text"].combine_chunks())
    counts = np.array([frequent.get(w, 0) for w in tokens.words.to_numpy(zero_copy_only=False)], np.int64)[tokens.codes]
    known = counts > 0
    base = np.where(known, np.log10((counts + 1) / total), 0)

    one, two = np.split(LEVEL_COUNTS[levels[_distinct_ngrams(tokens)[1]]], 2)
    first = np.concatenate(([True], tokens.text[1:] != tokens.text[:-1]))
    before = np.where(first, one[-1], np.concatenate((one[:1], one[:-1])))  # the last token is an end
    two = np.minimum(two, np.minimum(one, before))
    alone = (one + 1) / total
    likely = np.where(before > 0, PAIR_WEIGHT * two / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone, alone)

    def per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(tokens.text, weights, minlength=rows)

    width = len(tokens.words)
    rare, times = np.unique(tokens.text[~known] * width + tokens.codes[~known], return_counts=True)
    offsets = pa.array(np.searchsorted(rare, np.arange(rows + 1) * width).astype(np.int32))
    return pa.table({
        "doc_id": texts["doc_id"], "text_key": texts["text_key"], "n_tokens": per_text(),
        "n_known": per_text(known).astype(np.int64), "base_score": per_text(base),
        "score": per_text(np.log10(likely)),
        "rare": pa.ListArray.from_arrays(offsets, tokens.words.take(pa.array(rare % width))),
        "rare_n": pa.ListArray.from_arrays(offsets, pa.array(times))})
