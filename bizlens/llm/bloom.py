"""A blocked Bloom filter built and probed with Spark expressions only.

A key sets one bit in each of the four 64-bit words of a single 256-bit block, so
a probe reads neighbouring words.  The filter travels to the tasks as one array of
words whose size never exceeds ``max_bytes``: with more keys than that holds well,
more non-members pass, and callers always confirm hits with an exact join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 4
BLOCK_BYTES = 8 * WORDS_PER_BLOCK


class BlockedBloomFilter:
    """Membership test for the non-null hashes of one column."""

    def __init__(self, words: DataFrame, blocks: int):
        self._words = words.scalar()
        self._blocks = blocks

    @classmethod
    def of(cls, keys: DataFrame, column: str, bits_per_key: int = 16,
           max_bytes: int = 4 << 20) -> BlockedBloomFilter:
        """Collect the hashes in ``column`` of ``keys`` in a filter of at most ``max_bytes``."""
        present = keys.select(F.col(column).alias("key")).where("key IS NOT NULL")
        wanted = math.ceil(present.count() * bits_per_key / (8 * BLOCK_BYTES))
        blocks = max(1, min(wanted, max_bytes // BLOCK_BYTES))
        slots = F.array(*[
            F.struct(word.alias("word"), bit.alias("bits"))
            for word, bit in _slots(F.col("key"), blocks)
        ])
        empty = keys.sparkSession.range(blocks * WORDS_PER_BLOCK).select(
            F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
        merged = (
            present.select(F.inline(slots)).union(empty)
            .groupBy("word").agg(F.bit_or("bits").alias("bits"))
        )
        packed = merged.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).getField("bits"))
        return cls(packed, blocks)

    def may_contain(self, key: Column) -> Column:
        """False only for hashes that are certainly not in the filter; null for null."""
        hit = F.lit(True)
        for word, bit in _slots(key, self._blocks):
            hit = hit & (F.get(self._words, word).bitwiseAND(bit) != 0)
        return F.when(key.isNotNull(), hit)


def _slots(key: Column, blocks: int) -> list[tuple[Column, Column]]:
    """The (word index, bit) pairs of a hash: one bit in each word of its block."""
    first = F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)) * WORDS_PER_BLOCK
    return [
        (
            (first + lane).cast("int"),
            F.call_function(
                "shiftleft", F.lit(1).cast("long"),
                F.shiftrightunsigned(key, 6 * lane).bitwiseAND(F.lit(63)).cast("int")),
        )
        for lane in range(WORDS_PER_BLOCK)
    ]
