"""SimHash near-duplicate detection over 64-bit fingerprints.

Two fingerprints that differ in at most four bits are linked.  Cut into three segments,
such a pair has a segment with at most one differing bit, so each fingerprint is indexed
under its segments with one bit left out in turn, an equality join finds the pairs, and
the join checks the full distance.  Linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.components import connected_components
from bizlens.session import write_result

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles; zero without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Repeated
    shingles count each time; a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    firsts, lasts = starts[:last], ends[min(shingle_words, len(words)) - 1:]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, last, _CHUNK):
        spans = map(slice, firsts[at:at + _CHUNK].tolist(), lasts[at:at + _CHUNK].tolist())
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = (2 * set_bits > last).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """The id and fingerprint (a signed 64-bit number) of every document."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("doc_id"), of_texts(text_column).alias("fingerprint"))


def linked_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """All pairs of different fingerprints within ``max_distance`` bits: a, b with a < b.

    ``distinct`` has each fingerprint once.  A pair can come back more than once.
    """
    segments = max_distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.struct(
                F.lit(bit).cast("byte").alias("bit"),
                F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("rest")))
    variants = distinct.select("fingerprint", F.inline(F.array(*keys)))
    a, b = variants.alias("a"), variants.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    here = F.call_function("shiftrightunsigned", differing, F.col("a.bit").cast("int")).bitwiseAND(F.lit(1))
    # Segments that are equal meet under each of their bits; the lowest stands for all.
    once = (here == 1) | F.col("a.bit").isin(bounds[:-1])
    # The variants are many times the fingerprints that Spark estimates their size from, so
    # it must not gather them on the driver to broadcast them.
    return a.hint("merge").join(
        b,
        (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= max_distance) & once,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The near-duplicate component of every document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that can be reached over links, its own included.  Texts that are null, empty
    or white space have fingerprint zero and link like any other.  Repeated rows each come
    back.  Documents without an id take part; a component of only such has a null id.
    Other columns are ignored.
    """
    prints = write_result(
        fingerprints(docs, id_column, text_column, shingle_words), "simhash", "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(classes.select("fingerprint"), max_distance)
    roots = connected_components(links, "simhash")
    # Sorted joins: there are as many fingerprints as different texts, too many for a broadcast.
    named = roots.join(classes.hint("merge"), roots["node"] == classes["fingerprint"])
    merged = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = roots.join(merged, "root").select(F.col("node").alias("fingerprint"), "component_id")
    # Stored, so that the join below is a plain one, in which Spark splits common fingerprints.
    components = write_result(classes.hint("merge").join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "simhash", "components")
    return prints.join(components.hint("merge"), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without their near copies: of each component, the smallest id stays.

    Rows that repeat an id are one document and stay or go together; documents without
    an id stay.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_distance)
    copies = write_result(
        found.where("doc_id > component_id").select(F.col("doc_id").alias("copy_id")).distinct(),
        "simhash", "copies")
    return docs.join(copies, docs[id_column] == copies["copy_id"], "left_anti")
