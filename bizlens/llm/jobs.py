"""Jobs over the corpus tables: each takes (spark, input_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import (
    byte_bpe,
    decontaminate,
    line_dedup,
    ngram_lm,
    quality_rules,
    sharding,
    simhash,
    vector_search,
    warc,
)
from bizlens.session import run_folder

#: Documents with at least this probability of being good text are kept.
GOOD_TEXT = 0.7


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _remainder(divisor: int) -> Column:
    """A stable share of the documents, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_model(spark: SparkSession, input_dir: str) -> quality_rules.RuleModel:
    """Rules learned from the labelled documents, but for a quarter that is held out."""
    labels = table(spark, input_dir, "labels").where(_remainder(4) != 2).select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    docs = table(spark, input_dir, "documents").select("doc_id", "text")
    return quality_rules.fit_rules(docs.join(labels, F.col("doc_id") == F.col("labelled_id")))


def document_quality_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    scored = quality_rules.score_quality(
        table(spark, input_dir, "documents"), quality_model(spark, input_dir))
    return scored.select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_TEXT).cast("int").alias("predicted"))


def page_archive_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC archives, each payload once, and list what they hold."""
    folder = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(table(spark, input_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = vector_search.usable_vectors(table(spark, input_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where(F.col("id") % 20 == 0), k=20)


def language_model_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    scored = ngram_lm.score_texts(table(spark, input_dir, "documents"), _remainder(7) != 2)
    return scored.select(
        "doc_id", F.coalesce(_remainder(7) == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(
        table(spark, input_dir, "documents"), shingle_words=4, max_distance=4)


def token_ids_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and fingerprint ids, offsets and text."""
    encoded = byte_bpe.encode_documents(table(spark, input_dir, "documents"), rank_file())
    return byte_bpe.decode_documents(encoded, rank_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2("char_starts", 256).alias("char_starts_sha256"))


def benchmark_leaks_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's length."""
    return decontaminate.find_overlaps(
        table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark"))


def line_dedup_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without the lines that are common within its source."""
    cleaned = line_dedup.clean_pages(table(spark, input_dir, "documents"))
    return cleaned.select("page.doc_id", "page.source", "page.text", "n_lines", "n_dropped")


def document_shards_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size, equal texts together."""
    placed = sharding.shard_documents(table(spark, input_dir, "documents"), shards=40)
    text = F.coalesce("document.text", F.lit(""))
    return placed.select(
        "document.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
