"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, input_dir) and works on all documents that the stage before
it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import byte_bpe, decontaminate, jobs, line_dedup, quality_rules, simhash
from bizlens.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_rules.keep_above(docs, jobs.quality_model(spark, input_dir), jobs.GOOD_TEXT)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Take out the lines that are common within a source; all documents stay."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, input_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Token ids, and where each token begins in its text."""
    return byte_bpe.encode_documents(docs, jobs.rank_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and reread."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = jobs.table(spark, input_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
