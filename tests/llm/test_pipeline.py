"""The pipeline's stages on small tables with odd rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_survives_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.withColumn("score", F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name


def test_pipeline_drops_rejected_copied_and_leaked_documents(spark, sf0001):
    encoded = corpus_pipeline.run(spark, sf0001)
    assert 0 < encoded.count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert encoded.where("octet_length(token_ids) <> octet_length(char_starts)").count() == 0
