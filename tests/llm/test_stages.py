"""The operators that keep the columns of documents, one after another on real tables."""

import os

from pyspark.sql import functions as F

from tallyflow.llm import decontamination, jaccard_join, pii, quality


def test_stages_keep_columns_and_ordinary_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).withColumn("group", F.lit("own"))
    items = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    rows = docs.count()
    for stage in (quality.keep_good, jaccard_join.keep_first,
                  lambda d: decontamination.drop_contaminated(d, items), pii.redact):
        docs = stage(docs)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "group"]
    assert rows / 2 < docs.count() < rows
