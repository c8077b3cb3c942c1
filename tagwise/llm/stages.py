"""Stages of the corpus pipeline.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the labels
table, and returns documents with the columns they came with; the last one
returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm import mixing, near_duplicates, packing, passages, quality_classifier
from tagwise.llm.tables import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.train_on_labels(spark, docs, folder)
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= 0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that stand in an earlier document too."""
    cut = passages.cut_passages(docs, saved(passages.repeated_passages(docs), "passages"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents up to twice, so that sources come near their target weights."""
    return mixing.repeat_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)
