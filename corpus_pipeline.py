"""Corpus preparation from raw documents to packed training sequences.

Each stage reads what its predecessor kept, and its result is written before
the next one starts, so a failed run can be taken up at the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.llm import stages
from tagwise.llm.tables import read_table, saved

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("source_mixture", stages.mix_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
