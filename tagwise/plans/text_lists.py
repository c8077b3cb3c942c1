"""A tagger trained from two plain text name lists, for teams whose names and queries are text files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import corpus as C
from tagwise.operators.candidates import candidate_array, explode_candidates
from tagwise.operators.extraction import keyed_lines
from tagwise.operators.models import category_decoder, gram_scorer, require_both_classes
from tagwise.plans.learners import fit_line_tree
from tagwise.plans.served import extract_entities_from_text
from tagwise.sources.files import read_text_lines


def train_on_text_lists(spark: SparkSession, places_path: str, merchants_path: str, model_path: str) -> PipelineModel:
    """Fit a decision tree on every line of two name lists and save it with its featurizers as one model.

    Repeated and blank lines count too. An existing model at the path is replaced.
    """
    places, merchants = (read_text_lines(spark, path).withColumnRenamed("value", "name")
                         for path in (places_path, merchants_path))
    lines = C.with_tokens(C.labelled(places, C.LOCATION).unionByName(C.labelled(merchants, C.MERCHANT)), out="terms")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_both_classes(lines)
        model = PipelineModel(stages=[*fit_line_tree(lines, "terms"), category_decoder()])
        model.write().overwrite().save(model_path)
    finally:
        lines.unpersist()
    return model


def count_line_grams(lines: DataFrame, min_tokens: int = 2, text_col: str = "value") -> DataFrame:
    """``gram, lines``: every word and word pair of the lines, and how many lines have it.

    Lines with fewer than ``min_tokens`` content tokens are left out. Equal lines
    are taken apart once.
    """
    keyed = keyed_lines(lines.select(F.lit(1).alias("one"), text_col), "one", text_col, min_tokens)
    keys = keyed.where("key <> ''").groupBy("key").agg(F.count("*").alias("lines"))
    grams = keys.select("lines", candidate_array(F.split("key", " ", -1)).alias("candidates"))
    return explode_candidates(grams, "candidates", "lines").groupBy("gram").agg(F.sum("lines").alias("lines"))


def tag_text_from_lists(spark: SparkSession, places_path: str, merchants_path: str, queries_path: str,
                        model_path: str, entities_path: str) -> DataFrame:
    """Train on two name lists, then tag a text file of queries.

    Returns ``gram, lines, category, probability`` for every word and word pair
    of the queries, whatever its probability. The entities of each query, the
    longest sure one of each category, are written to ``entities_path``.
    """
    train_on_text_lists(spark, places_path, merchants_path, model_path)
    extract_entities_from_text(spark, queries_path, model_path, entities_path, policy="char_length", min_tokens=2)
    scorer = gram_scorer(PipelineModel.load(model_path))
    return scorer(count_line_grams(read_text_lines(spark, queries_path))).select("gram", "lines", "category", "probability")
