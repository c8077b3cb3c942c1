"""How often a saved tagger finds the right names in queries whose answer is known."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import bigrams, content_tokens
from tagwise.operators import corpus as C
from tagwise.operators.candidates import let
from tagwise.operators.extraction import Scorer, extract
from tagwise.operators.models import SEED, gram_scorer
from tagwise.operators.sampling import HOLDOUT, assign_split


def judge_extraction(known: DataFrame, scorer: Scorer, bridge: bool = True, seed: int = SEED) -> DataFrame:
    """Count right answers for queries with known names.

    ``known`` has the columns ``query``, ``merchant`` and ``location``, one row per
    query to judge. An entity is right when it is a word or a word pair of the true name of its
    category. Returns per ``category`` and ``split``, the side of the true name in the
    tagger's holdout: ``queries``, ``found`` (with an entity of that
    category), ``correct`` (with a right one) and ``recall``, correct of all queries.

    The true names travel with the query as its key, so the entities are judged
    where they are found, and no join brings the two together again.
    """
    rows = known.select("query", F.struct(*C.CATEGORIES).alias("truth"))
    truth = F.when(F.col("category") == C.LOCATION, F.col("truth.location")).otherwise(F.col("truth.merchant"))
    asked = rows.select("truth", F.explode(F.array(*map(F.lit, C.CATEGORIES))).alias("category")).select(
        truth.alias("name"), "category", F.lit(1).alias("queries"), F.lit(0).alias("found"), F.lit(0).alias("correct"))
    entities = extract(rows, scorer, id_col="truth", bridge=bridge)
    right = let(content_tokens(truth), lambda t: F.array_contains(F.concat(t, bigrams(t)), F.col("name")))
    answers = entities.select(truth.alias("true_name"), "category", F.lit(0).alias("queries"), F.lit(1).alias("found"),
                              right.cast("int").alias("correct")).withColumnRenamed("true_name", "name")
    counts = assign_split(asked.unionByName(answers), HOLDOUT, seed).groupBy("category", "split").agg(
        *[F.sum(c).alias(c) for c in ("queries", "found", "correct")])
    return counts.withColumn("recall", F.col("correct") / F.col("queries"))


def compare_bridging(known: DataFrame, model_path: str) -> DataFrame:
    """Right answers of a saved tagger with and without joining words over a removed stop word (``bridged``)."""
    scorer = gram_scorer(PipelineModel.load(model_path))
    return reduce(DataFrame.unionByName, [
        judge_extraction(known, scorer, bridge).select(F.lit(bridge).alias("bridged"), "*") for bridge in (True, False)])
