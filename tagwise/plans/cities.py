"""How well the served tagger tells a city's merchants from its localities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import content_tokens, normalized_key
from tagwise.operators import corpus as C
from tagwise.operators.evaluation import area_under_roc_by
from tagwise.operators.joins import own_exchange
from tagwise.operators.models import SEED, score
from tagwise.operators.sampling import HOLDOUT, assign_split
from tagwise.plans.inputs import load
from tagwise.plans.served import served_model
from tagwise.session import stored


def judge_by_city(listings: DataFrame, model: PipelineModel, seed: int = SEED) -> DataFrame:
    """Judge the held-out merchant and locality names of every city of the listings.

    Returns ``city, merchants, locations, correct, accuracy, area_under_roc``. Spellings of a
    city that differ in case or white space are one city. A name counts once in each city
    that has it, and is scored once for all of them. The area is null where a city lacks either kind.
    """
    pairs = F.array(F.struct(F.lit(C.MERCHANT).alias("category"), F.col("name")),
                    F.struct(F.lit(C.LOCATION).alias("category"), F.col(C.LISTING_LOCALITY).alias("name")))
    named = (listings.where(F.col(C.LISTING_CITY).isNotNull())
             .select(normalized_key(F.col(C.LISTING_CITY)).alias("city"), F.inline(pairs)).where("name is not null").distinct())
    held_out = stored(assign_split(named, HOLDOUT, seed).where("split = 'test'").drop("split"), "city-names")
    names = held_out.select("category", "name").distinct().withColumn("terms", content_tokens(F.col("name")))
    judged = score(model, names, ["category", "name"])
    rows = stored(held_out.join(own_exchange(judged), ["category", "name"]), "judged-city-names")
    counts = rows.groupBy("city").agg(
        F.count_if(F.col("category") == C.MERCHANT).alias("merchants"), F.count_if(F.col("category") == C.LOCATION).alias("locations"),
        F.count_if(F.col("category") == F.col("prediction")).alias("correct"))
    return (counts.join(area_under_roc_by(rows, "city", weight=None), "city")
            .select("city", "merchants", "locations", "correct",
                    (F.col("correct") / (F.col("merchants") + F.col("locations"))).alias("accuracy"), "area_under_roc"))


def tagger_quality_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and area under ROC of the served tagger for every city."""
    return judge_by_city(load(spark, base_dir, "deal_listings"), served_model(spark, base_dir))
