"""What people search for, next to what the listings offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import bigrams, content_tokens
from tagwise.operators import corpus as C
from tagwise.operators.extraction import extract
from tagwise.operators.models import gram_scorer
from tagwise.plans.inputs import load
from tagwise.plans.served import served_model


def _grams(text: Column) -> Column:
    """Distinct unigrams and bigrams of a text; none for a null."""
    toks = content_tokens(F.coalesce(text, F.lit("")))
    return F.array_union(toks, bigrams(toks))


def listings_by_name(listings: DataFrame) -> DataFrame:
    """``category, name, listings``: how many listings carry each merchant or place name.

    A name is a unigram or bigram of the merchant name, or of either address
    column. Counting is partially aggregated, so a chain with many listings
    costs no more than others.
    """
    places = F.array_union(_grams(F.col(C.LISTING_CITY)), _grams(F.col(C.LISTING_LOCALITY)))
    carried = F.array(F.struct(F.lit(C.MERCHANT).alias("category"), _grams(F.col("name")).alias("names")),
                      F.struct(F.lit(C.LOCATION).alias("category"), places.alias("names")))
    return (listings.select(F.inline(carried)).select("category", F.explode("names").alias("name"))
            .groupBy("category", "name").agg(F.count("*").alias("listings")))


def entity_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches, searchers and listings of every merchant and place found in the search log."""
    lines = load(spark, base_dir, "search_lines").select(F.struct("line_id", "user_id").alias("line"), "query")
    found = extract(lines, gram_scorer(served_model(spark, base_dir)), id_col="line", bridge=False)
    searched = found.groupBy("category", "name").agg(
        F.count("*").alias("lines"), F.count_distinct("line.user_id").alias("users"))
    return searched.join(listings_by_name(load(spark, base_dir, "deal_listings")), ["category", "name"], "left").select(
        "category", "name", "lines", "users", F.coalesce("listings", F.lit(0)).alias("listings"))
