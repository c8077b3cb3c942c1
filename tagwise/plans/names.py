"""Jobs over the name sources: gazetteers, the labelled corpus, rebalancing and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import sql_normalized_key, sql_unit_hash
from tagwise.operators import corpus as C
from tagwise.operators.sampling import (
    HOLDOUT, STRATIFIED, THREE_WAY, assign_split, downsample, sql_split_label)
from tagwise.plans.inputs import (
    directory_merchants, listed_locations, load, served_corpus, wide_locations, wide_merchants)


def location_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every location source merged into one distinct list of names."""
    return C.location_gazetteer(load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings"))


def merchant_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both merchant sources merged, with the sources each name occurs in."""
    return C.merchant_gazetteer(load(spark, base_dir, "deal_listings"),
                                load(spark, base_dir, "merchant_directory"))


def address_place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The address export's locality columns as one distinct list."""
    return C.address_place_names(load(spark, base_dir, "address_details"))


def corpus_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, non-null values and distinct names of every name source."""
    return C.corpus_counts(*(load(spark, base_dir, t) for t in
                             ("place_lists", "deal_listings", "merchant_directory", "address_details")))


def labelled_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every location and merchant name with its class and content tokens."""
    return served_corpus(spark, base_dir)


def oversampled_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled corpus with every location repeated four times."""
    return C.oversample(served_corpus(spark, base_dir)).select(
        "name", "category", "copy", "label", "tokens")


def wide_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations of three place lists, listing addresses and the address export; merchants of both sources."""
    return C.labelled(wide_locations(spark, base_dir), C.LOCATION).unionByName(
        C.labelled(wide_merchants(spark, base_dir), C.MERCHANT))


def downsample_locations(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The wide corpus keeping a seeded 12% of locations and every merchant."""
    return downsample(wide_corpus(spark, base_dir), {C.LOCATION: 0.12}, seed).select("name", "category")


def holdout_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every labelled name assigned to train or test, 90/10, by its normalized name."""
    return assign_split(served_corpus(spark, base_dir), HOLDOUT, seed).select("name", "category", "split")


def three_way_split(spark: SparkSession, base_dir: str, seed: int = 5065) -> DataFrame:
    """Listed locations and directory merchants split 70/20/10."""
    names = C.labelled(listed_locations(spark, base_dir), C.LOCATION).unionByName(
        C.labelled(directory_merchants(spark, base_dir), C.MERCHANT))
    return assign_split(names, THREE_WAY, seed).select("name", "category", "split")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The wide corpus split 80/20 within each class."""
    return assign_split(wide_corpus(spark, base_dir), STRATIFIED, seed).select("name", "category", "split")


def name_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two training rows per labelled name: its unigrams and its bigrams."""
    return C.name_grams(served_corpus(spark, base_dir))


def distinct_name_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gram rows of listed locations and directory merchants, distinct per label."""
    names = C.labelled_names(listed_locations(spark, base_dir), directory_merchants(spark, base_dir))
    return C.distinct_name_grams(C.name_grams(names))


def token_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each content token per label in the oversampled corpus."""
    return C.token_bags(served_corpus(spark, base_dir))


def name_gram_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed location's unigrams and bigrams on one row, one row per pair of listings."""
    return C.name_gram_pairs(C.place_names(load(spark, base_dir, "place_lists"), ("location",)))


def leading_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first two content tokens of each listed location."""
    return C.leading_tokens(listed_locations(spark, base_dir))


def combined_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed location's unigrams followed by its bigrams."""
    return C.combined_grams(listed_locations(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

WIDE_CORPUS_SQL = """
    SELECT DISTINCT name, 'location' AS category FROM (
        SELECT place AS name FROM place_lists WHERE list_name IN ('location', 'locality', 'mall')
        UNION ALL SELECT redemptionAddress_city_name FROM deal_listings
        UNION ALL SELECT redemptionAddress_locality_name FROM deal_listings
        UNION ALL SELECT locality_detail1 FROM address_details
        UNION ALL SELECT locality_detail2 FROM address_details
        UNION ALL SELECT locality_detail3 FROM address_details) WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT name, 'merchant' FROM (
        SELECT name FROM merchant_directory UNION ALL SELECT name FROM deal_listings) WHERE name IS NOT NULL"""

DOWNSAMPLE_LOCATIONS_SQL = f"""
SELECT name, category FROM ({WIDE_CORPUS_SQL})
WHERE category = 'merchant' OR {sql_unit_hash('42', sql_normalized_key('name'), 1)} < 0.12
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT name, category, {sql_split_label(sql_unit_hash('42', sql_normalized_key('name')), HOLDOUT)} AS split
FROM ({C.LABELLED_NAMES_BODY_SQL})
"""

THREE_WAY_SPLIT_SQL = f"""
SELECT name, category, {sql_split_label(sql_unit_hash('5065', sql_normalized_key('name')), THREE_WAY)} AS split
FROM (SELECT DISTINCT place AS name, 'location' AS category FROM place_lists
      WHERE list_name = 'location' AND place IS NOT NULL
      UNION ALL SELECT DISTINCT name, 'merchant' FROM merchant_directory WHERE name IS NOT NULL)
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT name, category, {sql_split_label(sql_unit_hash('42', sql_normalized_key('name')), STRATIFIED)} AS split
FROM ({WIDE_CORPUS_SQL})
"""
