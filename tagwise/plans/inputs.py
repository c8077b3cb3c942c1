"""Loading the tagger's inputs from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwise.operators.corpus import (
    ADDRESS_COLUMNS, LISTING_CITY, LISTING_LOCALITY, distinct_names, labelled_names,
    location_gazetteer, place_names, stack_columns)
from tagwise.sources.tables import read_table, table_path

# The place lists that name locations rather than a metro area.
LOCAL_LISTS = ("location", "locality", "mall")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when the files give fewer splits than cores.

    A small parquet file with few row groups scans as one or two tasks, which
    leaves most cores idle for the CPU-heavy text work. Large inputs already
    have many more splits than cores, and then nothing changes.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; the large logs are spread over all cores."""
    df = read_table(spark, table_path(base_dir, name), name)
    return spread(df) if name in ("search_lines", "entity_requests") else df


def served_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All place lists and both listing address columns."""
    return location_gazetteer(load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings"))


def listing_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    return stack_columns(load(spark, base_dir, "deal_listings"), ["name"]).distinct()


def served_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled corpus of the served tagger: place lists and listing addresses vs listing names."""
    return labelled_names(served_locations(spark, base_dir), listing_merchants(spark, base_dir))


def wide_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations from three place lists, both listing address columns and the address export."""
    return distinct_names(
        place_names(load(spark, base_dir, "place_lists"), LOCAL_LISTS),
        stack_columns(load(spark, base_dir, "deal_listings"), [LISTING_CITY, LISTING_LOCALITY]),
        stack_columns(load(spark, base_dir, "address_details"), ADDRESS_COLUMNS))


def wide_merchants(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Merchant names of the directory and the listings."""
    names = stack_columns(load(spark, base_dir, "merchant_directory"), ["name"]).unionByName(
        stack_columns(load(spark, base_dir, "deal_listings"), ["name"]))
    return names.distinct() if distinct else names


def listed_locations(spark: SparkSession, base_dir: str, lists: tuple[str, ...] = ("location",)) -> DataFrame:
    return place_names(load(spark, base_dir, "place_lists"), lists).distinct()


def directory_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    return stack_columns(load(spark, base_dir, "merchant_directory"), ["name"]).distinct()
