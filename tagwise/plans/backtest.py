"""Backtest of the served tagger: what it would have made of each month's new names.

The tagger is trained on everything listed before a month and judged on the
names that the month brings. Every name carries the month it first appeared in,
so one aggregation of the listings serves all months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.functions.text import normalized_key, utc_day
from tagwise.operators import corpus as C
from tagwise.operators.models import SEED, score
from tagwise.plans.inputs import load
from tagwise.plans.served import SERVED, fit_recipe, model_tag, row_form, training_rows
from tagwise.session import path_exists, stored, work_path

ALWAYS = date(1900, 1, 1)  # stands for names known before any listing


def monthly_names(places: DataFrame, listings: DataFrame) -> DataFrame:
    """``category, name, month``: each distinct name in every month that lists it; places are known from the start.

    Listings without a time belong to no month and are left out.
    """
    listed = F.array(*[F.struct(F.lit(category).alias("category"), F.col(column).alias("name")) for category, column in (
        (C.MERCHANT, "name"), (C.LOCATION, C.LISTING_CITY), (C.LOCATION, C.LISTING_LOCALITY))])
    month = F.trunc(utc_day(F.col("listed_at")), "month").alias("month")
    known = C.place_names(places).select(F.lit(C.LOCATION).alias("category"), "name", F.lit(ALWAYS).alias("month"))
    return known.unionByName(listings.where("listed_at is not null").select(F.inline(listed), month)).where(
        "name is not null").distinct()


def new_names(names: DataFrame) -> DataFrame:
    """The names of a month whose words no earlier month has in this order, whatever their case and white space."""
    keyed = names.withColumn("key", normalized_key(F.col("name")))
    first = keyed.groupBy("category", "key").agg(F.min("month").alias("month"))
    return keyed.join(first, ["category", "key", "month"]).where(F.col("month") > F.lit(ALWAYS)).select(
        "category", "name", "month")


def _known_before(first_seen: DataFrame) -> dict[date, str]:
    """A tag of the names known before each month that follows a name of both categories.

    Two rows for each month reach this program: a count and a checksum of the names first seen in it.
    """
    parts = first_seen.groupBy("month", "category").agg(
        F.count("*").alias("names"), F.bit_xor(F.xxhash64("category", "name")).alias("checksum")).collect()
    tags, seen, total, checksum = {}, set(), 0, 0
    for month in sorted({p["month"] for p in parts}):
        if len(seen) == len(C.CATEGORIES):
            tags[month] = f"{total}-{checksum & (1 << 64) - 1:016x}"
        for part in (p for p in parts if p["month"] == month):
            seen.add(part["category"])
            total, checksum = total + part["names"], checksum ^ part["checksum"]
    return tags


def _model_before(month: date, tag: str, first_seen: DataFrame, models_path: str, seed: int) -> PipelineModel:
    """The saved model of a month, fitted only when there is none for these training names."""
    spark = first_seen.sparkSession
    path = f"{models_path}/{month:%Y-%m}-{tag}-{seed}"
    finished = f"{path}-finished"  # written last, so a model whose saving broke off is fitted again
    if not path_exists(spark, finished):
        known = first_seen.where(F.col("month") < F.lit(month)).select(
            "name", "category", C.label_of(F.col("category")).alias("label"), F.lit("train").alias("split"))
        train = training_rows(row_form(C.with_tokens(known), SERVED.rows))
        try:
            fit_recipe(SERVED, train, path, seed)
        finally:
            train.unpersist()
        spark.range(1).write.mode("overwrite").parquet(finished)
    return PipelineModel.load(path)


def backtest_monthly(places: DataFrame, listings: DataFrame, models_path: str, seed: int = SEED) -> DataFrame:
    """``month, category, rows, correct, accuracy`` on the new names of every month.

    Each name is judged by its words and by its word pairs, so it counts twice.
    A month is left out while one category has no known name. Models are kept
    under ``models_path`` and used again by later runs until a month's training
    names change.
    """
    spark = places.sparkSession
    names = stored(monthly_names(places, listings), "monthly-names")
    first_seen = stored(names.groupBy("category", "name").agg(F.min("month").alias("month")), "first-seen")
    new = stored(new_names(names), "new-names")
    judged_months = {r["month"] for r in new.select("month").distinct().collect()}
    results = []
    for month, tag in _known_before(first_seen).items():
        if month in judged_months:
            model = _model_before(month, tag, first_seen, models_path, seed)
            rows = C.name_grams(C.with_tokens(new.where(F.col("month") == F.lit(month)).withColumn(
                "label", C.label_of(F.col("category")))))
            right = F.count_if(F.col("prediction") == F.col("category"))
            for r in score(model, rows, ["category"]).groupBy("category").agg(
                    F.count("*").alias("rows"), right.alias("correct")).collect():
                results.append((month, r["category"], r["rows"], r["correct"], r["correct"] / r["rows"]))
    return spark.createDataFrame(results, "month date, category string, rows bigint, correct bigint, accuracy double")


def backtest_tagger_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the served tagger on the names that each month of listings brought."""
    return backtest_monthly(load(spark, base_dir, "place_lists"), load(spark, base_dir, "deal_listings"),
                            work_path(spark, "models", f"monthly-{model_tag(base_dir)}"))
