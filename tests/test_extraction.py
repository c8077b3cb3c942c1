"""Extraction: adjacency of words, and hot queries split over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.operators.extraction import extract, key_candidates, keyed_lines
from tagwise.operators.sampling import bounded_for_fitting


def grams(spark, text, bridge):
    lines = spark.createDataFrame([(1, text)], "line_id long, query string")
    return {r.gram for r in key_candidates(keyed_lines(lines, bridge=bridge).select("key")).collect()}


def test_stop_words_join_their_neighbours_only_when_bridged(spark):
    assert grams(spark, "Pizza  in Saket", True) == {"pizza", "saket", "pizza saket"}
    assert grams(spark, "Pizza  in Saket", False) == {"pizza", "saket"}
    assert grams(spark, "the mayur vihar", False) == {"mayur", "vihar", "mayur vihar"}
    assert grams(spark, "in the of", False) == set()


def test_a_hot_query_is_split_and_results_stay(spark):
    def scorer(candidates):
        return candidates.withColumn("category", F.lit("merchant")).withColumn("probability", F.lit(0.9))

    rows = spark.range(60_000).select(F.col("id").alias("line_id"), F.when(F.col("id") % 3 < 2, "kel spa").otherwise(
        F.concat(F.lit("name"), F.col("id"))).alias("query"))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        found = extract(rows, scorer)
        names = found.groupBy("name").count().where("count > 1").collect()
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(r.name, r["count"]) for r in names] == [("kel spa", 40_000)]


def test_rows_for_fitting_are_bounded_by_name(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("n"), F.floor(F.col("id") / 2)).alias("name"))
    assert bounded_for_fitting(rows, 20_000).count() == 20_000
    some = bounded_for_fitting(rows, 2_000)
    assert 1_600 < some.count() < 2_400 and some.count() == 2 * some.distinct().count()
