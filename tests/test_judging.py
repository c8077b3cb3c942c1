"""Judging extraction on invented queries with known names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.operators.sampling import HOLDOUT, assign_split
from tagwise.plans.judging import judge_extraction

# Queries made up for the test, with the merchant and the place they name.
KNOWN = [("Kel Spa in Jejom Park", "Kel Spa", "Jejom Park"), ("Kel Spa in Saket", "Kel Spa", "Saket"),
         ("Zooma in Saket", "Zooma", "Saket"), ("The Of in Saket", "The Of", "Saket"), ("Fifai Pizza in Delhi", "Fifai Pizza", "Delhi")]
PLACES = ["jejom park", "saket", "spa jejom"]


def scorer(candidates):
    """Knows some places, takes every other word or pair for a merchant, and does not know Delhi at all."""
    return candidates.where(~F.col("gram").contains("delhi")).withColumn(
        "category", F.when(F.col("gram").isin(PLACES), "location").otherwise("merchant")).withColumn("probability", F.lit(0.8))


def test_answers_are_judged_by_the_true_names(spark):
    known = spark.createDataFrame(KNOWN, "query string, merchant string, location string")
    sides = {r["name"]: r["split"] for r in assign_split(known.selectExpr("explode(array(merchant, location)) AS name"), HOLDOUT).collect()}
    # place and merchant found in each query, with words joined over "in" and without
    expected = {True: [("spa jejom", "kel spa"), ("saket", "kel spa"), ("saket", "zooma saket"), ("saket", None), (None, "fifai pizza")],
                False: [("jejom park", "kel spa"), ("saket", "kel spa"), ("saket", "zooma"), ("saket", None), (None, "fifai pizza")]}
    right = {"kel spa", "zooma", "saket", "jejom park", "fifai pizza"}
    for bridge, answers in expected.items():
        plain = {}
        for (_, merchant, place), found in zip(KNOWN, answers):
            for category, truth, name in (("location", place, found[0]), ("merchant", merchant, found[1])):
                row = plain.setdefault((category, sides[truth]), [0, 0, 0])
                row[0] += 1
                row[1] += name is not None
                row[2] += name in right
        got = {(r["category"], r["split"]): [r["queries"], r["found"], r["correct"]] for r in judge_extraction(known, scorer, bridge).collect()}
        assert got == plain
