"""Phrases of several words: candidates, choice, training rows and the job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagwise.functions.text import STOP_WORDS
from tagwise.operators.corpus import name_phrases
from tagwise.operators.extraction import extract, extract_phrases, key_phrases
from tagwise.plans.inputs import load

TEXTS = ["Bank of  India", "the bank of india in\tSaket", "kel kel kel", "of the", "", "   ", None, "in saket", "a b " * 300]


def plain_phrases(text, most):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)
            if words[i] not in STOP_WORDS and words[i + n - 1] not in STOP_WORDS}


@pytest.mark.parametrize("most", [1, 2, 4])
def test_phrases_equal_a_plain_search(spark, most):
    lines = spark.createDataFrame([(" ".join(t.lower().split()),) for t in TEXTS if t is not None], "key string")
    got = {}
    for r in key_phrases(lines, most).collect():
        assert len(r["gram"].split()) == r["n"]
        got.setdefault(r["key"], []).append(r["gram"])
    assert {k: sorted(v) for k, v in got.items()} == {
        " ".join(t.lower().split()): sorted(plain_phrases(t, most)) for t in TEXTS if plain_phrases(t, most)}


def scorer(candidates):
    place = F.col("gram").isin("saket", "india")
    sure = F.when(F.col("gram").isin("saket", "india", "bank", "bank of india", "india in saket"), 0.9).otherwise(0.6)
    return candidates.withColumn("category", F.when(place, "location").otherwise("merchant")).withColumn("probability", sure)


def test_longer_names_win(spark):
    lines = spark.createDataFrame(list(enumerate(TEXTS)), "line_id long, query string")
    got = {(r["line_id"], r["category"]): r["name"] for r in extract_phrases(lines, scorer).collect()}
    assert got == {(0, "merchant"): "bank of india", (0, "location"): "india", (1, "merchant"): "bank of india",
                   (1, "location"): "india", (7, "location"): "saket"}


def test_two_words_give_the_entities_of_neighbours(spark, sf_small):
    def by_text(candidates):
        part = F.crc32(F.col("gram").cast("binary"))
        return candidates.withColumn("category", F.when(part % 2 == 0, "merchant").otherwise("location")).withColumn(
            "probability", F.round(0.5 + (part % 1000) / 2000, 6))

    lines = load(spark, sf_small, "search_lines")
    two, adjacent = ({tuple(r) for r in df.collect()} for df in (
        extract_phrases(lines, by_text, 2), extract(lines, by_text, bridge=False)))
    assert two == adjacent and two


def test_training_rows_hold_one_length_each(spark):
    names = spark.createDataFrame([("Bank of India", "merchant", 1.0)], "name string, category string, label double")
    rows = {r["n"]: r["terms"] for r in name_phrases(names, 4).collect()}
    assert rows == {1: ["bank", "india"], 2: [], 3: ["bank of india"], 4: []}
