"""Areas of many groups in one pass, featurizers fitted once, and models that follow their input."""

from __future__ import annotations

import os
import random
import shutil

import pytest
from pyspark.ml.feature import IDF, Word2Vec

from tagwise.operators.evaluation import area_under_roc, area_under_roc_by
from tagwise.operators.models import SharedFitting, score
from tagwise.plans import cities, served
from tagwise.plans.inputs import load
from tagwise.plans.learners import RECIPES


def test_areas_by_group_equal_plain_comparisons(spark):
    pick = random.Random(2)
    rows = [(f"g{i % 7}", pick.choice(["location", "merchant"]), round(pick.random(), 1)) for i in range(900)]
    rows += [("one class", "merchant", 0.5), ("one class", "merchant", 0.1)]
    scored = spark.createDataFrame(rows, "city string, category string, merchant_probability double")
    got = {r["city"]: r["area_under_roc"] for r in area_under_roc_by(scored, "city", weight=None).collect()}
    for city in {r[0] for r in rows}:
        merchants, places = ([p for c, k, p in rows if c == city and k == kind] for kind in ("merchant", "location"))
        wins = sum((m > p) + (m == p) / 2 for m in merchants for p in places)
        assert got[city] == (pytest.approx(wins / len(merchants) / len(places)) if places else None)
        alone = area_under_roc(scored.where(scored.city == city), weight=None).first()[0]
        assert alone == (pytest.approx(got[city]) if places else None)


def test_shared_fitting_gives_the_same_models(spark, sf_small, monkeypatch):
    rows = served.row_form(served.split_corpus(load(spark, sf_small, "place_lists"), load(spark, sf_small, "deal_listings")), "grams")
    train = served.training_rows(rows)
    recipes = [r for r in RECIPES if r.name in ("served", "w2v_boosted")]
    alone = {r.name: served.fit_recipe(r, train) for r in recipes}
    fits = []
    for estimator in (Word2Vec, IDF):
        plain = estimator._fit
        monkeypatch.setattr(estimator, "_fit", lambda self, data, plain=plain: fits.append(type(self).__name__) or plain(self, data))
    fitting = SharedFitting(train)
    for recipe in recipes:
        a, b = (sorted(map(tuple, score(m, train.limit(500), ["name", "n", "copy"]).collect()))
                for m in (alone[recipe.name], fitting.fit(recipe)))
        assert a == b
    assert sorted(fits) == ["IDF", "Word2Vec"]
    train.unpersist()


def test_changed_tables_get_a_new_model(spark, sf_small, tmp_path):
    for name in ("place_lists", "deal_listings"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path)
        os.chmod(tmp_path / f"{name}.parquet", 0o644)
    first = served.served_model_path(spark, str(tmp_path))
    assert served.served_model_path(spark, str(tmp_path)) == first
    load(spark, sf_small, "place_lists").where("entry_id % 2 = 0").toPandas().to_parquet(tmp_path / "place_lists.parquet")
    assert served.served_model_path(spark, str(tmp_path)) != first


def test_cities_are_judged_by_their_held_out_names(spark, sf_small):
    rows = cities.tagger_quality_by_city(spark, sf_small).collect()
    assert len({r["city"] for r in rows}) == len(rows) > 3
    for r in rows:
        names = r["merchants"] + r["locations"]
        assert 0 <= r["correct"] <= names > 0 and r["accuracy"] == pytest.approx(r["correct"] / names)
        assert (r["area_under_roc"] is None) == (not r["merchants"] or not r["locations"])
        assert r["area_under_roc"] is None or 0 <= r["area_under_roc"] <= 1
    listings = load(spark, sf_small, "deal_listings")
    twice = cities.judge_by_city(listings.unionByName(listings), served.served_model(spark, sf_small))
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
