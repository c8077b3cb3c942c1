"""Training jobs: each learner must beat guessing on names it can tell apart, and reports must add up."""

from __future__ import annotations

from collections import Counter

import pytest

from tagwise.operators import corpus as C
from tagwise.operators.candidates import distinct_query_grams
from tagwise.operators.models import Recipe, score
from tagwise.plans import learners as L
from tagwise.plans import served as V
from tagwise.plans.inputs import load

LEARNERS = {"rf": {"trees": 5, "depth": 5}, "gbt": {"rounds": 5}, "dt": {}, "lr": {"iterations": 20}, "nb": {}, "ovr": {}}


@pytest.fixture(scope="module")
def separable(spark):
    """Names made up for the test: places end in a word that no merchant has, and the other way round."""
    rows = [(f"n{i} {'park' if i % 3 else 'pizza'}", "location" if i % 3 else "merchant", "test" if i % 5 == 0 else "train")
            for i in range(400)]
    named = spark.createDataFrame(rows, "name string, category string, split string")
    return L.token_rows(C.with_tokens(named.withColumn("label", C.label_of(named.category))))


@pytest.mark.parametrize("learner", LEARNERS)
def test_every_learner_tells_separable_names_apart(separable, learner):
    model = L.fit_split(Recipe(learner, "tokens", (("counts", 0),), learner, LEARNERS[learner]), separable, None)
    judged = score(model, separable.where("split = 'test'"), ["category"]).collect()
    larger = max(Counter(r["category"] for r in judged).values())
    assert sum(r["category"] == r["prediction"] for r in judged) > larger + 0.9 * (len(judged) - larger)


def test_held_out_scores_have_a_row_per_copy(spark, sf_small):
    split = V.split_corpus(load(spark, sf_small, "place_lists"), load(spark, sf_small, "deal_listings"))
    names = Counter(r["category"] for r in split.where("split = 'test'").collect())
    for job in (V.random_forest_scores, V.boosted_tree_scores):
        rows = job(spark, sf_small).collect()
        assert Counter(r["category"] for r in rows) == {"location": 8 * names["location"], "merchant": 2 * names["merchant"]}
        assert all(0.5 <= r["probability"] <= 1 for r in rows)


def test_gram_scores_cover_the_grams_of_lines_with_several_words(spark, sf_small):
    grams = {tuple(r) for r in distinct_query_grams(load(spark, sf_small, "search_lines")).collect()}
    for job in (V.score_query_grams_tfidf, V.score_query_grams_w2v):
        rows = job(spark, sf_small).collect()
        assert {(r["line_id"], r["gram"]) for r in rows} == grams and len(rows) == len(grams)
        per_gram = {(r["gram"], r["category"], r["probability"]) for r in rows}
        assert len(per_gram) == len({g for _, g in grams})


def test_longest_names_and_slots(spark, sf_small):
    scored = {}
    for r in V.score_query_grams(spark, sf_small).where("probability >= 0.7").collect():
        scored.setdefault((r["line_id"], r["category"]), []).append(len(r["gram"]))
    longest = {(r["line_id"], r["category"]): len(r["name"]) for r in V.extract_by_char_length(spark, sf_small).collect()}
    assert longest == {key: max(lengths) for key, lengths in scored.items()}

    entities = {(r["line_id"], r["category"]): r["name"] for r in V.extract_entities(spark, sf_small).collect()}
    slots = V.extract_entity_slots(spark, sf_small).collect()
    assert len({r["line_id"] for r in slots}) == len(slots) == load(spark, sf_small, "search_lines").count()
    for r in slots:
        for category in C.CATEGORIES:
            name = entities.get((r["line_id"], category))
            assert any(category in str(v) and (name is None or name in str(v).replace('\\"', '"')) for v in tuple(r)[1:])
    sentences = V.describe_entities(spark, sf_small).collect()
    assert len(sentences) == len(entities)


def test_recipes_are_compared_on_the_same_names(spark, sf_small):
    rows = {r["recipe"]: r for r in L.compare_recipes(spark, sf_small).collect()}
    assert set(rows) == {r.name for r in L.RECIPES}
    for form in ("grams", "tokens"):
        assert len({rows[r.name]["rows"] for r in L.RECIPES if r.rows == form}) == 1
    assert all(r["accuracy"] == pytest.approx(r["correct"] / r["rows"]) for r in rows.values())


def test_reports_of_single_programs(spark, sf_small):
    weights = {r["feature"]: r["weight"] for r in L.logistic_regression_weights(spark, sf_small).collect()}
    assert set(weights) == {"intercept", *(f"bucket_{i}" for i in range(10))} and any(weights.values())

    predictions = L.one_vs_rest_predictions(spark, sf_small).collect()
    report = {r["split"]: r for r in L.train_one_vs_rest_tagger(spark, sf_small).collect()}
    assert report["test"]["rows"] == len(predictions)
    assert report["test"]["correct"] == sum(r["category"] == r["prediction"] for r in predictions)

    counts = {r["split"]: r["rows"] for r in V.train_term_count_tagger(spark, sf_small).collect()}
    served = {r["split"]: r["rows"] for r in V.train_served_tagger_job(spark, sf_small).collect()}
    assert counts == served
    assert {r["split"] for r in L.train_boosted_tagger(spark, sf_small).collect()} == {"train", "test"}

    lines = {r["category"]: r["lines"] for r in L.train_location_idf_tree(spark, sf_small).collect()}
    assert lines == {"location": load(spark, sf_small, "place_lists").where("place is not null").count(),
                     "merchant": load(spark, sf_small, "merchant_directory").where("name is not null").count()}
    assert not any(r["usable"] for r in L.train_single_class_tagger(spark, sf_small).collect())
