"""Model-backed jobs: laws of their reports and a brute-force check of extraction."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tagwise.operators.candidates import query_candidates
from tagwise.operators.models import gram_scorer
from tagwise.operators.selection import DEFAULT_THRESHOLD
from tagwise.plans import learners as L
from tagwise.plans import served as V
from tagwise.plans.inputs import load


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_served_accuracy_report(spark, small):
    rows = {r["split"]: r for r in V.train_served_tagger_job(spark, small).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r["rows"] > 0 and 0.0 <= r["accuracy"] <= 1.0


def test_extract_entities_equals_brute_force(spark, small):
    """Per line and category: the first candidate at or above the threshold, bigrams first."""
    model = V.served_model(spark, small)
    cands = query_candidates(load(spark, small, "search_lines")).select("line_id", "gram", "n", "pos")
    grams = cands.select("gram").distinct()
    scored = {r["gram"]: (r["category"], r["probability"])
              for r in gram_scorer(model)(grams).collect()}
    best: dict[tuple[int, str], tuple] = {}
    for r in cands.collect():
        cat, p = scored[r["gram"]]
        if p < DEFAULT_THRESHOLD:
            continue
        key = (-r["n"], -p, r["pos"], r["gram"])
        cur = best.get((r["line_id"], cat))
        if cur is None or key < cur[0]:
            best[(r["line_id"], cat)] = (key, r["gram"], p)
    expected = {k: (v[1], v[2]) for k, v in best.items()}
    got = {(r["line_id"], r["category"]): (r["name"], r["probability"])
           for r in V.extract_entities(spark, small).collect()}
    assert got.keys() == expected.keys()
    for k, (name, p) in got.items():
        assert name == expected[k][0] and math.isclose(p, expected[k][1], abs_tol=1e-9)


def test_reloaded_model_scores_the_same(spark, small):
    cols = ["line_id", "gram", "category", "probability"]
    a = sorted(tuple(r) for r in V.score_query_grams(spark, small).select(cols).collect())
    b = sorted(tuple(r) for r in V.reload_model_scores(spark, small).select(cols).collect())
    assert a == b and len(a) > 0


def test_logistic_tagger_laws(spark, mid):
    rows = {r["split"]: r for r in L.train_logistic_tagger(spark, mid).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r["rows"] > 0 and 0.0 <= r["accuracy"] <= 1.0
        assert r["area_under_roc"] is None or 0.0 <= r["area_under_roc"] <= 1.0


def test_decision_tree_margins_balance(spark, mid):
    rows = L.train_decision_tree_tagger(spark, mid).collect()
    actual = sum(r["actual"] for r in rows)
    assert actual == sum(r["predicted"] for r in rows) > 0
    assert all(0 <= r["correct"] <= min(r["actual"], r["predicted"]) for r in rows)


def test_decision_tree_nodes_form_a_tree(spark, mid):
    nodes = L.decision_tree_nodes(spark, mid).collect()
    ids = {r["node_id"] for r in nodes}
    assert 0 in ids
    for r in nodes:
        if r["left_child"] is not None and r["left_child"] >= 0:
            assert r["left_child"] in ids and r["right_child"] in ids
        assert r["depth"] <= 5


def test_loss_history_is_recorded(spark, mid):
    losses = [r["loss"] for r in L.loss_history(spark, mid).orderBy("iteration").collect()]
    assert losses and all(math.isfinite(x) for x in losses)
    assert losses[-1] <= losses[0] + 1e-9


def test_naive_bayes_tagger_splits(spark, mid):
    rows = {r["split"]: r for r in L.train_naive_bayes_tagger(spark, mid).collect()}
    assert set(rows) == {"train", "test", "validation"}
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows.values())


def test_repeated_holdout_gives_one_row_per_seed(spark, mid):
    rows = L.repeated_holdout(spark, mid).collect()
    assert len(rows) == len(L.REPEATED_SEEDS)
    assert all(r["rows"] > 0 and 0.0 <= r["accuracy"] <= 1.0 for r in rows)
