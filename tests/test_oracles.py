"""Each query with reference SQL must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tagwise.operators import candidates as K
from tagwise.operators import corpus as C
from tagwise.operators import selection as S
from tagwise.plans import bayes as B
from tagwise.plans import known_names as W
from tagwise.plans import names as N
from tagwise.plans import search as Q
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("location_gazetteer", N.location_gazetteer, C.LOCATION_GAZETTEER_SQL),
    ("merchant_gazetteer", N.merchant_gazetteer, C.MERCHANT_GAZETTEER_SQL),
    ("address_place_names", N.address_place_names, C.ADDRESS_PLACE_NAMES_SQL),
    ("corpus_counts", N.corpus_counts, C.CORPUS_COUNTS_SQL),
    ("labelled_names", N.labelled_names, C.LABELLED_NAMES_SQL),
    ("oversampled_locations", N.oversampled_locations, C.OVERSAMPLED_LOCATIONS_SQL),
    ("downsample_locations", N.downsample_locations, N.DOWNSAMPLE_LOCATIONS_SQL),
    ("holdout_split", N.holdout_split, N.HOLDOUT_SPLIT_SQL),
    ("three_way_split", N.three_way_split, N.THREE_WAY_SPLIT_SQL),
    ("stratified_split", N.stratified_split, N.STRATIFIED_SPLIT_SQL),
    ("name_grams", N.name_grams, C.NAME_GRAMS_SQL),
    ("distinct_name_grams", N.distinct_name_grams, C.DISTINCT_NAME_GRAMS_SQL),
    ("token_bags", N.token_bags, C.TOKEN_BAGS_SQL),
    ("name_gram_pairs", N.name_gram_pairs, C.NAME_GRAM_PAIRS_SQL),
    ("leading_tokens", N.leading_tokens, C.LEADING_TOKENS_SQL),
    ("combined_grams", N.combined_grams, C.COMBINED_GRAMS_SQL),
    ("tokenize_queries", Q.tokenize_queries, K.TOKENIZE_QUERIES_SQL),
    ("query_candidates", Q.query_candidates, K.QUERY_CANDIDATES_SQL),
    ("distinct_query_grams", Q.distinct_query_grams, K.DISTINCT_QUERY_GRAMS_SQL),
    ("rank_candidates_by_order", Q.rank_candidates_by_order, K.RANK_CANDIDATES_BY_ORDER_SQL),
    ("rank_candidates_by_length", Q.rank_candidates_by_length, K.RANK_CANDIDATES_BY_LENGTH_SQL),
    ("grams_with_prefix", Q.grams_with_prefix, K.GRAMS_WITH_PREFIX_SQL),
    ("select_by_gram_order", Q.select_by_gram_order, S.SELECT_BY_GRAM_ORDER_SQL),
    ("select_by_char_length", Q.select_by_char_length, S.SELECT_BY_CHAR_LENGTH_SQL),
    ("select_by_weighted_score", Q.select_by_weighted_score, S.SELECT_BY_WEIGHTED_SCORE_SQL),
    ("entities_json", Q.entities_json, Q.ENTITIES_JSON_SQL),
    ("entity_slots", Q.entity_slots, Q.ENTITY_SLOTS_SQL),
    ("entity_sentences", Q.entity_sentences, Q.ENTITY_SENTENCES_SQL),
    ("find_known_names", W.find_known_names, W.FIND_KNOWN_NAMES_SQL),
    ("deals_for_searches", W.deals_for_searches, W.DEALS_FOR_SEARCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    df = job(spark, base)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(base), sql, cols))


BAYES_CASES = [
    ("naive_bayes_weights", B.naive_bayes_weights, B.NAIVE_BAYES_WEIGHTS_SQL),
    ("training_accuracy", B.training_accuracy, B.TRAINING_ACCURACY_SQL),
    ("class_counts", B.class_counts, B.CLASS_COUNTS_SQL),
    ("roc_curve", B.roc_curve, B.ROC_CURVE_SQL),
    ("area_under_roc", B.area_under_roc, B.AREA_UNDER_ROC_SQL),
    ("misclassified_locations", B.misclassified_locations, B.MISCLASSIFIED_LOCATIONS_SQL),
    ("naive_bayes_candidate_scores", B.naive_bayes_candidate_scores, B.NAIVE_BAYES_CANDIDATE_SCORES_SQL),
    ("thresholded_predictions", B.thresholded_predictions, B.THRESHOLDED_PREDICTIONS_SQL),
    ("extract_entities_naive_bayes", B.extract_entities_naive_bayes, B.EXTRACT_ENTITIES_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", BAYES_CASES, ids=[c[0] for c in BAYES_CASES])
def test_bayes_query_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    df = job(spark, base)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(base), sql, cols))
