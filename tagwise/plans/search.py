"""Jobs over the search log and the request table: tokens, candidates, selection and rendering.

The selection jobs here score candidates with a deterministic md5-based
stand-in instead of a model, so the policies and renderers can be checked on
the whole search log without training; the model-backed versions live in
:mod:`tagwise.plans.served`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.operators import candidates as K
from tagwise.operators import selection as S
from tagwise.operators.render import (
    as_entities, entities_json_column, entity_slot_columns, sql_sentence)
from tagwise.operators import render as R
from tagwise.plans.inputs import load
from tagwise.sources.requests import request_query


def tokenize_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, collapsed and content tokens of every search line."""
    return K.tokenize_queries(load(spark, base_dir, "search_lines"))


def query_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate entity of every search line."""
    return K.query_candidates(load(spark, base_dir, "search_lines"))


def distinct_query_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct grams of every multi-word search line."""
    return K.distinct_query_grams(load(spark, base_dir, "search_lines"))


def rank_candidates_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's candidates ranked bigrams first, then by position."""
    return K.rank_candidates_by_order(load(spark, base_dir, "search_lines"))


def rank_candidates_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's candidates ranked longest text first."""
    return K.rank_candidates_by_length(load(spark, base_dir, "search_lines"))


def grams_with_prefix(spark: SparkSession, base_dir: str, prefix: str = "sector") -> DataFrame:
    """Candidates starting with a prefix."""
    return K.grams_with_prefix(load(spark, base_dir, "search_lines"), prefix)


def select_by_gram_order(spark: SparkSession, base_dir: str, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Per line and class, the first candidate above the threshold, bigrams first."""
    return S.select_by_gram_order(load(spark, base_dir, "search_lines"), threshold)


def select_by_char_length(spark: SparkSession, base_dir: str, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Per line and class, the longest candidate above the threshold."""
    return S.select_by_char_length(load(spark, base_dir, "search_lines"), threshold)


def select_by_weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and class, the candidate with the highest probability times length."""
    return S.select_by_weighted_score(load(spark, base_dir, "search_lines"))


def _standin_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = S.standin_scored_lines(load(spark, base_dir, "search_lines"), keep_null=True)
    return scored.select("line_id", as_entities(S.entity_array(F.col("scored"))).alias("entities"))


def entities_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every search line's selected entities as a JSON response array."""
    return _standin_entities(spark, base_dir).select(
        "line_id", entities_json_column(F.col("entities")).alias("entities"))


def entity_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every search line's entities as one JSON object per category."""
    return _standin_entities(spark, base_dir).select("line_id", *entity_slot_columns(F.col("entities")))


def entity_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each selected entity as a readable sentence."""
    return R.entity_sentences(S.select_by_gram_order(load(spark, base_dir, "search_lines")), "line_id")


def request_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The query text of every distinct request, null when the body is malformed.

    Copies of a request share a body, so one row per request id is kept with a
    partially aggregated ``groupBy``.
    """
    requests = load(spark, base_dir, "entity_requests")
    return (requests.groupBy("request_id").agg(F.min("body").alias("body"))
            .select("request_id", request_query(F.col("body")).alias("query")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_STANDIN_PICKS_SQL = S.SELECT_BY_GRAM_ORDER_SQL

ENTITIES_JSON_SQL = f"""
SELECT l.line_id,
       coalesce(CAST(to_json(list({{'category': e.category, 'name': e.name, 'probability': e.probability}}
                                  ORDER BY e.category) FILTER (WHERE e.category IS NOT NULL)) AS VARCHAR), '[]')
         AS entities
FROM search_lines l LEFT JOIN ({_STANDIN_PICKS_SQL}) e ON l.line_id = e.line_id
GROUP BY l.line_id
"""

ENTITY_SLOTS_SQL = f"""
SELECT l.line_id,
       CASE WHEN lo.name IS NULL THEN '{{"Category":"location"}}'
            ELSE CAST(to_json({{'Category': 'location', 'Name': lo.name, 'Probability': lo.probability}}) AS VARCHAR)
       END AS location,
       CASE WHEN me.name IS NULL THEN '{{"Category":"merchant"}}'
            ELSE CAST(to_json({{'Category': 'merchant', 'Name': me.name, 'Probability': me.probability}}) AS VARCHAR)
       END AS merchant
FROM search_lines l
LEFT JOIN ({_STANDIN_PICKS_SQL}) lo ON l.line_id = lo.line_id AND lo.category = 'location'
LEFT JOIN ({_STANDIN_PICKS_SQL}) me ON l.line_id = me.line_id AND me.category = 'merchant'
"""

ENTITY_SENTENCES_SQL = f"""
SELECT line_id, category, {sql_sentence('category', 'name', 'probability')} AS sentence
FROM ({_STANDIN_PICKS_SQL})
"""
