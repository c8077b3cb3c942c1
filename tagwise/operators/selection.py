"""Choosing at most one entity per query and category from scored candidates.

Scored candidates of one query are kept together as an array of structs
``(gram, n, pos, category, probability)``; a policy picks the best of them with
``array_min`` over an ordering struct, inside the row. A query's candidates
are bounded by its own length, so selection never gathers more than one
query's worth of data, and it needs no window or shuffle.

Candidates below the threshold are filtered out first, so a failing candidate
never blocks a later one.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import sql_content_tokens
from tagwise.operators.candidates import LINE_GRAMS_SQL, line_candidates
from tagwise.operators.corpus import CATEGORIES

DEFAULT_THRESHOLD = 0.7

# Ordering of candidates under each policy: smaller sorts first.
def _gram_order(c: Column) -> list[Column]:
    return [-c["n"], -c["probability"], c["pos"], c["gram"]]


def _char_length(c: Column) -> list[Column]:
    return [-F.length(c["gram"]), -c["probability"], c["pos"], -c["n"], c["gram"]]


def _weighted(c: Column) -> list[Column]:
    return [-(c["probability"] * F.length(c["gram"])), -c["probability"], c["pos"], -c["n"], c["gram"]]


POLICIES: dict[str, tuple[Callable[[Column], list[Column]], bool]] = {
    # name: (ordering, uses the threshold)
    "gram_order": (_gram_order, True),
    "char_length": (_char_length, True),
    "weighted_score": (_weighted, False),
}


def pick(scored: Column, category: str, policy: str = "gram_order",
         threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The winning candidate of one category, or null when none qualifies."""
    order, thresholded = POLICIES[policy]
    if thresholded:
        keep = lambda c: (c["category"] == F.lit(category)) & (c["probability"] >= F.lit(threshold))
    else:
        keep = lambda c: c["category"] == F.lit(category)
    keyed = F.transform(F.filter(scored, keep), lambda c: F.struct(
        *[k.alias(f"k{i}") for i, k in enumerate(order(c))], c.alias("c")))
    return F.array_min(keyed)["c"]


def entity_array(scored: Column, policy: str = "gram_order",
                 threshold: float = DEFAULT_THRESHOLD,
                 categories: tuple[str, ...] = CATEGORIES) -> Column:
    """The picked entities of one query, in category order, as structs."""
    picks = [pick(scored, cat, policy, threshold) for cat in categories]
    return F.filter(F.array(*picks), lambda e: e.isNotNull())


def select_entities(df: DataFrame, id_col: str, scored_col: str = "scored",
                    policy: str = "gram_order", threshold: float = DEFAULT_THRESHOLD,
                    with_weight: bool = False) -> DataFrame:
    """One row per id and category with an entity: ``id, category, name, probability``."""
    ents = df.select(id_col, F.explode_outer(entity_array(F.col(scored_col), policy, threshold)).alias("e")
                     ).where(F.col("e").isNotNull())
    cols = [id_col, F.col("e.category").alias("category"), F.col("e.gram").alias("name"),
            F.col("e.probability").alias("probability")]
    if with_weight:
        cols.append((F.col("e.probability") * F.length("e.gram")).alias("weight"))
    return ents.select(*cols)


def md5_unit(text: Column) -> Column:
    """First eight hex digits of the md5 of the text, as a number in [0, 1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def standin_scores(cands: Column) -> Column:
    """Deterministic scores for candidates, for checking the policies without a model.

    h is the md5-derived number of the gram; the category is merchant when
    h >= 0.5 and the probability is max(h, 1 - h) rounded to 6 places.
    """
    def score(c: Column) -> Column:
        h = md5_unit(c["gram"])
        return F.struct(c["gram"].alias("gram"), c["n"].alias("n"), c["pos"].alias("pos"),
                        F.when(h >= 0.5, F.lit("merchant")).otherwise(F.lit("location")).alias("category"),
                        F.round(F.greatest(h, 1 - h), 6).alias("probability"))
    return F.transform(cands, score)


def standin_scored_lines(lines: DataFrame, keep_null: bool = False) -> DataFrame:
    """Per line: candidates with stand-in scores in the column ``scored``."""
    return line_candidates(lines, keep_null=keep_null).select(
        "line_id", standin_scores(F.col("candidates")).alias("scored"))


def select_by_gram_order(lines: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return select_entities(standin_scored_lines(lines), "line_id", policy="gram_order", threshold=threshold)


def select_by_char_length(lines: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return select_entities(standin_scored_lines(lines), "line_id", policy="char_length", threshold=threshold)


def select_by_weighted_score(lines: DataFrame) -> DataFrame:
    return select_entities(standin_scored_lines(lines), "line_id", policy="weighted_score",
                           with_weight=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the stand-in scored selections.

STANDIN_SCORED_SQL = f"""
    SELECT line_id, gram, n, pos,
           CASE WHEN h >= 0.5 THEN 'merchant' ELSE 'location' END AS category,
           round(greatest(h, 1 - h), 6) AS probability
    FROM (SELECT *, ('0x' || substr(md5(gram), 1, 8))::BIGINT / 4294967296.0 AS h FROM ({LINE_GRAMS_SQL}))"""

SELECT_BY_GRAM_ORDER_SQL = f"""
SELECT line_id, category, gram AS name, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, category
                                 ORDER BY n DESC, probability DESC, pos, gram) AS r
    FROM ({STANDIN_SCORED_SQL}) WHERE probability >= 0.7)
WHERE r = 1
"""

SELECT_BY_CHAR_LENGTH_SQL = f"""
SELECT line_id, category, gram AS name, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, category
                                 ORDER BY length(gram) DESC, probability DESC, pos, n DESC, gram) AS r
    FROM ({STANDIN_SCORED_SQL}) WHERE probability >= 0.7)
WHERE r = 1
"""

SELECT_BY_WEIGHTED_SCORE_SQL = f"""
SELECT line_id, category, gram AS name, probability, probability * length(gram) AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, category
                                 ORDER BY probability * length(gram) DESC, probability DESC, pos, n DESC, gram) AS r
    FROM ({STANDIN_SCORED_SQL}))
WHERE r = 1
"""
