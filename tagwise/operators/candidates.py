"""Candidate entities of search queries.

A query's candidates are its distinct unigrams and bigrams after stop-word
removal, each with its order ``n``, the 0-based position of its first
occurrence in that order's list, and its number of occurrences. They are
computed inside each row with sorted arrays (O(k log k) for k tokens), so
turning a table of queries into candidates needs no shuffle at all, and a very
long pasted line stays one row's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import (
    bigrams, content_tokens, raw_tokens, sql_bigrams, sql_content_tokens)

CANDIDATE_TYPE = "array<struct<gram:string,n:int,pos:int,occurrences:int>>"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Binding an intermediate array this way keeps the optimizer from copying
    its expression into every place that uses it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _sorted_occurrences(grams: Column) -> Column:
    """(gram, position) pairs sorted by gram, then position."""
    return F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("pos"))))


def _run_starts(s: Column) -> Column:
    """Indices where a new gram starts in a sorted (gram, position) array."""
    idx = F.sequence(F.lit(0), F.size(s) - 1)
    starts = F.filter(idx, lambda j: (j == 0) | (F.get(s, j - 1)["gram"] != F.get(s, j)["gram"]))
    return F.when(F.size(s) > 0, starts).otherwise(F.array().cast("array<int>"))


def _distinct_grams(grams: Column, n: int) -> Column:
    """Distinct grams of one order with first position and count, in O(k log k)."""
    def from_sorted(s: Column) -> Column:
        return let(_run_starts(s), lambda starts: F.transform(starts, lambda j, r: F.struct(
            F.get(s, j)["gram"].alias("gram"),
            F.lit(n).alias("n"),
            F.get(s, j)["pos"].alias("pos"),
            (F.coalesce(F.get(starts, r + 1), F.size(s)) - j).alias("occurrences"))))
    return let(_sorted_occurrences(grams), from_sorted)


def candidate_array(toks: Column) -> Column:
    """Candidate structs (gram, n, pos, occurrences) of a content-token array, bigrams first."""
    empty = F.array().cast(CANDIDATE_TYPE)
    return let(F.coalesce(toks, F.array().cast("array<string>")), lambda t: F.coalesce(
        F.concat(_distinct_grams(bigrams(t), 2), _distinct_grams(t, 1)), empty))


def with_candidates(df: DataFrame, tokens_col: str = "tokens", out: str = "candidates") -> DataFrame:
    """Add the candidate array computed from a content-token column."""
    return df.withColumn(out, candidate_array(F.col(tokens_col)))


def line_candidates(lines: DataFrame, id_col: str = "line_id", text_col: str = "query",
                    keep_null: bool = False) -> DataFrame:
    """Per line: content tokens and the candidate array.

    Null queries are dropped unless ``keep_null``, in which case they keep an
    empty candidate array.
    """
    if not keep_null:
        lines = lines.where(F.col(text_col).isNotNull())
    toks = lines.select(id_col, content_tokens(F.col(text_col)).alias("tokens"))
    return with_candidates(toks)


def explode_candidates(df: DataFrame, cands: Column | str, *keep: str) -> DataFrame:
    """One row per element of a candidate array.

    ``inline_outer`` followed by a null filter is used instead of ``inline``:
    the optimizer would otherwise add a ``size(...) > 0`` filter below the
    projection and compute the whole candidate array twice.
    """
    cands = F.col(cands) if isinstance(cands, str) else cands
    return df.select(*keep, F.inline_outer(cands)).where(F.col("gram").isNotNull())


def query_candidates(lines: DataFrame) -> DataFrame:
    """One row per line, order and distinct gram: ``line_id, gram, n, pos, occurrences``."""
    return explode_candidates(line_candidates(lines), "candidates", "line_id")


def distinct_query_grams(lines: DataFrame, min_tokens: int = 2) -> DataFrame:
    """Distinct grams of lines with at least ``min_tokens`` content tokens.

    A unigram never equals a bigram (bigrams hold a space), so no gram of one
    order hides one of the other.
    """
    toks = lines.where(F.col("query").isNotNull()).select("line_id", content_tokens(F.col("query")).alias("tokens"))
    grams = F.when(F.size("tokens") >= min_tokens, F.array_distinct(F.concat(bigrams(F.col("tokens")), "tokens")))
    return toks.select("line_id", F.explode_outer(grams).alias("gram")).where(F.col("gram").isNotNull())


def rank_candidates_by_order(lines: DataFrame) -> DataFrame:
    """Rank each line's candidates: bigrams first, then by position, then by gram."""
    cands = line_candidates(lines)
    keyed = F.array_sort(F.transform("candidates", lambda c: F.struct(
        (-c["n"]).alias("k1"), c["pos"].alias("k2"), c["gram"].alias("k3"), c.alias("c"))))
    ranked = F.transform(keyed, lambda x, i: F.struct(
        x["c"]["gram"].alias("gram"), x["c"]["n"].alias("n"), x["c"]["pos"].alias("pos"),
        (i + 1).alias("rank")))
    return explode_candidates(cands, ranked, "line_id")


def rank_candidates_by_length(lines: DataFrame) -> DataFrame:
    """Rank each line's candidates by character length (code points), longest first."""
    cands = line_candidates(lines)
    keyed = F.array_sort(F.transform("candidates", lambda c: F.struct(
        (-F.length(c["gram"])).alias("k1"), (-c["n"]).alias("k2"), c["pos"].alias("k3"),
        c["gram"].alias("k4"), c.alias("c"))))
    ranked = F.transform(keyed, lambda x, i: F.struct(
        x["c"]["gram"].alias("gram"), x["c"]["n"].alias("n"), x["c"]["pos"].alias("pos"),
        F.length(x["c"]["gram"]).alias("chars"), (i + 1).alias("rank")))
    return explode_candidates(cands, ranked, "line_id")


def grams_with_prefix(lines: DataFrame, prefix: str = "sector") -> DataFrame:
    """Candidates whose gram starts with the prefix (compared exactly)."""
    cands = line_candidates(lines)
    kept = F.filter("candidates", lambda c: c["gram"].startswith(prefix))
    return explode_candidates(cands, kept, "line_id")


def tokenize_queries(lines: DataFrame) -> DataFrame:
    """Raw tokens (single-separator split), tokens without empties, and content tokens."""
    q = F.col("query")
    return (lines.select("line_id", raw_tokens(q).alias("raw_tokens"), content_tokens(q).alias("content_tokens"))
            .select("line_id", "raw_tokens", F.filter("raw_tokens", lambda t: t != F.lit("")).alias("tokens"),
                    "content_tokens"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LINE_GRAMS_SQL = f"""
    WITH toks AS (
        SELECT line_id, {sql_content_tokens('query')} AS t FROM search_lines WHERE query IS NOT NULL),
    grams AS (
        SELECT line_id, len(t) AS k, 1 AS n, unnest(t) AS gram, unnest(range(0, len(t))) AS i FROM toks
        UNION ALL
        SELECT line_id, len(t), 2, unnest({sql_bigrams('t')}), unnest(range(0, greatest(len(t) - 1, 0))) FROM toks)
    SELECT line_id, k, gram, CAST(n AS INTEGER) AS n, CAST(min(i) AS INTEGER) AS pos,
           CAST(count(*) AS INTEGER) AS occurrences
    FROM grams WHERE gram IS NOT NULL GROUP BY line_id, k, n, gram"""

QUERY_CANDIDATES_SQL = f"""
SELECT line_id, gram, n, pos, occurrences FROM ({LINE_GRAMS_SQL})
"""

DISTINCT_QUERY_GRAMS_SQL = f"""
SELECT line_id, gram FROM ({LINE_GRAMS_SQL}) WHERE k >= 2
"""

RANK_CANDIDATES_BY_ORDER_SQL = f"""
SELECT line_id, gram, n, pos,
       CAST(row_number() OVER (PARTITION BY line_id ORDER BY n DESC, pos, gram) AS INTEGER) AS rank
FROM ({LINE_GRAMS_SQL})
"""

RANK_CANDIDATES_BY_LENGTH_SQL = f"""
SELECT line_id, gram, n, pos, CAST(length(gram) AS INTEGER) AS chars,
       CAST(row_number() OVER (PARTITION BY line_id ORDER BY length(gram) DESC, n DESC, pos, gram) AS INTEGER) AS rank
FROM ({LINE_GRAMS_SQL})
"""

GRAMS_WITH_PREFIX_SQL = f"""
SELECT line_id, gram, n, pos, occurrences FROM ({LINE_GRAMS_SQL}) WHERE starts_with(gram, 'sector')
"""

TOKENIZE_QUERIES_SQL = f"""
WITH base AS (
    SELECT line_id, query, lower(query) AS lq,
           regexp_replace(lower(query), '[ \\t\\n\\x0B\\f\\r]+$', '') AS stripped FROM search_lines),
raw AS (
    SELECT line_id, query, CASE WHEN lq IS NULL THEN NULL WHEN lq = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(stripped, '[ \\t\\n\\x0B\\f\\r]') END AS raw_tokens FROM base)
SELECT line_id, raw_tokens, list_filter(raw_tokens, lambda t: t <> '') AS tokens,
       {sql_content_tokens('query')} AS content_tokens
FROM raw
"""
