"""Entity extraction over a table of queries with any candidate scorer.

A line's entities depend only on its content tokens, so the work is done once
per distinct token sequence (the *key*: tokens joined by one space, which is
reversible because tokens hold no white space). The plan is:

1. key every line (map only);
2. ``distinct`` keys — partially aggregated, so a query string that fills a
   third of the log is collapsed on the map side before the shuffle;
3. candidates of each key scored by a pluggable scorer
   (a model's ``transform`` or a broadcast lookup, both map only);
4. the winners of each key found by an aggregation, which keeps one number per
   category under the default policy; other policies gather a key's candidates,
   which are bounded by one query's length;
5. the winners joined back to the lines on the key. The line side is the
   large, skewed one; the winners get an exchange of their own, so adaptive
   execution can split its hot partitions.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import bigrams, content_tokens, drop_stop_words, is_stop_word, normalized_key, tokens
from tagwise.operators.corpus import CATEGORIES
from tagwise.operators.joins import own_exchange
from tagwise.operators.selection import DEFAULT_THRESHOLD, POLICIES, entity_array

# Adds ``category`` and ``probability``, rounded to 6 places, to candidates.
Scorer = Callable[[DataFrame], DataFrame]


def _line_tokens(text: Column, bridge: bool) -> Column:
    """Content tokens; without ``bridge``, with an empty token for each stop word."""
    if bridge:
        return content_tokens(text)
    return F.transform(tokens(text), lambda t: F.when(F.size(drop_stop_words(F.array(t))) > 0, t).otherwise(""))


def keyed_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "query",
                min_tokens: int = 1, bridge: bool = True) -> DataFrame:
    """``id, key`` for lines with at least ``min_tokens`` content tokens.

    With ``min_tokens`` 1 lines without any are kept: their key has no candidates,
    and without that filter each line is tokenized once.
    Without ``bridge`` the key keeps an empty token for each stop word, so that
    words on both sides of it are not neighbours.
    """
    toks = lines.where(F.col(text_col).isNotNull()).select(id_col, _line_tokens(F.col(text_col), bridge).alias("_t"))
    if min_tokens > 1:
        toks = toks.where(F.size(F.filter("_t", lambda t: t != "")) >= min_tokens)
    return toks.select(id_col, F.array_join("_t", " ").alias("key"))


def key_candidates(keys: DataFrame) -> DataFrame:
    """Candidates of each row's key: the columns of ``keys`` with ``gram, n, pos``, a row for each occurrence."""
    words = keys.select("*", F.split("key", " ", -1).alias("_w"))
    found = words.select("*", F.posexplode_outer(F.concat(bigrams(F.col("_w")), "_w")).alias("_at", "gram"))
    # empty tokens stand for stop words, and give no candidate
    found = found.where((F.col("gram") != "") & ~F.col("gram").startswith(" ") & ~F.col("gram").endswith(" "))
    pairs = F.size("_w") - 1
    return found.select(*keys.columns, "gram", F.when(F.col("_at") < pairs, 2).otherwise(1).alias("n"),
                        F.when(F.col("_at") < pairs, F.col("_at")).otherwise(F.col("_at") - pairs).alias("pos"))


def scored_key_candidates(keyed: DataFrame, scorer: Scorer) -> DataFrame:
    """Scored candidates of every distinct key: adds ``category`` and ``probability``."""
    keys = keyed.select("key").distinct()
    return scorer(key_candidates(keys))


def _word_run(words: Column, n: Column, pos: Column) -> Column:
    """``n`` words from position ``pos``, joined by one space."""
    return F.array_join(F.slice(words, pos + 1, n), " ")


def _best_by_order(scored: DataFrame) -> DataFrame:
    """The winners of the policy ``gram_order``.

    More words, then higher probability, then earlier position make one number, whose
    largest value names the winner. So a key's candidates are never gathered or sorted.
    """
    last = (1 << 31) - 1
    rank = (F.shiftleft(F.col("n").cast("long"), 51) + F.shiftleft(F.round(F.col("probability") * 1_000_000).cast("long"), 31)
            + (F.lit(last) - F.col("pos")))
    best = scored.groupBy("key").agg(*[F.max(F.when(F.col("category") == c, rank)).alias(c) for c in CATEGORIES])
    found = best.select("key", F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("rank")) for c in CATEGORIES])))
    n, pos = F.shiftright("rank", 51).cast("int"), (F.lit(last) - F.col("rank").bitwiseAND(last)).cast("int")
    return found.where(F.col("rank").isNotNull()).select(
        "key", "category", _word_run(F.split("key", " ", -1), n, pos).alias("name"),
        (F.shiftright("rank", 31).bitwiseAND((1 << 20) - 1) / 1_000_000).alias("probability"))


def pick_per_key(scored: DataFrame, policy: str = "gram_order",
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``key, category, name, probability`` of the winners of each key."""
    if POLICIES[policy][1]:
        scored = scored.where(F.col("probability") >= threshold)
    if policy == "gram_order":
        return _best_by_order(scored)
    grouped = scored.groupBy("key").agg(F.collect_list(F.struct(
        "gram", "n", "pos", "category", "probability")).alias("_s"))
    winners = grouped.select("key", F.explode_outer(entity_array(F.col("_s"), policy, threshold)).alias("e"))
    return winners.where(F.col("e").isNotNull()).select(
        "key", F.col("e.category").alias("category"), F.col("e.gram").alias("name"),
        F.col("e.probability").alias("probability"))


def extract(lines: DataFrame, scorer: Scorer, policy: str = "gram_order",
            threshold: float = DEFAULT_THRESHOLD, id_col: str = "line_id", text_col: str = "query",
            min_tokens: int = 1, bridge: bool = True) -> DataFrame:
    """``id, category, name, probability``: zero to two entities per line."""
    keyed = keyed_lines(lines, id_col, text_col, min_tokens, bridge)
    winners = pick_per_key(scored_key_candidates(keyed, scorer), policy, threshold)
    return keyed.join(own_exchange(winners), "key", "inner").select(id_col, "category", "name", "probability")


def phrase_occurrences(keys: DataFrame, max_words: int) -> DataFrame:
    """Phrases of up to ``max_words`` words of each key, a row for each occurrence: ``key, gram, n, pos``."""
    words = keys.select("key", F.split("key", " ", -1).alias("_w"))
    starts = words.select("*", F.posexplode_outer("_w").alias("pos", "_first")).where(
        (F.col("_first") != "") & ~is_stop_word(F.col("_first")))
    runs = starts.select("*", F.explode(F.array(*[F.lit(n) for n in range(1, max_words + 1)])).alias("n"))
    last = F.get("_w", F.col("pos") + F.col("n") - 1)  # null behind the end of the text
    return runs.where(~is_stop_word(last)).select("key", _word_run(F.col("_w"), F.col("n"), F.col("pos")).alias("gram"), "n", "pos")


def key_phrases(keys: DataFrame, max_words: int) -> DataFrame:
    """The distinct phrases of each key, with their first position: ``key, gram, n, pos``."""
    return phrase_occurrences(keys, max_words).groupBy("key", "gram", "n").agg(F.min("pos").alias("pos"))


def extract_phrases(lines: DataFrame, scorer: Scorer, max_words: int = 4, threshold: float = DEFAULT_THRESHOLD,
                    id_col: str = "line_id", text_col: str = "query") -> DataFrame:
    """As :func:`extract`, with candidates of up to ``max_words`` words as they stand in the text."""
    keyed = lines.where(F.col(text_col).isNotNull()).select(id_col, normalized_key(F.col(text_col)).alias("key"))
    winners = pick_per_key(scorer(phrase_occurrences(keyed.select("key").distinct(), max_words)), threshold=threshold)
    return keyed.join(own_exchange(winners), "key").select(id_col, "category", "name", "probability")


def entity_arrays_per_key(winners: DataFrame) -> DataFrame:
    """``key, entities``: winners as one array per key, location first (at most two elements)."""
    order = F.when(F.col("category") == "location", 0).otherwise(1)
    grouped = winners.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        order.alias("o"), "category", "name", "probability"))).alias("_e"))
    return grouped.select("key", F.transform("_e", lambda e: F.struct(
        e["category"].alias("category"), e["name"].alias("name"),
        e["probability"].alias("probability"))).alias("entities"))


def extract_arrays(lines: DataFrame, scorer: Scorer, policy: str = "gram_order",
                   threshold: float = DEFAULT_THRESHOLD, id_col: str = "line_id",
                   text_col: str = "query", bridge: bool = True) -> DataFrame:
    """``id, entities`` for every line, including lines with no query (empty array)."""
    keyed = keyed_lines(lines, id_col, text_col, bridge=bridge)
    arrays = entity_arrays_per_key(pick_per_key(scored_key_candidates(keyed, scorer), policy, threshold))
    with_key = lines.select(id_col, F.array_join(_line_tokens(F.col(text_col), bridge), " ").alias("key"))
    return with_key.join(own_exchange(arrays), "key", "left").select(id_col, "entities")
