"""Text column expressions: tokens, stop words, bigrams and split keys.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and work the same in batch and streaming
plans. White space means space, tab, LF, VT, FF and CR; U+00A0 is an ordinary
character that stays inside tokens, as does punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions for the six white-space characters.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE + "+"

# Spark ML's default English stop-word list (StopWordsRemover, "english"),
# 181 words, in the order Spark ships them.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def tokens(text: Column) -> Column:
    """Lower-case the text and split it at white-space runs, dropping empty pieces.

    Null text gives null; blank text gives an empty array.
    """
    return F.filter(F.split(F.lower(text), WHITESPACE_RUN), lambda t: t != F.lit(""))


def raw_tokens(text: Column) -> Column:
    """Split at every single white-space character, as Spark ML's ``Tokenizer`` does.

    Leading and inner empty pieces are kept and trailing ones dropped, so the
    empty string gives ``[""]`` and an all-blank string gives ``[]``.
    """
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, WHITESPACE_RUN + "$", "")
    return (F.when(lowered == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE, -1)))


def is_stop_word(word: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Whether a word is a stop word, ignoring case. The literal ``IN`` list is planned as a hash-set lookup."""
    return F.lower(word).isin(*[F.lit(w) for w in stop_words])


def drop_stop_words(toks: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Remove stop words, ignoring case, keeping order and repeats."""
    return F.filter(toks, lambda t: ~is_stop_word(t, stop_words))


def content_tokens(text: Column) -> Column:
    """Tokens of the text without stop words: the unit every name and query is compared in."""
    return drop_stop_words(tokens(text))


def bigrams(toks: Column) -> Column:
    """Each adjacent pair of tokens joined by one space, in order; ``[]`` for fewer than two."""
    tail = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    return F.transform(tail, lambda x, i: F.concat(F.get(toks, i), F.lit(" "), x))


def phrases(words: Column, n: int) -> Column:
    """Every run of ``n`` words that neither begins nor ends with a stop word, joined by one space, in order."""
    runs = F.transform(words, lambda _, i: F.slice(words, i + 1, n))
    whole = F.filter(runs, lambda r: (F.size(r) == n) & (F.size(drop_stop_words(F.array(r[0], F.element_at(r, -1)))) == 2))
    return F.transform(whole, lambda r: F.array_join(r, " "))


def normalized_key(text: Column) -> Column:
    """The text lower-cased with white-space runs collapsed to one space and trimmed."""
    return F.array_join(tokens(text), " ")


def unit_hash(seed: Column | int, key: Column, part: int = 0) -> Column:
    """A number in [0, 1) fixed by the seed and the key alone.

    It is eight hex digits of ``md5("<seed>:<key>")`` read as an integer and
    divided by 2^32; ``part`` picks which eight digits, so splitting (part 0)
    and sampling (part 1) with one seed stay independent. It does not depend on
    partitioning or row order, unlike ``randomSplit``.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key))
    hexpart = F.substring(digest, 1 + 8 * part, 8)
    return F.conv(hexpart, 16, 10).cast("bigint") / F.lit(4294967296.0)


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


# DuckDB forms of the same expressions, used by the reference SQL of the queries.
SQL_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"
SQL_WS_RUN = "'[ \\t\\n\\x0B\\f\\r]+'"


def sql_tokens(expr: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({expr}), {SQL_WS_RUN}), lambda t: t <> '')"


def sql_content_tokens(expr: str) -> str:
    return f"list_filter({sql_tokens(expr)}, lambda t: NOT list_contains({SQL_STOP_LIST}, t))"


def sql_bigrams(toks: str) -> str:
    return (f"(CASE WHEN len({toks}) < 2 THEN []::VARCHAR[] ELSE "
            f"list_transform(range(1, len({toks})), lambda i: {toks}[i] || ' ' || {toks}[i + 1]) END)")


def sql_normalized_key(expr: str) -> str:
    return f"array_to_string({sql_tokens(expr)}, ' ')"


def sql_unit_hash(seed: str, key: str, part: int = 0) -> str:
    return (f"(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || {key}), {1 + 8 * part}, 8))"
            f"::BIGINT / 4294967296.0)")
