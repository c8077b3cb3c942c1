"""Mean word vectors of token lists, from a table of word vectors of any size.

The vectors stay a table and are joined to the words, so nothing is loaded into
the driver or sent whole to every executor unless it is small. Token lists that
hold the same words are embedded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.joins import lookup_join, own_exchange

#: Numbers in a table of vectors that may be sent whole to every executor, about 100 MB.
MAX_BROADCAST_NUMBERS = 12_000_000


def mean_vectors(rows: DataFrame, vectors: DataFrame, dimensions: int, tokens: str = "tokens") -> DataFrame:
    """Add ``words``, ``known`` and ``embedding`` to rows with a token list.

    ``vectors`` has the columns ``word`` and ``vector``. ``words`` counts the
    tokens and ``known`` those with a vector, repeats included. ``embedding`` is the sum of
    their vectors divided by ``words``: an unknown word counts as zeros, and a list
    without tokens, or null, gives zeros. Order does not matter. Vectors that
    are null or of another length are left out; of a word with several, the smallest is taken.
    """
    usable = vectors.where(F.size("vector") == dimensions).groupBy("word").agg(
        F.min(F.col("vector").cast("array<double>")).alias("vector"))
    keyed = rows.withColumn("_words", F.array_sort(F.coalesce(F.col(tokens), F.array().cast("array<string>"))))
    lists = keyed.select("_words").distinct()
    known = lookup_join(lists.select("_words", F.explode("_words").alias("word")), usable, "word", "inner",
                        vectors.count(), MAX_BROADCAST_NUMBERS // dimensions)
    # a list's vectors are added in the order of its words, so that equal lists get equal sums
    in_order = F.array_sort(F.collect_list(F.struct("word", "vector")))
    zeros = F.array_repeat(F.lit(0.0), dimensions)
    total = F.aggregate(in_order, zeros, lambda s, w: F.zip_with(s, w["vector"], lambda a, b: a + b))
    sums = known.groupBy("_words").agg(F.count("*").cast("int").alias("known"), total.alias("_sum"))
    words = F.size("_words")
    return keyed.join(own_exchange(sums), "_words", "left").select(
        *rows.columns, words.alias("words"), F.coalesce("known", F.lit(0)).alias("known"),
        F.coalesce(F.transform("_sum", lambda x: x / words), zeros).alias("embedding"))
