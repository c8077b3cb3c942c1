"""Closed-form multinomial naive Bayes over term arrays, as DataFrame aggregations.

Fitting is two aggregations: weighted row counts per class (the priors) and
weighted term counts per class (the term weights). Both are partially
aggregated before any shuffle, so a very common term costs no more than a rare
one. Scoring a document adds its terms' weights to the priors; documents are
joined to the term-weight table, which is broadcast only when its size (known
from fitting) is bounded.

With smoothing 1 and two classes:
prior(c) = ln((rows_c + 1) / (rows + 2)),
weight(c, t) = ln((count(c, t) + 1) / (total_c + |V|)).
Class probabilities are the softmax of the two scores; an exact tie goes to
location.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.operators.corpus import LOCATION, MERCHANT
from tagwise.operators.joins import lookup_join
from tagwise.session import stored


@dataclass
class NaiveBayesModel:
    """Fitted priors (two numbers) and the distributed term-weight table."""
    prior_location: float
    prior_merchant: float
    vocabulary: int
    rows: float
    weights: DataFrame   # term, w_location, w_merchant


def fit(rows: DataFrame, terms: str = "terms", weight: str = "w", smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on rows with ``category``, a term array and a row weight (the number of copies)."""
    is_loc = F.col("category") == LOCATION
    stats = rows.agg(F.sum(F.col(weight)).alias("rows"),
                     F.sum(F.when(is_loc, F.col(weight)).otherwise(0.0)).alias("loc")).first()
    total_rows, loc_rows = float(stats["rows"] or 0.0), float(stats["loc"] or 0.0)
    mer_rows = total_rows - loc_rows
    if loc_rows == 0.0 or mer_rows == 0.0:
        raise ValueError("naive Bayes needs rows of both classes")

    counts = (rows.select(F.col("category"), F.col(weight).alias("w"), F.explode(terms).alias("term"))
              .groupBy("term")
              .agg(F.sum(F.when(F.col("category") == LOCATION, F.col("w")).otherwise(0.0)).alias("c_loc"),
                   F.sum(F.when(F.col("category") == MERCHANT, F.col("w")).otherwise(0.0)).alias("c_mer")))
    counts = stored(counts, "term-counts")
    totals = counts.agg(F.count(F.lit(1)).alias("v"), F.sum("c_loc").alias("t_loc"),
                        F.sum("c_mer").alias("t_mer")).first()
    vocab = int(totals["v"])
    t_loc, t_mer = float(totals["t_loc"] or 0.0), float(totals["t_mer"] or 0.0)
    k = 2.0
    prior_loc = math.log((loc_rows + smoothing) / (total_rows + k * smoothing))
    prior_mer = math.log((mer_rows + smoothing) / (total_rows + k * smoothing))
    weights = counts.select(
        "term",
        F.log((F.col("c_loc") + smoothing) / F.lit(t_loc + vocab * smoothing)).alias("w_location"),
        F.log((F.col("c_mer") + smoothing) / F.lit(t_mer + vocab * smoothing)).alias("w_merchant"))
    return NaiveBayesModel(prior_loc, prior_mer, vocab, total_rows, weights)


def weights_table(model: NaiveBayesModel) -> DataFrame:
    """One row per category and vocabulary term: ``category, term, prior, weight``."""
    pairs = F.array(
        F.struct(F.lit(LOCATION).alias("category"), F.lit(model.prior_location).alias("prior"),
                 F.col("w_location").alias("weight")),
        F.struct(F.lit(MERCHANT).alias("category"), F.lit(model.prior_merchant).alias("prior"),
                 F.col("w_merchant").alias("weight")))
    return model.weights.select("term", F.inline(pairs)).select("category", "term", "prior", "weight")


def _decide(s_loc: Column, s_mer: Column) -> tuple[Column, Column, Column]:
    """Predicted category, its probability and the merchant probability, rounded to 6 places."""
    p_mer = F.lit(1.0) / (F.lit(1.0) + F.exp(s_loc - s_mer))
    category = F.when(s_mer > s_loc, F.lit(MERCHANT)).otherwise(F.lit(LOCATION))
    prob = F.round(F.when(s_mer > s_loc, p_mer).otherwise(F.lit(1.0) - p_mer), 6)
    return category, prob, F.round(p_mer, 6)


def score_documents(docs: DataFrame, model: NaiveBayesModel, id_cols: list[str],
                    terms: str = "terms") -> DataFrame:
    """Score documents given as term arrays (repeats count); one output row per id.

    Adds ``s_location, s_merchant, category, probability, merchant_probability``.
    """
    others = [c for c in docs.columns if c not in id_cols]
    exploded = docs.select("*", F.explode_outer(terms).alias("term"))
    joined = lookup_join(exploded, model.weights, "term", "left", model.vocabulary)
    sums = joined.groupBy(*id_cols).agg(
        *[F.first(c).alias(c) for c in others],
        F.sum(F.coalesce(F.col("w_location"), F.lit(0.0))).alias("_a"),
        F.sum(F.coalesce(F.col("w_merchant"), F.lit(0.0))).alias("_b"))
    s_loc = F.lit(model.prior_location) + F.col("_a")
    s_mer = F.lit(model.prior_merchant) + F.col("_b")
    category, prob, p_mer = _decide(s_loc, s_mer)
    return sums.select(
        *docs.columns, s_loc.alias("s_location"), s_mer.alias("s_merchant"),
        category.alias("prediction"), prob.alias("probability"), p_mer.alias("merchant_probability"))


def score_grams(grams: DataFrame, model: NaiveBayesModel, gram: str = "gram") -> DataFrame:
    """Score one-gram documents (each gram counted once): adds ``category`` and ``probability``.

    This is a single lookup join per gram, so it keeps the input's partitioning
    when the weight table is broadcast.
    """
    w = model.weights.withColumnRenamed("term", gram)
    joined = lookup_join(grams, w, gram, "left", model.vocabulary)
    s_loc = F.lit(model.prior_location) + F.coalesce(F.col("w_location"), F.lit(0.0))
    s_mer = F.lit(model.prior_merchant) + F.coalesce(F.col("w_merchant"), F.lit(0.0))
    category, prob, p_mer = _decide(s_loc, s_mer)
    return joined.select(*grams.columns, category.alias("category"), prob.alias("probability"),
                         p_mer.alias("merchant_probability"))
