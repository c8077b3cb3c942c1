"""Evaluation of scored rows as small DataFrames: accuracy, margins, ROC and its area.

Inputs have the true ``category``, the ``prediction`` and, for curves, the
``merchant_probability``; an optional weight column ``w`` counts copies.
Everything is a partially aggregated ``groupBy`` or a bucketed running sum, so
no step gathers the scored rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.operators.corpus import LOCATION, MERCHANT
from tagwise.operators.joins import suffix_sums
from tagwise.session import stored


def _weight(df: DataFrame, weight: str | None) -> Column:
    return F.col(weight) if weight and weight in df.columns else F.lit(1.0)


def accuracy(scored: DataFrame, weight: str | None = "w", label: str = "category",
             prediction: str = "prediction") -> DataFrame:
    """``rows, correct, accuracy``."""
    w = _weight(scored, weight)
    hit = F.when(F.col(label) == F.col(prediction), w).otherwise(F.lit(0.0))
    agg = scored.agg(F.sum(w).alias("r"), F.sum(hit).alias("c"))
    return agg.select(F.col("r").cast("bigint").alias("rows"), F.col("c").cast("bigint").alias("correct"),
                      (F.col("c") / F.col("r")).alias("accuracy"))


def accuracy_by(scored: DataFrame, by: str, weight: str | None = "w", label: str = "category",
                prediction: str = "prediction") -> DataFrame:
    """``<by>, rows, correct, accuracy`` per value of ``by`` (for example the split)."""
    w = _weight(scored, weight)
    hit = F.when(F.col(label) == F.col(prediction), w).otherwise(F.lit(0.0))
    agg = scored.groupBy(by).agg(F.sum(w).alias("r"), F.sum(hit).alias("c"))
    return agg.select(by, F.col("r").cast("bigint").alias("rows"), F.col("c").cast("bigint").alias("correct"),
                      (F.col("c") / F.col("r")).alias("accuracy"))


def class_counts(scored: DataFrame, weight: str | None = "w", label: str = "category",
                 prediction: str = "prediction") -> DataFrame:
    """``category, actual, predicted, correct``: the margins of the confusion matrix."""
    w = _weight(scored, weight)
    hit = F.when(F.col(label) == F.col(prediction), w).otherwise(F.lit(0.0))
    roles = F.array(
        F.struct(F.col(label).alias("category"), w.alias("actual"), F.lit(0.0).alias("predicted"),
                 hit.alias("correct")),
        F.struct(F.col(prediction).alias("category"), F.lit(0.0).alias("actual"), w.alias("predicted"),
                 F.lit(0.0).alias("correct")))
    return (scored.select(F.inline(roles)).groupBy("category")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("actual", "predicted", "correct")]))


def _score_counts(scored: DataFrame, score: str, weight: str | None, label: str, *by: str) -> DataFrame:
    """Merchants and locations at each distinct score, stored because the curve reads them several times."""
    w = _weight(scored, weight)
    return stored(scored.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == MERCHANT, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col(label) == LOCATION, w).otherwise(0.0)).alias("neg")), "score-counts")


def roc_curve(scored: DataFrame, score: str = "merchant_probability", weight: str | None = "w",
              label: str = "category") -> DataFrame:
    """``threshold, fpr, tpr``: one point per distinct score, merchants positive."""
    counts = _score_counts(scored, score, weight, label)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p, n = float(totals["p"] or 0.0), float(totals["n"] or 0.0)
    cum = suffix_sums(counts, "threshold", ["pos", "neg"])
    return cum.select("threshold", F.try_divide(F.col("neg_at_or_above"), F.lit(n)).alias("fpr"),
                      F.try_divide(F.col("pos_at_or_above"), F.lit(p)).alias("tpr"))


def area_under_roc(scored: DataFrame, score: str = "merchant_probability", weight: str | None = "w",
                   label: str = "category") -> DataFrame:
    """Trapezoid area under :func:`roc_curve` from (0, 0) to (1, 1).

    Between consecutive thresholds the trapezoid's width is the negatives at
    the lower threshold and its mean height the positives above it plus half
    those at it, so the area is one sum over thresholds.
    """
    return _areas(scored, score, weight, label)


def area_under_roc_by(scored: DataFrame, by: str, score: str = "merchant_probability", weight: str | None = "w",
                      label: str = "category") -> DataFrame:
    """``<by>, area_under_roc``: the area within each group, all groups in one pass."""
    return _areas(scored, score, weight, label, by)


def _areas(scored: DataFrame, score: str, weight: str | None, label: str, *by: str) -> DataFrame:
    counts = _score_counts(scored, score, weight, label, *by)
    cum = suffix_sums(counts, "threshold", ["pos", "neg"], by=by)
    agg = cum.groupBy(*by).agg(F.sum(F.col("neg") * (F.col("pos_at_or_above") - F.col("pos") / 2.0)).alias("a"),
                               F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    # Undefined (null) when the rows hold only one class.
    return agg.select(*by, F.try_divide(F.col("a"), F.col("p") * F.col("n")).alias("area_under_roc"))
