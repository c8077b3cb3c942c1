"""Reproducible rebalancing and splitting.

Every decision is a function of a seed and the row's own key, computed with
``md5`` on the executors. Results therefore do not depend on partitioning,
row order or the number of executors, and rows with equal keys always land on
the same side: the copies of an oversampled name, its unigram and bigram rows,
and its case and white-space variants (the key is the normalized name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.functions.text import normalized_key, unit_hash

HOLDOUT = (("train", 0.9), ("test", 0.1))
THREE_WAY = (("train", 0.7), ("test", 0.2), ("validation", 0.1))
STRATIFIED = (("train", 0.8), ("test", 0.2))

# Part 0 of the md5 digest decides splits, part 1 sampling, part 2 what a bounded learner sees.
_SPLIT_PART, _SAMPLE_PART, _FIT_PART = 0, 1, 2


def split_label(u: Column, weights: tuple[tuple[str, float], ...]) -> Column:
    """Map a number in [0, 1) to a split name by consecutive ranges of the weights."""
    total = sum(w for _, w in weights)
    expr, bound = None, 0.0
    for name, weight in weights[:-1]:
        bound += weight / total
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(name)))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def sql_split_label(u: str, weights: tuple[tuple[str, float], ...]) -> str:
    """The DuckDB form of :func:`split_label`."""
    total = sum(w for _, w in weights)
    parts, bound = [], 0.0
    for name, weight in weights[:-1]:
        bound += weight / total
        parts.append(f"WHEN {u} < {bound!r} THEN '{name}'")
    return f"(CASE {' '.join(parts)} ELSE '{weights[-1][0]}' END)"


def assign_split(df: DataFrame, weights: tuple[tuple[str, float], ...] = HOLDOUT,
                 seed: int = 42, key: Column | None = None, out: str = "split") -> DataFrame:
    """Add a split column decided by the seed and the (normalized) name alone.

    Because the decision depends on nothing but the key, a split of each class
    on its own and a split of the pooled table give the same rows: the split is
    stratified by construction.
    """
    key = normalized_key(F.col("name")) if key is None else key
    return df.withColumn(out, split_label(unit_hash(seed, key, _SPLIT_PART), weights))


def _bounded(df: DataFrame, rows: int, max_rows: int, seed: int, key: Column | None) -> DataFrame:
    if rows <= max_rows:
        return df
    key = normalized_key(F.col("name")) if key is None else key
    return df.where(unit_hash(seed, key, _FIT_PART) < F.lit(max_rows / rows))


def bounded_for_fitting(df: DataFrame, max_rows: int, seed: int = 42, key: Column | None = None) -> DataFrame:
    """All rows, or about ``max_rows`` of them chosen by a seeded hash of the name.

    A name's rows stay together. Some learners read their whole input in one
    task; this bounds what they get, however large the corpus grows.
    """
    return _bounded(df, df.count(), max_rows, seed, key)


# Rows that one task of a learner passes over. Trees are grown in hundreds of passes, and with
# fewer rows a pass is mostly the start of tasks and the gathering of their results.
ROWS_PER_FITTING_TASK = 20_000


def sorted_for_fitting(df: DataFrame, max_rows: int, *order: str) -> DataFrame:
    """As :func:`bounded_for_fitting`, sorted for reproducible fits, in as many partitions as the rows are worth at most."""
    rows = df.count()
    tasks = max(1, -(-min(rows, max_rows) // ROWS_PER_FITTING_TASK))
    return _bounded(df, rows, max_rows, 42, None).orderBy(*order).coalesce(tasks)


def downsample(df: DataFrame, fractions: dict[str, float], seed: int = 42,
               key: Column | None = None) -> DataFrame:
    """Keep a seeded share of the rows of some categories and every row of the others."""
    key = normalized_key(F.col("name")) if key is None else key
    u = unit_hash(seed, key, _SAMPLE_PART)
    keep = F.lit(True)
    for category, fraction in fractions.items():
        keep = F.when(F.col("category") == category, u < F.lit(fraction)).otherwise(keep)
    return df.where(keep)
