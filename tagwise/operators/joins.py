"""Joins against lookup tables whose size is checked before broadcasting.

A lookup table (term weights, scored grams) is broadcast only when its row
count, which the caller has already computed, is under a bound; otherwise the
join is a shuffle join, where adaptive execution splits partitions that a hot
key makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table sent whole to every executor: a term and two doubles
# per row keep this around 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def own_exchange(small: DataFrame) -> DataFrame:
    """Give a join side that was grouped on the join key an exchange of its own.

    Adaptive execution splits the hot partitions of a join only when both sides
    are shuffled for the join; a side that is partitioned already would keep a
    key that fills a third of the other side in one task.
    """
    return small.repartition(int(small.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str,
                small_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when ``small_rows <= max_rows``."""
    side = F.broadcast(small) if small_rows <= max_rows else own_exchange(small)
    return big.join(side, on, how)


def suffix_sums(df: DataFrame, order_col: str, value_cols: list[str], buckets: int = 1024,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Add, for each row, the sums of ``value_cols`` over all rows with ``order_col`` >= its own.

    With ``by``, sums run within each group of these columns, all groups in one
    pass. Rows with a null in them are left out.

    Rows are cut into about ``buckets`` ranges of ``order_col`` whose bounds are
    approximate quantiles, so every range holds about the same number of rows
    however the values crowd together. A running sum within each range (one
    window partition per range) is added to the total of all higher ranges,
    taken from a table of at most ``buckets`` rows. Equal values always share
    a range and count each other (a range frame), so a value repeated on many
    rows should be aggregated to one row first; then no step puts more than
    about 1/``buckets`` of the rows in one task.
    """
    from pyspark.ml.feature import Bucketizer
    from pyspark.sql import Window

    bounds = df.approxQuantile(order_col, [i / buckets for i in range(1, buckets)], 0.5 / buckets)
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    with_b = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket",
                        handleInvalid="keep").transform(df.withColumn(order_col, F.col(order_col).cast("double")))
    totals = with_b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    higher = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(higher), F.lit(0.0)).alias(f"_o_{c}")
                                         for c in value_cols])
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col(order_col).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = with_b.select("*", *[F.sum(c).over(within).alias(f"_r_{c}") for c in value_cols])
    joined = running.join(offsets if by else F.broadcast(offsets), [*by, "_bucket"])
    return joined.select(*df.columns, *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"{c}_at_or_above")
                                        for c in value_cols])
