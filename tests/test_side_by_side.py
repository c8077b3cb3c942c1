"""Models are fitted at the same time, on tables in few partitions."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tagwise.operators.models import side_by_side
from tagwise.plans.served import training_rows


def test_work_runs_at_the_same_time_and_keeps_its_order(spark):
    met = Barrier(3, timeout=60)

    def work(n: int) -> int:
        met.wait()  # returns only when three are at work
        return spark.range(n).count()

    assert side_by_side(spark, work, [5, 3, 4]) == [5, 3, 4]


def test_a_failure_is_not_lost(spark):
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda n: 1 // n, [1, 0, 2])


def test_a_small_training_table_has_one_partition_and_all_rows(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        names = spark.range(1000).select(F.concat(F.lit("name "), "id").alias("name"), F.lit("train").alias("split"), F.lit(1).alias("n"),
                                         F.when(F.col("id") % 2 == 0, "location").otherwise("merchant").alias("category"),
                                         (F.col("id") % 2).cast("double").alias("label"))
        train = training_rows(names.repartition(8))
        assert train.rdd.getNumPartitions() == 1
        assert train.count() == 2500  # four copies of every location
        order = [tuple(r) for r in train.select("category", "name", "n", "copy").collect()]
        assert order == sorted(order)
        train.unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
