"""Intermediate tables and small shared expressions of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.session import work_path

WORD = r"[^\x20\x09-\x0D]+"


_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in batches of ``BATCH_ROWS`` at most: their memory grows with a batch's texts."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and a
    table used twice is computed once.
    """
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_test_fold(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by a checksum of the id, on which no model is trained."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A repeatable number from 0 up to 1 for each row."""
    return (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names with underscores in front, as many as it takes to differ from every column."""
    taken, mark = {c.lower() for c in df.columns}, "_"
    while any((mark + n).lower() in taken for n in names):
        mark += "_"
    return [mark + n for n in names]


def with_columns_of(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the fields of a struct column; a field replaces an input column of the same name."""
    taken = {n.lower() for n in names}
    holder, = free_names(df, "result")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.withColumn(holder, result).select(*kept, *[F.col(holder)[n].alias(n) for n in names])
