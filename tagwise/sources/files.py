"""CSV name lists and plain text lines, the formats hand-kept lists usually come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_name_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """Read columns of a CSV file by their names in its header, as nullable strings.

    Quotes inside quoted values are doubled; backslashes and white space stay as
    they are. A missing value is null and a quoted empty one is an empty string.

    With ``multi_line``, quoted values may hold line breaks; each file is then
    read by one task.
    """
    table = (spark.read.option("header", True).option("multiLine", multi_line).option("enforceSchema", False)
             .option("escape", '"').option("nullValue", "\0").csv(path))  # else a quoted empty value is null too
    return table.select(*[F.col(f"`{c}`") for c in columns])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, in the column ``value``."""
    return spark.read.text(path)
