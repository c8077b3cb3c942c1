"""Parsing tagging requests: a JSON object whose key ``query`` holds the text.

Bodies may use double or single quotes. Anything that is not an object with a
string ``query`` (null, empty, truncated text, arrays, numbers, lists, another
key name) yields a null query rather than an error, so one bad request never
stops a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.session import is_file
from tagwise.sources.tables import SCHEMAS

_PARSE_OPTIONS = {"allowSingleQuotes": "true"}
_END = 8_105_273_964  # a number that marks the end of a body


def request_query(body: Column) -> Column:
    """The string value of key ``query`` of a JSON body, or null.

    The value is parsed as a variant so its JSON type can be checked: numbers,
    booleans, lists and objects are rejected instead of being turned into text.
    """
    # the body must be one value and end where it ends: it is parsed as the first of two elements of a list
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(f",{_END}]")), "array<variant>", _PARSE_OPTIONS)
    whole = (F.size(framed) == 2) & (F.try_variant_get(F.get(framed, F.lit(1)), "$", "long") == _END)
    parsed = F.when(whole, F.try_variant_get(F.get(framed, F.lit(0)), "$.query", "variant"))
    return F.when(F.schema_of_variant(parsed) == F.lit("STRING"),
                  F.variant_get(parsed, "$", "string"))


def read_requests(spark: SparkSession, path: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read request rows with the declared schema, as a table or as a stream."""
    if not stream:
        return spark.read.schema(SCHEMAS["entity_requests"]).parquet(path)
    reader = spark.readStream.schema(SCHEMAS["entity_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, one file as a glob naming only that file.

    A file stream source watches folders; a table kept as a single file is
    turned into a one-name glob (``parent/{file}``) so it can be streamed too.
    """
    if not is_file(spark, path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
