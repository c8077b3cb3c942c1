"""Declared schemas of the tagger's input tables and a reader that applies them.

Declaring the schema means a job never infers types from data, reads only the
columns it selects (Catalyst prunes the rest at the parquet scan), and fails
early when an input changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Hand-kept place lists stacked: list_name is location, locality, mall or ncr.
    "place_lists": _schema(("entry_id", _L), ("list_name", _S), ("place", _S)),
    # Merchant deal listings with the merchant's redemption address.
    "deal_listings": _schema(
        ("listing_id", _L), ("name", _S), ("category", _S),
        ("redemptionAddress_city_name", _S), ("redemptionAddress_locality_name", _S),
        ("offer_title", _S), ("price", _D), ("listed_at", _TS)),
    # A separately kept list of merchant names.
    "merchant_directory": _schema(("entry_id", _L), ("name", _S)),
    # Free-form address pieces; the export repeats some rows exactly.
    "address_details": _schema(
        ("record_id", _L), ("locality_detail1", _S), ("locality_detail2", _S),
        ("locality_detail3", _S)),
    # The search log: one row per line typed into the search box.
    "search_lines": _schema(("line_id", _L), ("query", _S), ("user_id", _L), ("logged_at", _TS)),
    # Tagging requests in arrival order; bodies are JSON text.
    "entity_requests": _schema(
        ("request_id", _L), ("user_id", _L), ("sent_at", _TS), ("received_at", _TS), ("body", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
