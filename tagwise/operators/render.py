"""Rendering entities as JSON responses and readable sentences.

Rendering works on a per-query array of entity structs
``(category, name, probability)`` with built-in JSON and string functions, so it
is row-local: a query has at most one entity per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.operators.corpus import LOCATION, MERCHANT

ENTITY_ARRAY_TYPE = "array<struct<category:string,name:string,probability:double>>"


def as_entities(picked: Column) -> Column:
    """Picked candidate structs as ``(category, name, probability)`` structs."""
    return F.transform(picked, lambda c: F.struct(
        c["category"].alias("category"), c["gram"].alias("name"), c["probability"].alias("probability")))


def entities_json_column(entities: Column) -> Column:
    """A JSON array of ``{category, name, probability}``; ``[]`` for an empty or null array."""
    return F.to_json(F.coalesce(entities, F.array().cast(ENTITY_ARRAY_TYPE)))


def entity_of(entities: Column, category: str) -> Column:
    return F.get(F.filter(entities, lambda e: e["category"] == F.lit(category)), 0)


def slot_json(entities: Column, category: str) -> Column:
    """One response object: always ``Category``, plus ``Name`` and ``Probability`` when found.

    ``to_json`` leaves out null fields, so absent values are omitted, not null.
    """
    e = entity_of(entities, category)
    return F.to_json(F.struct(F.lit(category).alias("Category"), e["name"].alias("Name"),
                              e["probability"].alias("Probability")))


def entity_slot_columns(entities: Column) -> list[Column]:
    return [slot_json(entities, LOCATION).alias(LOCATION), slot_json(entities, MERCHANT).alias(MERCHANT)]


def decimal_text(x: Column) -> Column:
    """A probability as a decimal with at most 6 places and no trailing zeros."""
    return F.regexp_replace(x.cast("decimal(20,6)").cast("string"), "\\.?0+$", "")


def sentence(category: Column, name: Column, probability: Column) -> Column:
    """``"<Category> is <name> with a probability of <p>"``."""
    cap = F.concat(F.upper(F.substring(category, 1, 1)), F.substring(category, 2, 1 << 30))
    return F.concat(cap, F.lit(" is "), name, F.lit(" with a probability of "), decimal_text(probability))


def entity_sentences(entities: DataFrame, id_col: str) -> DataFrame:
    """One sentence per entity row."""
    return entities.select(id_col, "category",
                           sentence(F.col("category"), F.col("name"), F.col("probability")).alias("sentence"))


def sql_decimal_text(expr: str) -> str:
    return f"regexp_replace(CAST(CAST({expr} AS DECIMAL(20,6)) AS VARCHAR), '\\.?0+$', '')"


def sql_sentence(category: str, name: str, probability: str) -> str:
    return (f"upper(substr({category}, 1, 1)) || substr({category}, 2) || ' is ' || {name} || "
            f"' with a probability of ' || {sql_decimal_text(probability)}")
