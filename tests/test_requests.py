"""Parsing request bodies: only a JSON object with a string ``query`` yields a query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagwise.sources.requests import request_query

# Request bodies made up for the test, one per kind of well-formed and malformed input.
BODIES = [
    ('{"query": "pizza in sector 18"}', "pizza in sector 18"),
    ("{'query': 'Pizza  Hut Saket'}", "Pizza  Hut Saket"),
    ('{"user": 7, "query": "dominos"}', "dominos"),
    ('{"query": "caf\\u00e9 \\"blue\\""}', 'café "blue"'),
    ('{"Query": "dominos"}', None),
    ('{"q": "dominos"}', None),
    ('{"query": null}', None),
    ('{"query": 42}', None),
    ('{"query": ["a", "b"]}', None),
    ('{"query": {"text": "a"}}', None),
    ('{"query": "pizza', None),
    ("not json at all", None),
    ('["query", "pizza"]', None),
    ('{"query": "x"} trailing', None),
    ('{"query": "x"}}', None),
    ('{"query": "x"}, "y": {"query": "z"}', None),
    ('{"query": "x"}, "z": 0', None),
    ('{"query": "x"}, {"query": "y"}', None),
    ('{"query": "x"}, 7], [{"query": "x"}', None),
    ('{"query": "x"}{"query": "y"}', None),
    ('{"query": "x",}', None),
    ('[{"query": "x"}]', None),
    ('"query"', None),
    ('7', None),
    (' \n{"query": " x "} ', " x "),
    ("", None),
    (None, None),
    ("{'query': 'joe's pizza'}", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "request_id bigint, body string")
    rows = df.select("request_id", request_query(F.col("body")).alias("query")).collect()
    return {r["request_id"]: r["query"] for r in rows}


@pytest.mark.parametrize("i", range(len(BODIES)))
def test_body(parsed, i):
    assert parsed[i] == BODIES[i][1], BODIES[i][0]
