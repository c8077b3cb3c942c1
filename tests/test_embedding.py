"""Mean word vectors against plain means."""

from __future__ import annotations

import pytest

from tagwise.operators import embedding
from tagwise.operators.embedding import mean_vectors

VECTORS = {"kel": [1.0, 2.0], "spa": [3.0, -2.0], "mall": [0.1, 0.2]}
NAMES = [("Kel Spa", ["kel", "spa"]), ("spa kel", ["spa", "kel"]), ("Kel Kel", ["kel", "kel"]), ("Kel 18", ["kel", "18"]),
         ("18", ["18"]), ("the", []), ("none", None), ("long", ["mall", "kel", "spa"] * 500), ("Kel Spa", ["kel", "spa"])]


@pytest.mark.parametrize("broadcast", [True, False])
def test_embedding_is_the_mean_of_known_words(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(embedding, "MAX_BROADCAST_NUMBERS", 0)
    rows = [*VECTORS.items(), ("kel", [1.0, 2.0]), ("short", [1.0]), ("null", None), ("18", None)]
    vectors = spark.createDataFrame(rows, "word string, vector array<double>")
    names = spark.createDataFrame(NAMES, "name string, tokens array<string>")
    got = mean_vectors(names, vectors, 2).collect()
    assert len(got) == len(NAMES)
    results = {(r["name"], tuple(r["tokens"] or ())): (r["words"], r["known"], r["embedding"]) for r in got}
    for name, tokens in NAMES:
        tokens = tokens or []
        known = [VECTORS[t] for t in tokens if t in VECTORS]
        words, count, vector = results[name, tuple(tokens)]
        assert (words, count) == (len(tokens), len(known))
        assert vector == pytest.approx([sum(v[i] for v in known) / max(1, len(tokens)) for i in range(2)])
    assert results["Kel Spa", ("kel", "spa")] == results["spa kel", ("spa", "kel")]


def test_without_vectors_every_name_is_zeros(spark):
    names = spark.createDataFrame(NAMES, "name string, tokens array<string>")
    got = mean_vectors(names, spark.createDataFrame([], "word string, vector array<double>"), 3)
    assert {(r["known"], tuple(r["embedding"])) for r in got.collect()} == {(0, (0.0, 0.0, 0.0))}
