"""A tagger trained from text files, and the counts of its words and word pairs."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import PipelineModel

from tagwise.plans import text_lists


def _write(path, lines, end="\n"):
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def test_text_lists_train_and_tag_a_text_file(spark, tmp_path):
    places = _write(tmp_path / "places.txt", ["Saket", "Saket", "", "North Saket", "Dwarka Sector 9"] * 5)
    merchants = _write(tmp_path / "merchants.txt", ["Pizza Planet", "Planet of Burgers", "Pizza"] * 5, "\r\n")
    queries = ["pizza in SAKET", "Pizza  saket", "saket", "the of", "", "burgers pizza pizza dwarka"]
    (tmp_path / "queries").mkdir()
    _write(tmp_path / "queries" / "a.txt", queries[:2])
    _write(tmp_path / "queries" / "b.txt", queries[2:])
    args = [places, merchants, str(tmp_path / "queries"), str(tmp_path / "model"), str(tmp_path / "entities")]
    got = {r.gram: r for r in text_lists.tag_text_from_lists(spark, *args).collect()}
    assert {g: r.lines for g, r in got.items()} == Counter(
        ["pizza", "saket", "pizza saket"] * 2 + ["burgers", "pizza", "dwarka", "burgers pizza", "pizza pizza", "pizza dwarka"])
    assert got["saket"].category == "location" and got["pizza"].category == "merchant"
    assert all(0.5 <= r.probability <= 1 for r in got.values())
    stages = [type(s).__name__ for s in PipelineModel.load(args[3]).stages]
    assert stages == ["HashingTF", "IDFModel", "DecisionTreeClassificationModel", "IndexToString"]

    entities = spark.read.parquet(args[4]).collect()
    assert {r.line for r in entities} <= {queries[0], queries[1], queries[5]} and entities
    for r in entities:  # the longest sure gram of each category
        sure = [g for g, s in got.items() if s.category == r.category and s.probability >= 0.7
                and set(g.split()) <= set(r.line.lower().split()) and g in " ".join(r.line.lower().replace(" in ", " ").split())]
        assert len(r.name) == max(map(len, sure))
