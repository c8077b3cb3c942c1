"""Frequent grams are scored once and looked up, with the results of scoring every candidate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagwise.operators import extraction, models
from tagwise.plans import served

LINES = [(i, text) for i, text in enumerate(["kel spa in saket", "kel spa", "Kel  Spa", "saket kel kel", "rare name", "in", None] * 5)]


@pytest.fixture
def scored(monkeypatch):
    """Grams that the model was asked for, with a plain function of the text as the model."""
    asked = []

    def scorer(cands):
        asked.append([r["gram"] for r in cands.select("gram").collect()])
        part = F.crc32(F.col("gram").cast("binary"))
        return cands.withColumn("category", F.when(part % 2 == 0, "merchant").otherwise("location")).withColumn(
            "probability", F.round(0.5 + (part % 1000) / 2000, 6))

    monkeypatch.setattr(models, "gram_scorer", lambda model: scorer)
    return asked


@pytest.mark.parametrize("max_known", [0, 1, 3, 100])
def test_lookups_change_no_score(spark, scored, max_known):
    lines = spark.createDataFrame(LINES, "line_id long, query string")
    cands = extraction.key_candidates(extraction.keyed_lines(lines))
    plain = sorted(map(tuple, models.gram_scorer(None)(cands).collect()))
    every = scored.pop()
    got = models.repeated_gram_scorer(None, max_known)(cands)
    assert sorted(map(tuple, got.collect())) == plain and plain
    assert len(scored[0]) == len(set(scored[0])) <= max_known
    assert sum(map(len, scored)) < len(every) or max_known == 0


def test_search_jobs_score_a_repeated_gram_once(spark, scored, tmp_path):
    spark.createDataFrame(LINES, "line_id long, query string").write.parquet(str(tmp_path / "search_lines.parquet"))
    rows = served.score_line_grams(spark, str(tmp_path), None).collect()
    assert len({(r["line_id"], r["gram"]) for r in rows}) == len(rows) > 30
    assert [sorted(a) for a in scored] == [sorted({r["gram"] for r in rows})]


def test_winners_are_found_without_gathering_candidates(spark, scored):
    lines = spark.createDataFrame(LINES, "line_id long, query string")
    for found in (extraction.extract(lines, models.gram_scorer(None)), extraction.extract_phrases(lines, models.gram_scorer(None))):
        assert "collect_list" not in found._jdf.queryExecution().toString()
