"""The corpus pipeline on the smallest tables: what each stage keeps, and the whole run."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tagwise.llm.near_duplicates import near_duplicate_groups
from tagwise.llm.passages import repeated_passages
from tagwise.llm.tables import read_table, saved


def test_every_stage_keeps_columns_and_does_its_work(spark, sf_small):
    docs, seen = read_table(spark, sf_small, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, saved(stage(spark, docs, sf_small), name)
        seen[name] = (before, docs)
        if name != "packing":
            assert docs.columns == columns and docs.count() > 0
            texts = {r.text for r in before.collect()}
            if name != "repeated_passages":
                assert {r.text for r in docs.collect()} <= texts

    labels = {r.doc_id: r.quality for r in read_table(spark, sf_small, "labels").collect()}
    kept = {r.doc_id for r in seen["quality_classifier"][1].collect()}
    good, bad = ([i in kept for i, q in labels.items() if q == quality] for quality in (1, 0))
    assert sum(good) > 0.8 * len(good) and sum(bad) < 0.5 * len(bad)

    groups = near_duplicate_groups(seen["near_duplicates"][1]).collect()
    assert all(r.component_id == r.id for r in groups)
    assert repeated_passages(seen["repeated_passages"][1]).where("not first").count() == 0
    before, after = (defaultdict(int) for _ in range(2))
    for counts, rows in zip((before, after), seen["source_mixture"]):
        for r in rows.collect():
            counts[r.doc_id] += 1
    assert all(n <= 2 * before[i] for i, n in after.items())


def test_the_run_returns_packed_pieces(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    lengths = defaultdict(int)
    for p in pieces:
        lengths[p.sequence_id] += p.length
    assert len(lengths) > 1 and all(n == 4096 for i, n in lengths.items() if i != max(lengths))


def test_empty_documents_pass_through_every_stage(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, sf_small), name)
    assert docs.count() == 0
