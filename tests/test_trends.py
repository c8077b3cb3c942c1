"""Daily counts from a stream with late, repeated and out-of-order deliveries, and its micro-batch report."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagwise.plans.bayes import bayes_scorer, fit_tagger
from tagwise.sources.requests import read_requests
from tagwise.sources.tables import SCHEMAS, table_path
from tagwise.streaming import trends
from tagwise.streaming.requests import batch_timings, run_to_end
from tagwise.streaming.trends import count_names, first_deliveries, update_trends, with_names

START = datetime(2026, 3, 30, 12)


def scorer(candidates):
    """Every word pair is a merchant and every single word a place, so the first word of a query wins."""
    return candidates.withColumn("category", F.when(F.col("n") == 2, "merchant").otherwise("location")).withColumn(
        "probability", F.lit(0.9))


def counts(df):
    return Counter({(str(r.day), r.category, r.name): r.requests for r in df.collect()})


# Requests made up for the test: id, day sent, minute received, query
BATCHES = [
    [(1, 0, 10, "kel spa"), (1, 0, 30, "kel spa"), (2, 0, 20, "saket"), (3, 1, 25, None), (4, -2, 26, "saket")],
    # 1 comes again, 2 turns out to have an earlier delivery with another text, 5 is new and late
    [(1, 0, 50, "kel spa"), (2, 1, 15, "kel cafe"), (5, -2, 60, "saket"), (2_000_001, 1, 61, "saket")],
    [(2, 0, 70, "saket"), (4, -2, 5, ""), (5, -2, 60, "saket")],
]


def write_batch(spark, rows, path):
    body = lambda q: None if q is None else '{"query": "%s"}' % q
    table = [(i, 7, START + timedelta(days=day), START + timedelta(minutes=minute), body(q)) for i, day, minute, q in rows]
    spark.createDataFrame(table, SCHEMAS["entity_requests"]).coalesce(1).write.parquet(path)


def test_counts_follow_the_earliest_delivery(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / d) for d in ("inbox", "out", "checkpoint"))
    seen = []
    for k, rows in enumerate(BATCHES):
        write_batch(spark, rows, f"{inbox}/{k}")
        seen += rows
        got = counts(update_trends(spark, f"{inbox}/*", scorer, out, checkpoint))  # each call restarts the stream
        first = {}
        for row in sorted(seen, key=lambda r: r[2]):
            first.setdefault(row[0], row)
        plain = Counter()
        for _, day, _, query in first.values():
            words = (query or "").split()
            names = [("location", words[0])] if words else []
            names += [("merchant", query)] if len(words) == 2 else []
            plain.update((str((START + timedelta(days=day)).date()), *name) for name in names)
        assert got == plain


def test_stream_equals_batch_over_the_table(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(trends, "ID_RANGE", 100)
    base = os.path.join(data_root, "sf0.001")
    tagger = bayes_scorer(fit_tagger(spark, base))
    requests = read_requests(spark, table_path(base, "entity_requests"))
    expected = counts(count_names(with_names(first_deliveries(requests), tagger)))
    assert sum(expected.values()) > 100
    # deal the rows at random, so that deliveries arrive in any order
    for k in range(3):
        requests.where(F.pmod(F.xxhash64("request_id", "received_at"), F.lit(3)) == k).coalesce(1).write.parquet(
            str(tmp_path / "inbox" / str(k)))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    got = update_trends(spark, str(tmp_path / "inbox" / "*"), tagger, out, checkpoint, max_files_per_trigger=1)
    assert counts(got) == expected

    # the last micro-batch is replayed after a failure that came before Spark noted its end
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    assert last == 2
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    assert counts(update_trends(spark, str(tmp_path / "inbox" / "*"), tagger, out, checkpoint)) == expected


def test_every_micro_batch_is_reported_once(spark, tmp_path):
    inbox, out, checkpoint, timings = (str(tmp_path / d) for d in ("inbox", "out", "checkpoint", "timings"))
    assert batch_timings(spark, timings).count() == 0
    for k, rows in enumerate(BATCHES):
        write_batch(spark, rows, f"{inbox}/{k}")
        if k:
            run_to_end(spark, f"{inbox}/*", scorer, out, checkpoint, max_files_per_trigger=1, timings_path=timings)
    got = batch_timings(spark, timings).orderBy("batch_id").collect()
    assert [(r.batch_id, r.requests) for r in got] == [(k, len(rows)) for k, rows in enumerate(BATCHES)]
    assert all(r.seconds > 0 for r in got)
