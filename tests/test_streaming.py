"""The request stream: equal to the batch result, whatever the batches, across stops and replays."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagwise.plans.bayes import bayes_scorer, fit_tagger
from tagwise.sources.requests import read_requests
from tagwise.sources.tables import table_path
from tagwise.streaming.requests import request_entities, run_to_end, tagged_requests


def _as_dict(df):
    return {r["request_id"]: json.loads(r["entities"]) for r in df.collect()}


@pytest.fixture(scope="module")
def setup(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    scorer = bayes_scorer(fit_tagger(spark, base))
    requests = read_requests(spark, table_path(base, "entity_requests"))
    expected = _as_dict(request_entities(requests, scorer))
    # Three request files in arrival order; the last repeats rows of the first, as redeliveries do.
    work = tempfile.mkdtemp(prefix="tagwise-stream-")
    ordered = requests.withColumn("part", F.ntile(2).over(Window.orderBy("received_at", "request_id")))
    parts = [ordered.where(F.col("part") == k).drop("part") for k in (1, 2)]
    parts.append(parts[0].limit(40))
    staged = []
    for k, part in enumerate(parts):
        path = os.path.join(work, f"stage-{k}")
        part.coalesce(1).write.parquet(path)
        staged.append([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0])
    return spark, scorer, expected, work, staged


def _feed(inbox, staged, upto):
    for k in range(upto):
        target = os.path.join(inbox, f"requests-{k}.parquet")
        if not os.path.exists(target):
            os.link(staged[k], target)


def test_stream_matches_batch_across_restart_and_replay(setup):
    spark, scorer, expected, work, staged = setup
    inbox, out, ckpt = (os.path.join(work, d) for d in ("inbox", "out", "ckpt"))
    os.makedirs(inbox)
    _feed(inbox, staged, 1)
    first = _as_dict(run_to_end(spark, inbox, scorer, out, ckpt, max_files_per_trigger=1))
    assert set(first) < set(expected)

    # Stop, more files arrive, restart from the checkpoint.
    _feed(inbox, staged, 3)
    run_to_end(spark, inbox, scorer, out, ckpt, max_files_per_trigger=1)

    # A failure after the sink wrote a batch but before Spark marked it done:
    # the batch is replayed under the same id and must not add rows.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    result = run_to_end(spark, inbox, scorer, out, ckpt, max_files_per_trigger=1)

    got = _as_dict(result)
    assert result.count() == len(got)
    assert got == expected


def test_every_request_gets_an_array(setup):
    _, _, expected, _, _ = setup
    assert all(isinstance(v, list) and len(v) <= 2 for v in expected.values())
    for v in expected.values():
        cats = [e["category"] for e in v]
        assert cats == sorted(cats) and len(set(cats)) == len(cats)
        assert all(0.5 <= e["probability"] <= 1.0 for e in v)


def test_empty_inbox_gives_an_empty_table(setup):
    spark, scorer, _, work, _ = setup
    inbox = os.path.join(work, "empty-inbox")
    os.makedirs(inbox)
    result = run_to_end(spark, inbox, scorer, os.path.join(work, "empty-out"), os.path.join(work, "empty-ckpt"))
    assert result.columns == ["request_id", "entities"] and result.count() == 0
