"""Jobs that read text and CSV files, and the reports built on the served tagger."""

from __future__ import annotations

import csv
from collections import Counter

from pyspark.sql import functions as F

from tagwise.functions.text import bigrams, content_tokens
from tagwise.operators.sampling import HOLDOUT, assign_split
from tagwise.plans import demand, learners, served
from tagwise.plans.inputs import load, served_corpus


def test_text_file_gets_the_entities_of_the_log(spark, sf_small, tmp_path):
    queries = [r.query for r in load(spark, sf_small, "search_lines").where(
        "query is not null and query not rlike '[\\r\\n]'").limit(300).collect()]
    (tmp_path / "q.txt").write_bytes("".join(q + "\n" for q in queries).encode())
    model = served.served_model_path(spark, sf_small)
    got = served.extract_entities_from_text(spark, str(tmp_path / "q.txt"), model, str(tmp_path / "out")).collect()
    log = served.extract_entities(spark, sf_small).join(load(spark, sf_small, "search_lines"), "line_id")
    expected = {(r.query, r.category, r.name, r.probability) for r in log.collect() if r.query in set(queries)}
    assert {(r.line, r.category, r.name, r.probability) for r in got} == expected and expected
    assert all(Counter(queries)[r.line] == r.occurrences for r in got)


def test_csv_lists_train_on_the_same_rows(spark, sf_small, tmp_path):
    places = [r.place for r in load(spark, sf_small, "place_lists").where("place is not null").collect()]
    with open(tmp_path / "places.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL)
        writer.writerows([["id", "Locations"], *enumerate(places)])
    columns = ["redemptionAddress_locality_name", "name", "redemptionAddress_city_name"]
    load(spark, sf_small, "deal_listings").select(columns).write.csv(
        str(tmp_path / "listings"), header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = served.train_tagger_from_csv(spark, {str(tmp_path / "places.csv"): "Locations"}, str(tmp_path / "listings"),
                                       str(tmp_path / "model"), multi_line=True)
    expected = served.train_served_tagger_job(spark, sf_small)
    assert {r.split: r.rows for r in got.collect()} == {r.split: r.rows for r in expected.collect()}


def test_token_bags_count_each_label_and_token_once(spark, sf_small):
    corpus = served_corpus(spark, sf_small).select("label", F.explode("tokens").alias("token")).distinct()
    split = assign_split(corpus, HOLDOUT, key=F.col("token")).groupBy("split").count()
    got = {r.split: r for r in learners.train_token_bag_tagger(spark, sf_small).collect()}
    assert {k: r.rows for k, r in got.items()} == {r["split"]: r["count"] for r in split.collect()}
    assert got["train"].accuracy > 0.6


def test_demand_counts_searches_and_listings(spark, sf_small):
    rows = {(r.category, r.name): r for r in demand.entity_demand(spark, sf_small).collect()}
    entities = served.extract_adjacent_entities(spark, sf_small)
    found = entities.join(load(spark, sf_small, "search_lines"), "line_id").collect()
    assert {k: r.lines for k, r in rows.items()} == Counter((r.category, r.name) for r in found)
    users = {(r.category, r.name, r.user_id) for r in found if r.user_id is not None}
    carried = Counter()
    texts = {"merchant": ["name"], "location": ["redemptionAddress_city_name", "redemptionAddress_locality_name"]}
    listings = load(spark, sf_small, "deal_listings").select(*[F.concat(content_tokens(F.col(c)), bigrams(
        content_tokens(F.col(c)))).alias(c) for names in texts.values() for c in names]).collect()
    for listing in listings:
        for category, columns in texts.items():
            carried.update({(category, g) for c in columns for g in listing[c] or []})
    for key, r in rows.items():
        assert r.users == sum(u[:2] == key for u in users) and r.listings == carried[key]
