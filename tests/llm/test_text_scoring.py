"""Row-wise operators: rules, quality classifier, language, language model and licences."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tagwise.llm.language import identify_language, train_language_model
from tagwise.llm.language_model import score_by_model, train_window_model
from tagwise.llm.licenses import TEMPLATES, find_licenses
from tagwise.llm.quality_classifier import score_quality, train_compression_model
from tagwise.llm.quality_rules import CompressionBands, keep_by_compression, measure_texts
from tagwise.llm.tables import in_test_fold
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_statistics_equal_a_plain_count(spark, docs, texts, no_docs):
    odd = {200: "a b\na b\n\n a b\nc#", 201: "x y z x y z x y", 202: "\n\n", 203: "a\x1cb c  d"}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    judged = keep_by_compression(measure_texts(rows)).collect()
    assert len(judged) == len(texts) + len(odd)
    for r in judged:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == statistics((texts | odd)[r.doc_id])
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r.kept and r.base_failed)
    assert {r.doc_id for r in judged if r.kept} >= {1, 2, 14}
    assert keep_by_compression(measure_texts(no_docs)).count() == 0


def test_compression_bands_reject_what_base_rules_pass(spark, docs):
    numbers = " ".join(f"{i * 7919 % 65536:016b}" for i in range(200))  # made-up filler, all words differ
    rows = docs.select("text").union(spark.createDataFrame([(numbers,)], "text string"))
    judged = keep_by_compression(measure_texts(rows)).where(F.col("text") == numbers).first()
    assert not judged.base_failed and not judged.kept


def test_the_end_of_a_text_is_judged(spark):
    plain = prose(8, 400)[:2048]
    tail = plain + "a" * 500  # made up for the test: an end that is shorter than half a chunk and repeats itself
    rows = spark.createDataFrame([(plain,), (tail,)], "text string")
    got = {r.text: r.bad_chunk_share for r in measure_texts(rows, bands=CompressionBands(chunk=(1.0, 2.1))).collect()}
    assert got[plain] == 0 and got[tail] > 0.5


def test_copies_of_a_text_change_no_other_verdict(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    copied = rows.where("length(text) between 500 and 700").orderBy("doc_id").first().text
    copies = spark.range(3000).select((-1 - F.col("id")).alias("doc_id"), F.lit(copied).alias("text"))
    before, after = ({r.doc_id: r.kept for r in keep_by_compression(measure_texts(x)).where("doc_id >= 0").collect()}
                     for x in (rows, rows.union(copies)))
    assert before == after and any(before.values())


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return (spark.read.parquet(f"{sf_mid}/documents.parquet"), spark.read.parquet(f"{sf_mid}/labels.parquet"))


def test_quality_on_held_out_labels(spark, tables, docs, no_docs):
    documents, labels = tables
    model = train_compression_model(documents, labels.where(~in_test_fold(F.col("doc_id"))))
    scored = score_quality(documents, model).join(labels, "doc_id").where(in_test_fold(F.col("doc_id"))).collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.9 * len(good) * len(bad)
    own = score_quality(docs, model)
    assert sorted(own.columns) == sorted([*docs.columns, "predicted"])
    scores = {r.doc_id: r.score for r in own.collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2] and scores[4] == scores[5]
    assert score_quality(no_docs, model).count() == 0
    blind = train_compression_model(no_docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, blind).collect()} == {0.5}


def test_language_on_held_out_texts(spark, tables, docs, no_docs):
    documents, _ = tables
    model = train_language_model(documents.where(~in_test_fold(F.col("doc_id"))))
    held_out = identify_language(documents, model).where(in_test_fold(F.col("doc_id"))).collect()
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.95 * len(held_out)
    own = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert {own[i].lang_pred for i in (4, 5, 6)} == {"und"} and own[7].lang_pred in model.languages
    assert all(0 <= r.score <= 1 for r in own.values())
    assert identify_language(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_language(docs, train_language_model(no_docs)).collect()} == {"und"}


def test_language_of_unspaced_and_marked_text(spark):
    known = {"en": "OpenAI released a new model and the world is watching it", "zh": "今天天气很好，我们去公园散步。人工智能正在改变世界，模型越来越大。",
             "hi": "हिन्दी भारत की एक भाषा है और बहुत लोग इसे बोलते हैं", "fr": "l'été dernier, la forêt était très âgée et l'élève a mangé",
             "mr": "ह भ ब"}  # single letters, as if words were cut at their marks
    examples = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(known.items())],
                                     "doc_id long, text string, lang string")
    model = train_language_model(examples)
    asked = {"OpenAI，人工智能正在改变世界，我们去公园散步。": "zh", "हिन्दी": "hi",
             unicodedata.normalize("NFD", "été âgée élève"): "fr"}
    asked |= {"❤️": "und", "1️⃣ 2": "und", "\u0301": "und"}  # a mark alone is no letter
    rows = spark.createDataFrame([(text,) for text in asked], "text string")
    assert {r.text: r.lang_pred for r in identify_language(rows, model).collect()} == asked
    assert {"हिन्दी", "人工智能正在改变世界"} <= model.words


def test_language_model_prefers_natural_order(spark, no_docs, docs):
    lines = [(i, " ".join(["red", "green", "blue", "white"][(i + k) % 4] for k in range(60))) for i in range(400)]
    rows = spark.createDataFrame(lines, "doc_id long, text string")
    model = train_window_model(rows, training_share=0.5, frequent=8, tiers=4)
    ordered, mixed = "red green blue white red green blue white", "red red blue green white white green blue"
    scores = {r.text: r.score for r in score_by_model(spark.createDataFrame([(ordered,), (mixed,)], "text string"), model)
              .collect()}
    assert scores[ordered] > scores[mixed] + 0.5
    own = {r.doc_id: r for r in score_by_model(docs, model).collect()}
    assert own[4].score is None and own[5].n_words == 0
    assert own[1].log_prob < 0 and own[1].log_prob == pytest.approx(own[2].log_prob)
    assert score_by_model(no_docs, train_window_model(no_docs)).count() == 0


def test_licences_with_edits_and_odd_texts(spark, docs, no_docs):
    grant = ("PERMISSION is hereby granted, free of charge, to any PERSON obtaining a copy of this software and its "
             "documentation files, to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, modify, merge, publish, distribute, and/or sell copies of the Software")
    rows = spark.createDataFrame([(1, "Été. Released under the MIT License. More", 5), (2, "x " * 50 + grant, 5),
                                  (3, "released the license under", 5), (4, None, 5), (5, "", 5)],
                                 "doc_id long, text string, start int")
    found = {r.doc_id: r for r in find_licenses(rows).collect()}
    assert set(found) == {1, 2} and {r.license for r in found.values()} == {"MIT"}
    assert (found[1].start, found[1].end, found[1].coverage) == (5, 35, 1.0)
    assert 0.8 <= found[2].coverage < 1 and found[2].start == 100
    assert find_licenses(docs).count() == find_licenses(no_docs).count() == 0


def test_versions_and_variants_of_licences_are_told_apart(spark):
    around = "Some words before it. {} And some after it, with version 7 of nothing."
    asked = {around.format(text.replace("_", "")): name for name, text in TEMPLATES}
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    asked |= {gnu.format("General Public License", "2"): "GPL-2.0-or-later",
              gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
              gnu.format("General Public License", "9"): None,  # no such version
              "Released under the XYZ License.": None, "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
              "Creative Commons Attribution-NonCommercial 4.0 International License": None,  # too little of the notice
              "this work is licensed under a creative commons attribution-noncommercial 4.0 license": "CC-BY-NC-4.0"}
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(asked)], "doc_id long, text string")
    found = {}
    for r in find_licenses(rows).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {text: found.get(i) for i, text in enumerate(asked)} == {t: name and [name] for t, name in asked.items()}
