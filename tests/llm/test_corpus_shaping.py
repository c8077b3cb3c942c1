"""Packing, mixing, repeated passages and near vectors."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwise.llm.lattice import closest_lattice_point, near_vector_groups
from tagwise.llm.mixing import mix_to_targets, repeat_by_mix
from tagwise.llm.packing import pack_documents, plan_windows
from tagwise.llm.passages import cut_passages, repeated_passages
from tests.llm.conftest import prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(spark, docs, texts, no_docs):
    pieces = pack_documents(docs, TOKENIZER, window=256, quantum=512, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    own, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    assert set(own) == set(texts)
    for key, parts in own.items():
        parts.sort(key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u2") for p in parts]).astype("<u4")
        assert ids.tolist() == tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [2]
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length]) for p in parts)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
    for number, parts in windows.items():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        assert sum(p.length for p in parts) == 256 or number == max(windows)
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_packing_keeps_the_mixture_steady(spark):
    rows = [(i, f"word{i % 7} " * 30, "big" if i % 4 else "small") for i in range(800)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), TOKENIZER,
                            window=1024).collect()
    small, last = defaultdict(int), max(p.sequence_id for p in pieces)
    for p in pieces:
        small[p.sequence_id] += p.length * (p.doc_id % 4 == 0)
    assert all(0.1 < small[w] / 1024 < 0.4 for w in range(last))


def test_every_window_holds_the_mixture(spark):
    rows = [(8 * i + s, f"s{s}", 700 + 37 * (i * 7 + s) % 500) for s in range(7) for i in range(200)]
    rows += [(8 * i + 7, "long", 60_000) for i in range(3)]
    source, total = {key: name for key, name, _ in rows}, sum(n for *_, n in rows)
    target, windows = defaultdict(float), defaultdict(lambda: defaultdict(int))
    for _, name, n in rows:
        target[name] += n / total
    for p in plan_windows(spark.createDataFrame(rows, "row_key long, source string, n_tokens long")).collect():
        windows[p.sequence_id][source[p.row_key]] += p.length
    assert sum(sum(own.values()) for own in windows.values()) == total
    off = [sum(abs(own[s] / 4096 - target[s]) for s in target) / 2 for w, own in windows.items() if w < max(windows)]
    assert max(off) < 0.3 and np.mean(off) < 0.2, (max(off), np.mean(off))


def test_mixing_comes_near_its_targets(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i * i % 97), None if i % 10 == 0 else "ab"[i % 3 == 0]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in mix_to_targets(table).collect()}
    by_source = defaultdict(list)
    for i, text, source in rows:
        assert plan[i].size == len(text.split()) and plan[i].taken in (0, plan[i].size, 2 * plan[i].size)
        by_source[source].append(plan[i])
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 97
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * sum(r.size for r in plan.values())) < 1e-3
    assert {r.doc_id: r.taken for r in mix_to_targets(table.repartition(5)).collect()} == {i: r.taken for i, r in plan.items()}
    assert repeat_by_mix(docs).columns == docs.columns and mix_to_targets(no_docs).count() == 0
    odd = {r.doc_id: r for r in mix_to_targets(docs).collect()}
    assert len(odd) == docs.count() and odd[4].taken == odd[5].taken == odd[6].size == 0


def test_mix_keeps_documents_without_id(spark):
    rows = spark.createDataFrame([(None, "a b", "s"), (None, "c d e", "s"), (1, "f g", "s")],
                                 "doc_id long, text string, source string")
    assert {r.text for r in repeat_by_mix(rows).collect()} == {"a b", "c d e", "f g"}


def test_passages_are_found_and_cut(spark, docs, texts, no_docs):
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 9, 10}
    place = {(r.doc_id, r.first): r for r in found}
    assert (place[9, True].start, place[9, True].n_words) == (40, 70)
    assert (place[10, False].start, place[10, False].n_words, place[10, False].other_id) == (90, 70, 9)
    assert place[3, False].n_words == 120  # one word differs, case does not count
    left = {r.doc_id: r.text for r in cut_passages(docs, repeated_passages(docs)).collect()}
    assert set(left) == set(texts) - {2, 3}
    assert left[10].split() == texts[10].split()[:90]
    assert all(left[i] == texts[i] for i in left if i != 10)
    assert repeated_passages(no_docs).count() == 0


def test_texts_are_cut_once(spark, docs, texts):
    passages = spark.createDataFrame([(14, 10, 60, 1, False)], "doc_id long, start long, n_words long, other_id long, first boolean")
    cut = cut_passages(docs, passages)
    assert cut._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    words = texts[14].split()
    assert {r.doc_id: r.text for r in cut.collect()}[14].split() == words[:10] + words[70:]


def test_passages_with_edits_are_found(spark):
    pick = random.Random(8)
    rows, edited = [], range(1000, 1300)
    for i in edited:  # up to four changes at random places, or five changed words in a row
        words = prose(i, pick.randint(55, 100)).split()
        rows.append((i - 1000, " ".join([prose(i + 2000, 60), *words, prose(i + 3000, 60)])))
        if i % 2:
            middle = len(words) // 2
            words[middle:middle + 5] = prose(i + 4000, 5).split()
        for k in range(0 if i % 2 else pick.randint(1, 4)):
            at = pick.randrange(len(words))
            words[at:at + pick.randint(0, 1)] = prose(i + 5000 + k, pick.randint(0, 1)).split()
        rows.append((i, " ".join([prose(i + 6000, 60), *words, prose(i + 7000, 60)])))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("not first").collect()
    assert len({r.doc_id for r in found}) >= 0.98 * len(edited)
    assert all(r.other_id == r.doc_id - 1000 and 45 <= r.start <= 85 for r in found)


def test_passage_is_found_beside_a_longer_one(spark):
    pick, rows, copies = random.Random(3), [], range(1000, 1060)
    for i in copies:  # two shared passages, one long and one of 90 words of which 14 in a row are changed
        long, short = prose(i, 500), prose(i + 2000, 90).split()
        rows.append((i - 1000, " ".join([prose(i + 3000, 80), long, prose(i + 4000, pick.randint(40, 200)), *short])))
        short[38:52] = prose(i + 5000, 14).split()
        rows.append((i, " ".join([long, prose(i + 6000, pick.randint(40, 200)), *short, prose(i + 7000, 80)])))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("not first").collect()
    assert len({r.doc_id for r in found if r.n_words < 200}) >= 0.95 * len(copies)


def test_clashing_names_pass_through(spark, docs):
    names = ["_id", "_cuts", "_copies", "_copy", "id", "key"]
    rows = docs.select("doc_id", "text", "source", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    cut = cut_passages(rows, repeated_passages(rows))
    mixed = repeat_by_mix(rows)
    for got in (cut, mixed):
        assert got.columns == rows.columns and {tuple(r)[3:] for r in got.collect()} == {tuple(range(len(names)))}


def test_exact_run_is_kept_beside_left_out_words(spark):
    whole = prose(50, 95).split()
    rows = [(1, " ".join([prose(51, 40), *whole, prose(52, 40)])),
            (2, " ".join([prose(53, 30), *whole[:50], *whole[70:], prose(54, 30)]))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("not first").collect()
    assert [(r.doc_id, r.start) for r in found] == [(2, 30)] and 50 <= found[0].n_words <= 75


def test_vectors_against_all_cosines(spark):
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((60, 16))
    rows = {i: c for i, c in enumerate(centres)}
    for i in range(300):  # one large group, and several small ones of varying width
        centre, width = (0, 0.02) if i < 150 else (i % 20 + 1, 0.15)
        rows[1000 + i] = centres[centre] + width * pick.standard_normal(16)
    odd = {5000: None, 5001: [0.0] * 16, 5002: [None] + [1.0] * 15, 5003: [float("nan")] * 16, 5004: [1.0, 2.0]}
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()] + list(odd.items()),
                                  "vec_id long, embedding array<double>")
    got = {r.id: r for r in near_vector_groups(table).collect()}
    ids, unit = np.array(list(rows)), np.array(list(rows.values()))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = dict(zip(ids.tolist(), linked.sum(axis=1).tolist()))
    assert all(got[i].n_links <= n for i, n in counts.items())
    assert sum(got[i].n_links for i in counts) >= 0.95 * sum(counts.values())
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in odd)
    assert near_vector_groups(table.limit(0)).count() == 0


def test_links_count_for_both_vectors(spark):
    pick = np.random.default_rng(9)
    a = pick.standard_normal((1200, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = pick.standard_normal(a.shape)
    side -= (side * a).sum(axis=1)[:, None] * a
    side /= np.linalg.norm(side, axis=1)[:, None]
    b = 0.901 * a + np.sqrt(1 - 0.901 ** 2) * side
    rows = [(k * 5000 + i, v.tolist()) for k, part in enumerate((a, b)) for i, v in enumerate(part)]
    got = {r.id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i].n_links == got[5000 + i].n_links <= 1 for i in range(1200))
    assert sum(got[i].n_links for i in range(1200)) >= 0.95 * 1200
    assert all(got[5000 + i].component_id == (i if got[i].n_links else 5000 + i) for i in range(1200))


def test_lattice_points_are_the_closest(spark):
    x = np.random.default_rng(2).random((2000, 8)) * 4
    points = closest_lattice_point(x)
    twice = np.rint(2 * points)
    assert (np.abs(2 * points - twice) < 1e-9).all() and (points.sum(axis=1) % 2 == 0).all()
    assert ((twice % 2).sum(axis=1) % 8 == 0).all() and (((x - points) ** 2).sum(axis=1) <= 1 + 1e-9).all()
