"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import numpy as np

from tagwise.llm import spelling
from tagwise.llm.spelling import letter_runs, near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def compare(spark, words: list[str | None], **limits) -> None:
    counts = {w: n for w, n in Counter(filter(None, words)).items() if n >= 3 and len(w) >= limits.get("min_length", 5)}
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(3), **limits).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_variants(counts) and len(got) == len(counts)


def test_variants_equal_a_plain_comparison(spark, monkeypatch):
    pick = random.Random(4)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 8))) for _ in range(6000)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa"] * 30 + [None, ""] * 5 + ["long" * 500 + e for e in ("", "x", "y")] * 3
    compare(spark, words)
    compare(spark, words, min_length=1)
    # small blocks, so that common halves fill many tiles
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)
    compare(spark, words)


def test_pairs_of_a_tile():
    words = np.array(["later", "latter", "ratter", "water", "waters"])
    every = np.arange(5)
    pairs = {tuple(sorted((words[i], words[j]))) for shorter in (5, 6) for by_end in (False, True)
             for i, j in zip(*near_pairs(words, every, every, shorter, by_end))}
    assert pairs == {("later", "latter"), ("later", "water"), ("latter", "ratter"), ("water", "waters")}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉCOLE écoleX2abcde co-operate x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [
        (1, "straße"), (1, "École".replace("COLE", "cole")), (1, "écolex"), (1, "abcde"), (1, "operate")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("single",)] * 3, "word string").repartition(2)).collect() == [
        ("single", None, "single", 3, 0, None)]
