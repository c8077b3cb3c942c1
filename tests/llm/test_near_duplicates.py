"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

from tagwise.llm.components import connected_components
from tagwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_all_pairs(texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations(sorted(sets), 2):
        union = len(sets[a] | sets[b])
        if union and 100 * len(sets[a] & sets[b]) >= 80 * union:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: (len(own), find(key)) for key, own in sets.items()}


def found(docs):
    return {r.id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}


def test_groups_equal_those_of_all_pairs(spark, texts, docs):
    assert found(docs) == groups_by_all_pairs(texts)


def test_copies_with_many_edits_near_the_limit(spark):
    pick = random.Random(8)
    texts = {}
    for family, size in enumerate((9, 40, 160, 700)):
        base = prose(family + 50, size).split()
        for copy in range(25):
            words = list(base)
            for _ in range(pick.randint(0, max(1, size // 30))):
                words[pick.randrange(len(words))] = f"x{pick.random()}"
            texts[family * 100 + copy] = " ".join(words[:len(words) - pick.randint(0, size // 8)])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(rows) == groups_by_all_pairs(texts)


def test_one_of_each_group_stays_and_null_ids_stay(spark, docs, texts, no_docs):
    extra = spark.createDataFrame([(None, "one", None, None, None, None, None)], docs.schema)
    kept = drop_near_duplicates(docs.union(extra))
    groups = groups_by_all_pairs(texts)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in groups.items() if i == g} | {None}
    assert drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(1000, i) for i in range(900, 950)] + [(5, 5)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 900 for i in [*range(900, 950), 1000]}
