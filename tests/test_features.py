"""Feature tables recomputed in plain Python from the labelled names."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tagwise.plans import features as X
from tagwise.plans import names as N


def murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit as a signed number."""
    def scramble(k: int) -> int:
        k = k * 0xCC9E2D51 & 0xFFFFFFFF
        return (k << 15 | k >> 17) * 0x1B873593 & 0xFFFFFFFF

    h, whole = seed, len(data) // 4 * 4
    for at in range(0, whole, 4):
        h ^= scramble(int.from_bytes(data[at:at + 4], "little"))
        h = ((h << 13 | h >> 19) & 0xFFFFFFFF) * 5 + 0xE6546B64 & 0xFFFFFFFF
    if len(data) > whole:
        h ^= scramble(int.from_bytes(data[whole:], "little"))
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def bucket(term: str, size: int) -> int:
    return murmur3(term.encode()) % size


def copies(category: str) -> int:
    return 4 if category == "location" else 1


@pytest.fixture(scope="module")
def grams(spark, sf_small):
    """Terms of every gram row by name, category and n."""
    return {(r.name, r.category, r.n): r.terms for r in N.name_grams(spark, sf_small).collect()}


@pytest.fixture(scope="module")
def weights(grams):
    """TF-IDF weight by gram row and bucket, with frequencies over the copied rows."""
    counts = {row: Counter(bucket(t, 20) for t in terms) for row, terms in grams.items()}
    rows = sum(copies(row[1]) for row in grams)
    found = Counter()
    for row, held in counts.items():
        found.update({b: copies(row[1]) for b in held})
    return {(*row, b): n * math.log((rows + 1) / (found[b] + 1)) for row, held in counts.items() for b, n in held.items()}


def close(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys() and expected
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key


def test_hashed_term_counts(spark, sf_small, grams):
    expected = {(*row, b): n for row, terms in grams.items() for b, n in Counter(bucket(t, 20) for t in terms).items()}
    close({(r.name, r.category, r.n, r.bucket): r["count"] for r in X.hashed_term_counts(spark, sf_small).collect()}, expected)


def test_tf_idf_and_selected_dimensions(spark, sf_small, weights):
    close({(r.name, r.category, r.n, r.bucket): r.weight for r in X.tf_idf_weights(spark, sf_small).collect()}, weights)
    chosen = {r[:4]: r.weight for r in X.selected_dimensions(spark, sf_small, (7, 3)).select(
        "name", "category", "n", "dimension", "weight").collect()}
    close(chosen, {(*k[:3], (7, 3).index(k[3])): v for k, v in weights.items() if k[3] in (7, 3)})


def test_min_max_scaled_features(spark, sf_small, grams, weights):
    value = {(*row, b): weights.get((*row, b), 0.0) for row in grams for b in range(20)}
    of_bucket = defaultdict(list)
    for key, v in value.items():
        of_bucket[key[3]].append(v)
    low, high = ({b: f(v) for b, v in of_bucket.items()} for f in (min, max))
    expected = {k: (v - low[k[3]]) / (high[k[3]] - low[k[3]]) if high[k[3]] > low[k[3]] else 0.5 for k, v in value.items()}
    close({(r.name, r.category, r.n, r.bucket): r.value for r in X.min_max_scaled_features(spark, sf_small).collect()}, expected)


def test_count_vectors_keep_every_term_unless_limited(spark, sf_small, grams):
    expected = {(name, category, t): c for (name, category, n), terms in grams.items() if n == 1
                for t, c in Counter(terms).items()}
    close({r[:3]: r[3] for r in X.count_vectors(spark, sf_small).select("name", "category", "term", "count").collect()},
          expected)
    total = Counter()
    for (_, category, term), count in expected.items():
        total[term] += count * copies(category)
    top = sorted(total, key=lambda t: (-total[t], t.encode()))[:5]
    assert {r.term for r in X.count_vectors(spark, sf_small, 5).collect()} == set(top)


def test_per_class_idf(spark, sf_small, grams):
    rows, found = Counter(), Counter()
    for (_, category, n), terms in grams.items():
        if n == 1:
            label = 0.0 if category == "location" else 1.0
            rows[label] += copies(category)
            found.update({(label, b): copies(category) for b in {bucket(t, 10) for t in terms}})
    close({(r.label, r.bucket): r.idf for r in X.per_class_idf(spark, sf_small).collect()},
          {(label, b): math.log((rows[label] + 1) / (found[label, b] + 1)) for label in rows for b in range(10)})


def test_location_background_idf(spark, sf_small):
    lines = [(r.category, r.tokens) for r in X.location_and_merchant_lines(spark, sf_small).collect()]
    places = [t for category, t in lines if category == "location"]
    found = Counter(b for t in places for b in {bucket(x, 100) for x in t})
    total = Counter((category, bucket(x, 100)) for category, t in lines for x in t)
    close({(r.category, r.bucket): r.weight for r in X.location_background_idf(spark, sf_small).collect()},
          {k: n * math.log((len(places) + 1) / (found[k[1]] + 1)) for k, n in total.items()})
