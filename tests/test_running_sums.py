"""Suffix sums over crowded, tied and spread values equal a brute-force sum."""

from __future__ import annotations

import math
import random

from tagwise.operators.joins import suffix_sums


def test_suffix_sums_match_brute_force(spark):
    rng = random.Random(7)
    # Values crowd just below 1, repeat exactly, and a few sit at the ends.
    values = [1 - rng.random() * 1e-4 for _ in range(600)] + [0.5] * 50 + [rng.random() for _ in range(300)]
    values += [0.0, 1.0, 1.0]
    rows = [(i, v, float(rng.randint(0, 3)), float(rng.randint(0, 2))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, t double, pos double, neg double")
    got = {r["id"]: (r["pos_at_or_above"], r["neg_at_or_above"])
           for r in suffix_sums(df, "t", ["pos", "neg"], buckets=16).collect()}
    for i, v, _, _ in rows:
        pos = sum(r[2] for r in rows if r[1] >= v)
        neg = sum(r[3] for r in rows if r[1] >= v)
        assert math.isclose(got[i][0], pos) and math.isclose(got[i][1], neg), (i, v)
