"""Small invented texts for the corpus operators. None of them is real."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, keep int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, a very long one, exact and near copies, and a shared passage."""
    base, shared = prose(1, 120), prose(2, 70)
    near = base.split()
    near[60] = "changed"
    rows = {1: base, 2: base, 3: " ".join(near).upper(), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "One ",
            9: prose(3, 40) + " " + shared + " " + prose(4, 50), 10: prose(5, 90) + "\n" + shared,
            11: prose(6, 30_000), 12: "la " * 500, 13: "été 😀 naïve ünï <|endoftext|> don't", 14: prose(7, 300)}
    return rows | {100 + i: prose(100 + i, 5 + 7 * i) for i in range(30)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", 0, "own", 1) for i, t in texts.items()],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
