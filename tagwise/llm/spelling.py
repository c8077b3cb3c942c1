"""Groups of spelling variants: frequent words and the rarer ones a single edit away.

Two words differ by one inserted, deleted or replaced code point exactly when the
prefix and the suffix they share together reach the length of the longer word less
one. Words are compared in tiles: two blocks of words as matrices of code points,
padded to one width, every row of one against every row of the other.

One edit leaves the first or the last half of the shorter word as it is. So only
blocks of words that are likely to share a half are compared, once for the first
halves and once for the last. A half that very many words share fills several
blocks, and their tiles go to different tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.tables import saved

#: Runs of Latin letters, with the accented ones of Western European languages.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
BLOCK_WORDS = 1024
BLOCK_CODE_POINTS = 1 << 16
_SHORT = 64  # words up to this length are counted by length, to form blocks of equal size


def letter_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_length: int = 5) -> DataFrame:
    """``id, word``: every run of at least ``min_length`` letters of the texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"([{LETTERS}]{{{min_length},}})"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (docs.select(F.col(f"`{id_col}`").alias("id"), F.explode(runs).alias("word"))
            .select("id", F.translate("word", upper, upper.lower()).alias("word")))


def _padded(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, a row each: flush left, and reversed, so that ends are flush left too."""
    width = int(lengths.max())
    left = np.ascontiguousarray(words.astype(f"U{width}")).view(np.uint32).reshape(len(words), width)
    place = lengths[:, None] - 1 - np.arange(width)
    right = np.where(place >= 0, np.take_along_axis(left, np.maximum(place, 0), axis=1), 0)
    return left, right


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of different rows."""
    return (a != b).argmax(axis=1)


def near_pairs(words: np.ndarray, first: np.ndarray, second: np.ndarray, shorter: int,
               by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the words one edit apart, between two blocks of words or within one.

    The shorter word of a pair has ``shorter`` code points and shares its first half
    with the other, or only its last half if ``by_end``.
    """
    lengths = np.char.str_len(words)
    left, right = _padded(words, lengths)
    half = shorter // 2
    same = np.ones((len(first), len(second)), dtype=bool)
    for column in (right if by_end else left)[:, :half].T:
        same &= column[first][:, None] == column[second][None, :]
    if first is second:
        same = np.triu(same, 1)
    i, j = np.nonzero(same)
    i, j = first[i], second[j]
    found = []
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        fits = np.minimum(lengths[a], lengths[b]) == shorter
        a, b = a[fits], b[fits]
        start, end = _shared(left[a], left[b]), _shared(right[a], right[b])
        near = start + end >= np.maximum(lengths[a], lengths[b]) - 1
        if by_end:
            near &= start < half  # the others are found by their first half
        found.append((a[near], b[near]))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (i, j)


def _compare_tile(tile: pa.Table) -> pa.Table:
    """For each word of a tile with near words in it: how many, and the most frequent of them."""
    words = np.array(tile["word"].to_pylist())
    order = np.argsort(words)  # by code point, so that a smaller index wins a tie
    words, n, block = words[order], tile["n"].to_numpy()[order], tile["block"].to_numpy()[order]
    low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
    first = np.flatnonzero(block == low)
    second = first if low == high else np.flatnonzero(block == high)
    a, b = near_pairs(words, first, second, tile["shorter"][0].as_py(), tile["by_end"][0].as_py())
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    found, best, count = np.unique(word, return_index=True, return_counts=True)
    return pa.table({"word": pa.array(words[found].tolist(), pa.string()), "n_near": pa.array(count, pa.int64()),
                     "form": pa.array(words[other[best]].tolist(), pa.string()), "form_n": pa.array(n[other[best]], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: for each of the distinct ``words`` that has any, how many
    words are one edit away, and the most frequent of them (of equals, the first by code point)."""
    length = F.length("word")
    per_length = {r[0]: r[1] for r in words.where(length <= _SHORT).groupBy(length).count().collect()}
    # a word meets those of its own length and one more, as the shorter, and those of one less, as the longer
    entries = words.select(
        "word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0").select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    shared = F.when(F.col("by_end"), F.substring("word", length - half + 1, half)).otherwise(F.substring("word", F.lit(1), half))
    bins = F.create_map(*[F.lit(x) for c in range(1, _SHORT) for x in (
        c, 1 + (per_length.get(c, 0) + per_length.get(c + 1, 0)) // BLOCK_WORDS)])
    key = F.xxhash64(shared)
    entries = entries.withColumn("bin", F.when(F.col("shorter") < _SHORT, F.pmod(key, F.element_at(bins, F.col("shorter"))))
                                 .otherwise(key))

    group = ["shorter", "by_end", "bin"]
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CODE_POINTS) / F.col("shorter"))))
    blocks = entries.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1").select(
        *group, F.ceil(F.col("size") / room / 1.5).alias("blocks"))
    placed = entries.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), F.col("blocks")))
    tiles = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with")).select(
        "word", "n", *group, "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    found = tiles.groupBy(*group, "low", "high").applyInArrow(
        _compare_tile, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms. Each round doubles the steps taken."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = saved(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = following.select("word", "root")
        if following.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of a table of occurrences, column ``word``, with their likely correct forms.

    Returns for each distinct word of at least ``min_length`` code points and
    ``min_count`` occurrences: ``word, form, root, n, n_near, form_n``. ``n`` counts
    its occurrences and ``n_near`` the words one edit away. ``form`` is the most frequent of
    these, and ``form_n`` its count, if it occurs ``ratio`` times as often or more; else
    both are null. Of equally frequent words the first by code point counts. ``root``
    is where the forms of forms lead, or the word itself. Null and shorter words are left out.
    """
    counted = saved(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "word-counts")
    near = saved(near_words(counted), "near-words")
    known = counted.join(near, "word", "left")
    leads = F.col("form_n") >= ratio * F.col("n")
    known = saved(known.select("word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast(
        "long").alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n")), "word-forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
