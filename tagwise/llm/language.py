"""Language identification by known words, backing off to character n-grams.

Each run of letters in a text is a word and votes with its log frequency in every
language; in scripts without spaces a run is a clause. A word that training never saw is judged by its character n-grams: the longest length of
which some n-gram is known decides, and shorter ones are asked only when none is.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import in_test_fold, read_table, unit_hash, with_columns_of
from tagwise.llm.words import find_words, text_slices

UNKNOWN = "und"
GRAM_SIZES = (5, 4, 3, 2, 1)
#: A word: letters with their combining marks, also around an apostrophe. Java's syntax.
LETTERS = r"\p{L}[\p{L}\p{M}]*(?:['’][\p{L}\p{M}]+)*"
_MAX_REMEMBERED = 200_000


def _letter_ranges(kinds: str) -> str:
    """Characters of some general categories, as ranges for a character class of Python."""
    is_letter = np.array([unicodedata.category(chr(c))[0] in kinds for c in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(is_letter)) + 1
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))


_LETTERS = re.compile(LETTERS.replace(r"\p{L}\p{M}", _letter_ranges("LM")).replace(r"\p{L}", f"[{_letter_ranges('L')}]"))


@dataclass
class LanguageModel:
    """Log frequencies by language, one row each for known words and character n-grams.

    The edges of a word are marked with a space in its n-grams.
    """

    languages: list[str]
    rows: dict[str, int]
    words: set[str]
    table: np.ndarray
    _seen: dict[int, int] = field(default_factory=dict, repr=False)
    _votes: np.ndarray | None = field(default=None, repr=False)

    def evidence_rows(self, word: str) -> list[int]:
        """Rows of the table that judge a word: its own if known, else those of its longest known n-grams."""
        if word in self.words:
            return [self.rows[f" {word} "]]
        marked = f" {word} "
        for size in GRAM_SIZES:
            known = [row for i in range(len(marked) - size + 1)
                     if (row := self.rows.get(marked[i:i + size])) is not None]
            if known:
                return known
        return []

    def votes(self, hashes: np.ndarray, word_at: Callable[[int], str]) -> np.ndarray:
        """Log frequencies of distinct spans between spaces, summed over their words, and last the number of words."""
        if self._votes is None or len(self._seen) > _MAX_REMEMBERED:
            self._seen, self._votes = {}, np.zeros((0, len(self.languages) + 1), dtype=np.float32)
        places = np.array([self._seen.get(key, -1) for key in hashes.tolist()], dtype=np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            judged: list[int] = []
            sizes: list[int] = []
            spans: list[int] = []
            fresh = np.zeros((len(new), len(self.languages) + 1), dtype=np.float32)
            for k, i in enumerate(new.tolist()):
                for word in _LETTERS.findall(word_at(i).lower()):
                    found = self.evidence_rows(unicodedata.normalize("NFC", word))
                    judged += found
                    sizes.append(len(found))
                    spans.append(k)
            counts, of_span = np.array(sizes, dtype=np.int64), np.array(spans, dtype=np.int64)
            fresh[:, -1] = np.bincount(of_span, minlength=len(new))
            has = counts > 0
            if has.any():
                starts = (np.cumsum(counts) - counts)[has]
                np.add.at(fresh[:, :-1], of_span[has],
                          np.add.reduceat(self.table[judged], starts, axis=0) / counts[has, None])
            places[new] = len(self._votes) + np.arange(len(new))
            self._seen.update(zip(hashes[new].tolist(), places[new].tolist()))
            self._votes = np.concatenate([self._votes, fresh])
        return self._votes[places]


def _log_shares(counts: list[Counter], least: int) -> tuple[list[str], np.ndarray]:
    """Log frequency of every key in each language, half a count added, less the mean of the languages."""
    total: Counter = Counter()
    for own in counts:
        total.update(own)
    keys = [k for k, n in total.items() if n >= least]
    if not keys:
        return [], np.zeros((0, len(counts)), dtype=np.float32)
    table = np.array([[own[k] for own in counts] for k in keys], dtype=np.float64).reshape(len(keys), len(counts))
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(1, len(table))))
    return keys, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def train_language_model(examples: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", texts_per_language: int = 2000, seed: int = 3) -> LanguageModel:
    """Learn from texts with a known language.

    About ``texts_per_language`` texts, chosen by a hash of the id, are counted
    for each language, which bounds the model; every word of them is
    kept. Rows without language or text teach nothing;
    with no examples at all every text is ``und``.
    """
    known = examples.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").cast("string").alias("_text"),
                            F.col(f"`{lang_col}`").cast("string").alias("_lang")).where("_lang is not null")
    totals = known.groupBy("_lang").count().select("_lang", (F.lit(float(texts_per_language)) / F.col("count")).alias("_share"))
    sample = known.join(F.broadcast(totals), "_lang").where(unit_hash(F.col("_id"), seed=seed) < F.col("_share"))
    counted = (sample.select("_lang", F.explode(F.regexp_extract_all(F.lower("_text"), F.lit(LETTERS), 0)).alias("_word"))
               .groupBy("_lang", "_word").agg(F.count("*").alias("_n")))
    top = counted.orderBy("_lang", "_word").collect()
    top = [(lang, unicodedata.normalize("NFC", word), n) for lang, word, n in top]
    languages = sorted({lang for lang, _, _ in top})
    column = {lang: i for i, lang in enumerate(languages)}
    counts = {size: [Counter() for _ in languages] for size in (0, *GRAM_SIZES)}
    for lang, word, n in top:
        marked = f" {word} "
        counts[0][column[lang]][marked] += n
        for size in GRAM_SIZES:
            own = counts[size][column[lang]]
            for i in range(len(marked) - size + 1):
                own[marked[i:i + size]] += n
    rows: dict[str, int] = {}
    tables = []
    for size in (*GRAM_SIZES, 0):  # whole words last: a short word's row replaces that of the equal n-gram
        keys, table = _log_shares(counts[size], least=1 if size == 0 else 2)
        first = sum(map(len, tables))
        rows |= {key: first + i for i, key in enumerate(keys)}
        tables.append(table)
    return LanguageModel(languages, rows, {word for _, word, _ in top}, np.concatenate(tables))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    width = len(model.languages) + 1
    names = np.array([*model.languages, UNKNOWN])
    found: list[np.ndarray] = []
    scores: list[np.ndarray] = []
    for part in text_slices(texts):
        words = find_words(part)
        hashes, first, inverse = np.unique(part.span_hashes(words.begin, words.end), return_index=True,
                                           return_inverse=True)
        raw = part.data.tobytes()
        spans = list(zip(words.begin[first].tolist(), words.end[first].tolist()))
        votes = model.votes(hashes, lambda i: raw[spans[i][0]:spans[i][1]].decode())
        total = np.zeros((len(inverse) + 1, width))
        np.cumsum(votes[inverse], axis=0, out=total[1:])
        sums = total[words.row_ptr[1:]] - total[words.row_ptr[:-1]]
        counted = np.rint(sums[:, -1])
        if width == 1:
            found.append(np.full(part.rows, 0))
            scores.append(np.zeros(part.rows))
            continue
        # words of one text are not independent: the evidence grows with the root of their number
        evidence = sums[:, :-1] / np.sqrt(np.maximum(counted, 1))[:, None]
        best = evidence.argmax(axis=1)
        share = 1 / np.exp(evidence - evidence.max(axis=1, keepdims=True)).sum(axis=1)
        found.append(np.where(counted > 0, best, width - 1))
        scores.append(np.where(counted > 0, share, 0.0))
    lang = names[np.concatenate(found)] if found else np.array([], dtype=str)
    return pa.StructArray.from_arrays([pa.array(lang.tolist(), pa.string()),
                                       pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                      names=["lang_pred", "score"])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row.

    A text that is null or has no letters is ``und`` with score 0; between equal
    languages the first by name wins. The two columns replace input columns of
    the same name; the others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, shared.value)

    return with_columns_of(docs, predict(F.col(f"`{text_col}`").cast("string")), ["lang_pred", "score"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the test fold."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~in_test_fold(F.col("doc_id"))))
    held_out = in_test_fold(F.col("doc_id")).alias("held_out")
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score")
