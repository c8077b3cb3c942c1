"""Rule-based quality filter: text statistics, then bands of compression ratio.

Repetitive text compresses far better than prose, and random or encoded text
hardly compresses at all. The ratio of prose depends on length, because a short
text gives the compressor little to refer back to, so each range of lengths has
its own band: what lies far outside the middle half of the corpus's distinct texts of
that length is rejected. Fixed chunks have one band for all lengths; they find a
repetitive or encoded part that the ratio of a long document would hide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import free_names, read_table, saved, with_columns_of
from tagwise.llm.words import WORD_BYTE, as_signed, find_words, gram_hashes, mix64, sum_by_row, text_slices

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
          "length_range", "ratio", "bad_chunk_share", "text_hash")
_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "base_failed boolean, length_range int, ratio double, bad_chunk_share double, text_hash long")


@dataclass(frozen=True)
class CompressionBands:
    """Limits of size / compressed size.

    Whole documents: lengths are grouped by half powers of two, and a ratio is
    rejected when it lies further from the middle half of its group than
    ``spread`` times that half's width, taken as ``least_width`` of the ratio at
    least. A chunk of ``chunk_bytes`` is bad outside ``chunk``; a document is
    rejected when more than ``max_bad_chunks`` of its bytes lie in bad chunks.
    """

    spread: float = 3.0
    least_width: float = 0.02
    chunk: tuple[float, float] = (1.15, 2.9)
    chunk_bytes: int = 2048
    max_bad_chunks: float = 0.3
    level: int = 3


_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_words(hashes: np.ndarray, row_ptr: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a 3-word window found at least twice in that row."""
    grams, first = gram_hashes(hashes, row_ptr, 3)
    row = np.searchsorted(row_ptr, first, "right") - 1
    _, inverse, count = np.unique(mix64(grams + row.astype(np.uint64)), return_inverse=True, return_counts=True)
    start = first[count[inverse] > 1]
    covered = np.zeros(len(hashes), dtype=bool)
    for place in range(3):
        covered[start + place] = True
    return sum_by_row(covered, row_ptr)


def _duplicate_lines(part, words) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of that row."""
    edges = np.union1d(np.flatnonzero(part.data == 10) + 1, part.starts)
    begin, end = edges[:-1], edges[1:].copy()
    end -= part.data[end - 1] == 10
    has_word = np.searchsorted(words.begin, end) > np.searchsorted(words.begin, begin)
    begin, end = begin[has_word], end[has_word]
    row = np.searchsorted(part.starts, begin, "right") - 1
    keys = mix64(part.span_hashes(begin, end) + row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), dtype=np.int64)
    later[first] = 0
    return np.bincount(row, weights=later, minlength=part.rows).astype(np.int64)


def _ratios(data: np.ndarray, bands: CompressionBands, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    size = len(data)
    if not size:
        return 1.0, 0.0
    ratio = size / len(packer.compress(data))
    bad = judged = 0
    edges = [*range(0, size, bands.chunk_bytes), size]
    if len(edges) > 2 and 2 * (size - edges[-2]) < bands.chunk_bytes:
        del edges[-2]  # a short end belongs to the chunk before it
    for at, end in zip(edges[:-1], edges[1:]):
        piece = data[at:end]
        if 2 * len(piece) < bands.chunk_bytes:  # a text too short for a chunk is judged as a whole
            continue
        judged += len(piece)
        bad += len(piece) * (not bands.chunk[0] <= len(piece) / len(packer.compress(piece)) <= bands.chunk[1])
    return ratio, bad / max(judged, 1)


def _measure(texts: pa.Array, bands: CompressionBands) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
    parts = []
    for part in text_slices(texts):
        words = find_words(part)
        n_words = np.diff(words.row_ptr)
        is_letter = (part.data & 0xC0 != 0x80) & WORD_BYTE[part.data]
        repeated = _repeated_words(part.span_hashes(words.begin, words.end), words.row_ptr)
        ratio, bad = np.array([_ratios(part.data[a:b], bands, packer)
                               for a, b in zip(part.starts[:-1], part.starts[1:])]).T
        length = np.floor(2 * np.log2(np.maximum(np.diff(part.starts), 1))).astype(np.int32)
        parts.append((n_words, sum_by_row(is_letter, part.starts), sum_by_row(_SYMBOL[part.data], part.starts),
                      _duplicate_lines(part, words), repeated, (n_words < 50) | (100 * repeated > 50 * n_words),
                      length, ratio, bad, as_signed(part.span_hashes(part.starts[:-1], part.starts[1:]))))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [
        np.zeros(0, t) for t in (*["int64"] * 5, "bool", "int32", "float64", "float64", "int64")]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(FIELDS))


def measure_texts(docs: DataFrame, text_col: str = "text", bands: CompressionBands = CompressionBands()) -> DataFrame:
    """Add the text statistics and compression figures of every row.

    A null text counts as empty: no words, ratio 1, and it fails the base rules.
    The new columns replace input columns of the same name; the others pass through.
    """
    @F.arrow_udf(_TYPE)
    def measure(texts: pa.Array) -> pa.Array:
        return _measure(texts, bands)

    return with_columns_of(docs, measure(F.col(f"`{text_col}`").cast("string")), list(FIELDS))


def keep_by_compression(measured: DataFrame, bands: CompressionBands = CompressionBands()) -> DataFrame:
    """Add the verdict ``kept`` to rows from :func:`measure_texts`.

    The limits come from all texts that pass the base rules, so pass the whole
    corpus, saved or cached: it is read twice. Each distinct text counts once, so
    copies do not move the limits. Equal texts get equal verdicts.
    """
    lowest, highest = free_names(measured, "lowest", "highest")
    low, high = F.col("quarters")[0], F.col("quarters")[1]
    width = F.greatest(high - low, high * bands.least_width) * bands.spread
    texts = measured.where(~F.col("base_failed")).groupBy("length_range", "text_hash").agg(F.first("ratio").alias("ratio"))
    limits = (texts.groupBy("length_range")
              .agg(F.percentile_approx("ratio", [0.25, 0.75], 10_000).alias("quarters"))
              .select("length_range", (low - width).alias(lowest), (high + width).alias(highest)))
    good = (F.col("ratio").between(F.col(lowest), F.col(highest))
            & (F.col("bad_chunk_share") <= bands.max_bad_chunks) & ~F.col("base_failed"))
    names = [c for c in measured.columns if c.lower() != "kept"]
    return (measured.join(F.broadcast(limits), "length_range", "left")  # at most 130 ranges
            .select(*[F.col(f"`{c}`") for c in names], F.coalesce(good, F.lit(False)).alias("kept")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdict and statistics of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return keep_by_compression(saved(measure_texts(docs).drop("text"), "text-measures")).drop("text_hash")
