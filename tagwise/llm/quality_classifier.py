"""Quality classifier from two compression dictionaries.

One zstandard dictionary is built from text labelled good, one from text
labelled bad. A text is cut into fixed chunks and each chunk is compressed with
both; text like the good examples gets smaller with the good dictionary. The
difference of the two total sizes, divided by their sum, is turned into a
probability by a logistic curve fitted on labelled texts that did not go into
the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import in_test_fold, read_table, saved, unit_hash, with_columns_of

CHUNK_BYTES = 1024
DICTIONARY_BYTES = 112_640
CHUNKS_PER_TEXT = 12


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, and the logistic curve over size difference and its lowest chunk value."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO) if content else None
            if words:
                words.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return made


def _differences(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """(bad size - good size) / (bad size + good size): of the whole text, and the lowest of its chunks."""
    data = (text or "").encode()
    good = bad = 0
    lowest = 0.0
    for at in range(0, len(data), CHUNK_BYTES):
        piece = data[at:at + CHUNK_BYTES]
        a, b = (len(c.compress(piece)) for c in compressors)
        good, bad = good + a, bad + b
        if at == 0 or 2 * len(piece) >= CHUNK_BYTES:
            lowest = min(lowest, (b - a) / (a + b)) if at else (b - a) / (a + b)
    return ((bad - good) / (bad + good), lowest) if data else (0.0, 0.0)


def _scores(features: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(weights[:2]) + weights[2], -30, 30)))


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a weak pull to zero that keeps it finite."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-3, 1e-3]),
                               x.T @ (labels - p) - 1e-3 * w)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1]), float(w[2])


def _dictionary(chunks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    except zstandard.ZstdError:  # too few examples to select from: they are the dictionary
        return b"".join(chunks)[-DICTIONARY_BYTES:]


def _features(text: Column, model: CompressionModel) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        pair = model.compressors()
        return pa.array([_differences(t.as_py(), pair) for t in texts], pa.list_(pa.float64()))

    return features(text)


def train_compression_model(examples: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                            text_col: str = "text", label_col: str = "quality", texts_per_label: int = 3000,
                            seed: int = 7) -> CompressionModel:
    """Fit dictionaries and curve on a bounded sample of labelled texts.

    ``texts_per_label`` bounds the sample of each label (about: rows are chosen
    by a hash of the id). Half of it gives the dictionaries a few chunks each, spread evenly
    over the whole text; the other half, measured whole, gives the curve. Labels are 0 and 1; other labels,
    null ids and empty texts are passed over, and an id with both labels counts as 0. With too few usable
    texts of either label the model scores every text by the share of label 1.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label")))
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, texts_per_label / max(1, count.get(1, 0)))).otherwise(
        min(1.0, texts_per_label / max(1, count.get(0, 0))))
    order = unit_hash(F.col("id"), seed=seed)
    chosen = known.where(order < share).select("id", "label", order.alias("place")).orderBy("label", "place")
    listed = chosen.toArrow()  # Python rows would need Python workers of a second kind, which stay in memory
    halves = labels.sparkSession.createDataFrame(listed.append_column("half", pa.array(np.arange(len(listed)) % 2)))
    text = F.col(f"`{text_col}`").cast("string")
    sample = saved(examples.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).join(F.broadcast(halves), "id")
                   .where("length(text) > 0"), "labelled-texts")

    last = F.ceil(F.length("text") / CHUNK_BYTES) - 1
    numbers = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(CHUNKS_PER_TEXT - 1)), lambda i: F.floor(
        i * last / (CHUNKS_PER_TEXT - 1)).cast("int")))
    chunks = (sample.where("half = 0").select("label", "place", "text", F.explode(numbers).alias("number"))
              .select("label", "place", "number", F.substring("text", F.col("number") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
              .collect())
    pieces = {k: [r[3].encode() for r in sorted(chunks) if r[0] == k] for k in (0, 1)}
    built = CompressionModel(*(_dictionary(pieces[k]) if pieces[k] else b"" for k in (1, 0)), (0.0, 0.0, 0.0))
    rest = sorted(sample.where("half = 1").select("label", _features(F.col("text"), built)).collect())
    if not (all(pieces.values()) and {r[0] for r in rest} == {0, 1}):
        rate = min(max((count.get(1, 0) + 1) / (sum(count.values()) + 2), 0.01), 0.99)
        return CompressionModel(b"", b"", (0.0, 0.0, float(np.log(rate / (1 - rate)))))
    curve = _fit_curve(np.array([r[1] for r in rest]), np.array([float(r[0]) for r in rest]))
    return CompressionModel(built.good, built.bad, curve)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Probability that a text has label 1; null and empty texts get the curve's value at zero."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pair = model.compressors()
        features = np.array([_differences(t.as_py(), pair) for t in texts]).reshape(-1, 2)
        return pa.array(_scores(features, model.weights))

    return score(text.cast("string"))


def score_quality(docs: DataFrame, model: CompressionModel, text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to every row.

    Null and empty texts are scored too, repeated rows alike. The two columns
    replace input columns of the same name; the others pass through.
    """
    scored = with_columns_of(docs, F.struct(quality_score(F.col(f"`{text_col}`"), model).alias("score")), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> CompressionModel:
    """Fit the model on the labelled documents outside the test fold."""
    labels = read_table(spark, folder, "labels").where(~in_test_fold(F.col("doc_id")))
    return train_compression_model(docs, labels)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it lies in the test fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_on_labels(spark, docs, folder))
    return scored.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score", "predicted")
