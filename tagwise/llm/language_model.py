"""Document scores from a masked language model that looks at both sides of a word.

Every word is predicted from its two neighbours on either side, and the log
probabilities of a document are summed (a pseudo-likelihood). The prediction has
two steps: a small network gives the probability of the word's class, and corpus
counts give that of the word within its class. The most frequent words are
classes of their own; the others are grouped by how frequent they are.

Words are hashed into a fixed number of buckets, so the model has one size for
any corpus. Counts cover all documents. The network is trained where the data
are: each partition starts from the same weights, learns from its own documents,
and the results are averaged by the number of words behind them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, unit_hash, with_columns_of
from tagwise.llm.words import find_words, text_slices

BUCKETS = 1 << 18
OFFSETS = (-2, -1, 1, 2)
_STEP = 4096


@dataclass
class WindowModel:
    """Class and share within its class of every word bucket, and the network's weights.

    ``context`` has a table for each neighbour, with one more row for a missing one.
    """

    word_class: np.ndarray
    log_share: np.ndarray
    context: np.ndarray  # offsets, classes + 1, hidden
    output: np.ndarray  # hidden, classes
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.output.ravel(), self.bias])

    def with_weights(self, flat: np.ndarray) -> WindowModel:
        a, b = self.context.size, self.context.size + self.output.size
        flat = flat.astype(np.float32)
        return replace(self, context=flat[:a].reshape(self.context.shape), output=flat[a:b].reshape(self.output.shape),
                       bias=flat[b:])

    def forward(self, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden state and class probabilities for rows of neighbouring classes."""
        hidden = np.tanh(sum(self.context[k][neighbours[:, k]] for k in range(len(OFFSETS))))
        logits = hidden @ self.output + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return hidden, logits


def _buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in text_slices(texts):
        words = find_words(part)
        yield (part.span_hashes(words.begin, words.end, lower=True) % np.uint64(BUCKETS)).astype(np.int64), words.row_ptr


def _neighbours(classes: np.ndarray, row_ptr: np.ndarray, missing: int) -> np.ndarray:
    """Classes around every word; beyond the ends of its text there is ``missing``."""
    count = np.diff(row_ptr)
    position = np.arange(len(classes))
    first, last = np.repeat(row_ptr[:-1], count), np.repeat(row_ptr[1:], count)
    around = np.full((len(classes), len(OFFSETS)), missing, dtype=np.int64)
    for k, offset in enumerate(OFFSETS):
        there = position + offset
        inside = (there >= first) & (there < last)
        around[inside, k] = classes[there[inside]]
    return around


def _sums(rows: DataFrame, column: str, partial: Callable[[Iterator[pa.Array]], np.ndarray]) -> dict[int, float]:
    """Add up one vector for each partition, place by place, on the cluster."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partial(batch.column(0) for batch in batches)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place].astype(np.float64))], ["place", "value"])

    parts = rows.select(column).mapInArrow(of_partition, "place long, value double")
    return {r["place"]: r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}


def _count_words(texts: Iterator[pa.Array]) -> np.ndarray:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in texts:
        for buckets, _ in _buckets(batch):
            total += np.bincount(buckets, minlength=BUCKETS)
    return total


def _train(texts: Iterator[pa.Array], model: WindowModel, rate: float) -> np.ndarray:
    """Weights learned from one partition, times its words; the last number is the words."""
    model = model.with_weights(model.flat().copy())
    grown = [np.full_like(w, 1e-2) for w in (model.context, model.output, model.bias)]
    trained = 0
    missing = len(model.bias)
    for batch in texts:
        for buckets, row_ptr in _buckets(batch):
            classes = model.word_class[buckets].astype(np.int64)
            around = _neighbours(classes, row_ptr, missing)
            for at in range(0, len(classes), _STEP // 4):
                near, target = around[at:at + _STEP // 4], classes[at:at + _STEP // 4]
                hidden, error = model.forward(near)
                error[np.arange(len(target)), target] -= 1
                error /= len(target)
                back = (error @ model.output.T) * (1 - hidden ** 2)
                context = np.zeros_like(model.context)
                for k in range(len(OFFSETS)):
                    one_hot = np.zeros((len(target), missing + 1), dtype=np.float32)
                    one_hot[np.arange(len(target)), near[:, k]] = 1
                    context[k] = one_hot.T @ back
                for weight, past, step in zip((model.context, model.output, model.bias), grown,
                                              (context, hidden.T @ error, error.sum(axis=0))):
                    past += step ** 2
                    weight -= rate * step / np.sqrt(past)
                trained += len(target)
    return np.append(model.flat().astype(np.float64) * trained, trained)


def train_window_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", frequent: int = 96,
                       tiers: int = 32, hidden: int = 24, training_share: float = 0.5, rounds: int = 2,
                       rate: float = 0.05, seed: int = 23) -> WindowModel:
    """Fit the model on a corpus.

    Counts come from every document; each round trains on another
    ``training_share`` of them, chosen by a hash of the id. Two halves, as by
    default, are the whole corpus once. A corpus without words gives even probabilities.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    counts = np.zeros(BUCKETS)
    for place, value in _sums(rows, "text", _count_words).items():
        counts[place] = value
    counts += 0.5  # a bucket may meet its first word later
    order = np.argsort(-counts, kind="stable")
    word_class = np.empty(BUCKETS, dtype=np.int16)
    word_class[order[:frequent]] = np.arange(frequent)
    rest = order[frequent:]
    mass = np.cumsum(counts[rest])
    word_class[rest] = frequent + np.minimum((mass - counts[rest] / 2) * tiers / mass[-1], tiers - 1).astype(np.int16)
    totals = np.bincount(word_class, weights=counts, minlength=frequent + tiers)
    log_share = np.log(counts / totals[word_class]).astype(np.float32)
    start = np.random.default_rng(seed)
    size = frequent + tiers
    model = WindowModel(word_class, log_share,
                        start.normal(0, 0.1, (len(OFFSETS), size + 1, hidden)).astype(np.float32),
                        start.normal(0, 0.1, (hidden, size)).astype(np.float32),
                        np.log(np.maximum(totals, 0.5) / totals.sum()).astype(np.float32))
    for turn in range(rounds):
        pick = unit_hash(F.col("id"), seed=seed)
        chosen = rows.where((pick >= turn * training_share) & (pick < (turn + 1) * training_share))
        shared = docs.sparkSession.sparkContext.broadcast(model)
        learned = _sums(chosen, "text", lambda texts, m=shared: _train(texts, m.value, rate))
        flat = np.zeros(len(model.flat()) + 1)
        for place, value in learned.items():
            flat[place] = value
        if flat[-1]:
            model = model.with_weights(flat[:-1] / flat[-1])
    return model


def _log_probabilities(texts: pa.Array, model: WindowModel) -> pa.Array:
    words, sums = [], []
    for buckets, row_ptr in _buckets(texts):
        classes = model.word_class[buckets].astype(np.int64)
        around = _neighbours(classes, row_ptr, len(model.bias))
        chance = np.empty(len(classes), dtype=np.float64)
        for at in range(0, len(classes), _STEP):
            target = classes[at:at + _STEP]
            chance[at:at + _STEP] = model.forward(around[at:at + _STEP])[1][np.arange(len(target)), target]
        logs = np.append(0.0, np.cumsum(np.log(np.maximum(chance, 1e-30)) + model.log_share[buckets]))
        words.append(np.diff(row_ptr))
        sums.append(logs[row_ptr[1:]] - logs[row_ptr[:-1]])
    count = np.concatenate(words) if words else np.zeros(0, np.int64)
    total = np.concatenate(sums) if sums else np.zeros(0)
    mean = pa.array(total / np.maximum(count, 1), mask=count == 0)
    return pa.StructArray.from_arrays([pa.array(count), pa.array(total), mean], names=["n_words", "log_prob", "score"])


def score_by_model(docs: DataFrame, model: WindowModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (mean of a word), ``log_prob`` (sum over the text) and ``n_words`` to every row.

    A null or empty text has 0 words, sum 0 and a null score; equal texts score
    alike. The columns replace input columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("n_words long, log_prob double, score double")
    def score(texts: pa.Array) -> pa.Array:
        return _log_probabilities(texts, shared.value)

    return with_columns_of(docs, score(F.col(f"`{text_col}`").cast("string")), ["score", "log_prob", "n_words"])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_by_model(docs, train_window_model(docs)).drop("text")
