"""Packing of tokenized documents into fixed windows with a steady source mixture.

Every source is a queue of documents in a repeatable shuffled order. Queues are
served by deficit round-robin: each gains credit in proportion to its target
share and sends its next document, or ``quantum`` tokens of a longer one, when
its credit allows. With fixed shares the moment at which a piece is sent is
known in closed form - the tokens ahead of it in its own queue, divided by the
queue's share - so no task has to replay the rounds: pieces are ordered by that
moment, and what a source lacks in one window is owed to it in the next, across
all windows and partitions. The ordered stream is then cut into full windows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import TextSlice, WORD_BYTE, mix64, text_slices

_MAX_REMEMBERED = 400_000
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:127] = ~_LETTER[33:127]
_MARK[list(b"'0123456789")] = False
_PLAIN = re.compile(rb"[a-z]+")


class AtomEncoder:
    """Token ids of many texts, encoding each distinct piece of text once.

    The tokenizer never joins text across white space, nor an ASCII letter with
    an ASCII mark other than the apostrophe. Texts are cut at those places, and
    the ids of a piece are looked up when it comes again. Texts that may spell
    a special token (they hold ``<|``) are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, int] = {}
        self.pool = np.zeros(1 << 20, dtype=np.uint32)
        self.bounds: list[int] = [0]

    def _ids(self, atom: bytes) -> list[int]:
        atom = atom.lower()
        if _PLAIN.fullmatch(atom):
            return [t.id for t in self.tokenizer.model.tokenize(atom.decode())]
        return self.tokenizer.encode(atom.decode(), add_special_tokens=False).ids

    def _remember(self, hashes: np.ndarray, spans: np.ndarray, raw: bytes) -> np.ndarray:
        """Places in the pool of the given pieces; the ids of new ones are added to it."""
        if len(self.known) > _MAX_REMEMBERED:
            self.known.clear()
            self.bounds = [0]
        keys = hashes.tolist()
        places = [self.known.get(key, -1) for key in keys]
        for i in np.flatnonzero(np.array(places) < 0).tolist():
            ids = self._ids(raw[spans[0, i]:spans[1, i]])
            at = self.bounds[-1]
            if at + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)])
            self.pool[at:at + len(ids)] = ids
            places[i] = self.known[keys[i]] = len(self.bounds) - 1
            self.bounds.append(at + len(ids))
        return np.array(places, dtype=np.int64)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row starts."""
        data, size = part.data, len(part.data)
        if not size:
            return np.zeros(0, np.uint32), np.zeros(part.rows + 1, np.int64)
        is_word, letter, mark = WORD_BYTE[data], _LETTER[data], _MARK[data]
        cut = np.ones(size + 1, dtype=bool)
        cut[1:-1] = (is_word[1:] != is_word[:-1]) | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        cut[part.starts] = True
        edges = np.flatnonzero(cut)
        inside = is_word[edges[:-1]]
        begin, end = edges[:-1][inside], edges[1:][inside]
        coded = pa.array(part.span_hashes(begin, end, lower=True)).dictionary_encode()  # no sort, unlike np.unique
        inverse, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        first = np.zeros(len(hashes), dtype=np.int64)
        first[inverse[::-1]] = np.arange(len(inverse))[::-1]
        places = self._remember(hashes, np.stack([begin[first], end[first]]), data.tobytes())[inverse]
        bounds = np.array(self.bounds)
        length = bounds[places + 1] - bounds[places]
        total = np.zeros(len(length) + 1, dtype=np.int64)
        np.cumsum(length, out=total[1:])
        source = np.repeat(bounds[places] - total[:-1], length) + np.arange(total[-1])
        return self.pool[source], total[np.searchsorted(begin, part.starts)]


_encoders: dict[str, AtomEncoder] = {}


def _encode_rows(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    if path not in _encoders:
        _encoders[path] = AtomEncoder(path)
    encoder = _encoders[path]
    end = np.array([end_id], dtype=np.uint32)
    for part in text_slices(texts):
        ids, starts = encoder.encode(part)
        for row in range(part.rows):
            text = part.data[part.starts[row]:part.starts[row + 1]]
            own = ids[starts[row]:starts[row + 1]]
            if b"<|" in text.tobytes():
                own = np.array(encoder.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False).ids, np.uint32)
            yield np.concatenate([own, end])


def tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (little-endian, 16 bits where the vocabulary allows, else 32) to every row.

    Each text ends with ``end_id``, so an empty or null text has one id.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        kind = _id_type(tokenizer_path)
        return pa.array([ids.astype(kind).tobytes() for ids in _encode_rows(texts, tokenizer_path, end_id)], pa.binary())

    width = np.dtype(_id_type(tokenizer_path)).itemsize
    return (docs.withColumn("ids", encode(F.col(f"`{text_col}`").cast("string")))
            .withColumn("n_tokens", (F.octet_length("ids") / width).cast("long")))


_id_types: dict[str, str] = {}


def _id_type(tokenizer_path: str) -> str:
    if tokenizer_path not in _id_types:
        size = Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True)
        _id_types[tokenizer_path] = "<u2" if size <= 1 << 16 else "<u4"
    return _id_types[tokenizer_path]


def plan_windows(queue: DataFrame, *, shares: dict[str | None, float] | None = None, window: int = 4096,
                 quantum: int = 256, block_tokens: int = 1 << 21, block_rows: int = 4096, seed: int = 11) -> DataFrame:
    """Decide where every token goes, from ``row_key``, ``source`` and ``n_tokens`` alone.

    ``shares`` gives target weights by source; a source not named gets its own
    token count, which is the default for all and lets all queues end together.
    A source is off its share of a window by about ``quantum`` tokens, so that
    should be a small part of ``window``; longer documents are sent in turns.
    Running totals are taken in blocks of bounded size, so a source that holds
    most of the rows is spread over as many tasks as any other rows. Returns
    ``row_key, start, length, sequence_id, offset``, one row per piece.
    """
    blocks = max(1, queue.count() // block_rows)
    order = F.xxhash64(F.lit(seed), "row_key")
    placed = queue.select("row_key", "source", "n_tokens", order.alias("_order"), F.pmod(
        F.shiftright(order, 20), F.lit(blocks)).alias("_block"))
    sums = placed.groupBy("source", "_block").agg(F.sum("n_tokens").alias("_sum"))
    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("_sum").over(of_source).cast("double")
    for name, weight in (shares or {}).items():
        share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    ahead = sums.select(F.col("source").alias("_source"), F.col("_block").alias("_b"), share.alias("_share"),
                        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_ahead"))
    total_share = ahead.groupBy("_source").agg(F.first("_share").alias("_share")).agg(F.sum("_share")).first()[0] or 1.0
    in_block = Window.partitionBy("source", "_block").orderBy("_order", "row_key")
    queued = (placed.withColumn("_own", F.sum("n_tokens").over(in_block) - F.col("n_tokens"))
              .join(ahead, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_b")))
              .select("row_key", "n_tokens", "source", F.explode(F.sequence(
                  F.lit(0), F.floor((F.col("n_tokens") - 1) / quantum))).alias("_turn"),
                  "_own", "_ahead", "_share"))
    begin = F.col("_turn") * quantum
    moment = (F.col("_ahead") + F.col("_own") + begin) / F.col("_share")
    sent = queued.select("row_key", begin.alias("start"), F.least(F.lit(quantum), F.col("n_tokens") - begin).alias("_size"),
                         moment.alias("_moment"), F.floor(moment * (total_share / block_tokens)).alias("_slot"))
    sent = saved(sent, "packing-order")
    slots = sent.groupBy("_slot").agg(F.sum("_size").alias("_sum"))
    before = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("_slot").alias("_s"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    in_slot = Window.partitionBy("_slot").orderBy("_moment", "row_key", "start")
    at = F.col("_before") + F.col("_position")
    stream = (sent.withColumn("_position", F.sum("_size").over(in_slot) - F.col("_size"))
              .join(slots, F.col("_slot") == F.col("_s"))
              .select("row_key", "start", "_size", at.alias("_at"), F.explode(F.sequence(
                  F.floor(at / window), F.floor((at + F.col("_size") - 1) / window))).alias("sequence_id")))
    first = F.greatest(F.col("_at"), F.col("sequence_id") * window)
    last = F.least(F.col("_at") + F.col("_size"), (F.col("sequence_id") + 1) * window)
    return stream.select("row_key", (F.col("start") + first - F.col("_at")).alias("start"), (last - first).alias("length"),
                         "sequence_id", (first - F.col("sequence_id") * window).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", end_id: int = 2, window: int = 4096, with_ids: bool = False,
                   **mixture) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; only the last one may be shorter.

    One row per piece of a document: its id, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` of the piece's little-endian 32-bit ids,
    ``doc_tokens``, and its place by ``sequence_id`` and ``offset``; with
    ``with_ids`` also the ids. A null text is empty and still has its end id, a
    null source is a queue of its own, repeated rows are packed each, and an
    empty table gives no rows. Other columns are not carried. ``mixture`` goes
    to :func:`plan_windows`.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
                       F.col(f"`{text_col}`").alias("text"), F.monotonically_increasing_id().alias("row_key"))
    tokens = saved(tokenize_documents(rows, tokenizer_path, end_id).drop("text"), "tokens")
    pieces = plan_windows(tokens.select("row_key", "source", "n_tokens"), window=window, **mixture)
    by_document = pieces.groupBy("row_key").agg(F.collect_list(  # as many as the document has turns and windows
        F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    kind = _id_type(tokenizer_path)

    @F.arrow_udf("array<long>")
    def checksums(ids: pa.Array, pieces: pa.Array) -> pa.Array:
        found = []
        for data, cuts in zip(ids, pieces.to_pylist()):
            wide = np.frombuffer(data.as_buffer(), dtype=kind).astype("<u4")
            found.append([zlib.crc32(wide[c["start"]:c["start"] + c["length"]]) for c in cuts])
        return pa.array(found, pa.list_(pa.int64()))

    joined = tokens.join(by_document, "row_key")
    piece = F.explode(F.arrays_zip("pieces", checksums("ids", "pieces").alias("crcs"))).alias("_piece")
    kept = ["doc_id", "n_tokens", *(["ids"] if with_ids else [])]
    cut = joined.select(*kept, piece)
    columns = ["doc_id", F.col("_piece.pieces.start").alias("start"), F.col("_piece.pieces.length").alias("length"),
               F.col("_piece.crcs").alias("ids_crc32"), F.col("n_tokens").alias("doc_tokens"),
               F.col("_piece.pieces.sequence_id").alias("sequence_id"), F.col("_piece.pieces.offset").alias("offset")]
    if with_ids:
        width = np.dtype(kind).itemsize
        columns.append(F.substring("ids", F.col("_piece.pieces.start") * width + 1, F.col("_piece.pieces.length") * width)
                       .alias("ids"))
    return cut.select(*columns)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, by the tokenizer files in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
