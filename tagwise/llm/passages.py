"""Passages that repeat across documents, exactly or with edits, by collinear chaining.

Seeds are hashes of word runs, thinned by winnowing so that any shared run of
``seed_words + window - 1`` words has one in common. A seed's places are matched
with its first place only (that of the smallest id), so a passage in thousands
of documents gives one match for each, not one for each pair. Matches of two
documents that go forward in both are chained, with a cost for gaps, and the
chain is aligned on the words in between.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.tables import free_names, read_table, saved
from tagwise.llm.words import as_signed, find_words, gram_hashes, text_slices

MAX_BROADCAST_IDS = 1_000_000
PIECE = 512
_CHAIN = "array<struct<other: long, runs: array<struct<x: int, y: int, n: int>>>>"
_CHAIN_ARROW = pa.list_(pa.struct([("other", pa.int64()), ("runs", pa.list_(pa.struct(
    [("x", pa.int32()), ("y", pa.int32()), ("n", pa.int32())])))]))


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)


def _winnowed(grams: np.ndarray, row_ptr: np.ndarray, window: int) -> np.ndarray:
    """Mark the smallest hash of every window of a row; a row shorter than a window keeps all.

    Where a text repeats itself, equal hashes follow each other closely; of those
    one is kept for each window.
    """
    count = np.diff(row_ptr)
    size = len(grams)
    chosen = np.repeat(count < window, count)
    if size < window:
        return chosen
    lowest = grams[:size - window + 1].copy()
    for place in range(1, window):
        np.minimum(lowest, grams[place:size - window + 1 + place], out=lowest)
    last = np.repeat(row_ptr[1:], count)[:len(lowest)]
    inside = np.arange(len(lowest)) + window <= last
    for place in range(window):
        chosen[place:place + len(lowest)] |= inside & (grams[place:place + len(lowest)] == lowest)
    at = np.flatnonzero(chosen)
    again = np.append(False, (grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) < window))
    start = at[np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))] if len(at) else at
    turn = (at - start) // window
    chosen[at[again & np.append(False, np.diff(turn) == 0)]] = False
    return chosen


def _seeds(texts: pa.Array, seed_words: int, window: int) -> pa.Array:
    parts = []
    for part in text_slices(texts):
        words = find_words(part)
        grams, first = gram_hashes(part.span_hashes(words.begin, words.end, lower=True), words.row_ptr, seed_words)
        gram_ptr = np.searchsorted(first, words.row_ptr)
        kept = _winnowed(grams, gram_ptr, window)
        row = np.searchsorted(words.row_ptr, first[kept], "right") - 1
        seeds = pa.StructArray.from_arrays([pa.array(as_signed(grams[kept])), pa.array(
            (first[kept] - words.row_ptr[row]).astype(np.int32))], names=["key", "at"])
        parts.append(_lists(seeds, np.searchsorted(row, np.arange(part.rows + 1))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(
        [("key", pa.int64()), ("at", pa.int32())])))


def _best_chains(x: np.ndarray, y: np.ndarray, n: np.ndarray, gap_cost: float, max_gap: int) -> list[list[int]]:
    """Chain runs that go forward in both texts; each run joins one chain.

    The value of a chain is its words less ``gap_cost`` for every word skipped.
    With runs taken in the order of ``x``, the best predecessor is a maximum over
    smaller ends in ``y``, kept in a Fenwick tree. There is a tree for every
    ``max_gap`` words of both texts, so that a long chain far away does not hide
    a near one.
    """
    trees: dict[tuple[int, int], list[tuple[float, int]]] = {}
    before = [-1] * len(x)
    waiting: list[tuple[int, int, float]] = []
    places = list(zip(x.tolist(), y.tolist(), n.tolist()))
    for i in np.argsort(x, kind="stable").tolist():
        at_x, at_y, words = places[i]
        ready = [w for w in waiting if w[0] <= at_x]
        waiting = [w for w in waiting if w[0] > at_x]
        for end_x, j, value in ready:
            block, at = divmod(places[j][1] + places[j][2], max_gap)
            tree = trees.setdefault((end_x // max_gap, block), [(-np.inf, -1)] * (max_gap + 1))
            at += 1
            while at <= max_gap:
                tree[at] = max(tree[at], (value, j))
                at += at & -at
        best = (-np.inf, -1)
        block, place = divmod(at_y, max_gap)
        for key in ((at_x // max_gap - older, block - lower) for older in (0, 1) for lower in (0, 1)):
            if tree := trees.get(key):
                at = place + 1 if key[1] == block else max_gap
                while at > 0:
                    best = max(best, tree[at])
                    at -= at & -at
        value = float(words)
        joined = best[0] - gap_cost * (at_x + at_y) + words
        if joined > value:
            before[i], value = best[1], joined
        waiting.append((at_x + words, i, value + gap_cost * (at_x + at_y + 2 * words)))
    chains: dict[int, list[int]] = {}
    head: dict[int, int] = {}
    for i in np.argsort(x, kind="stable").tolist():
        j = before[i]
        if j >= 0 and chains[head[j]][-1] == j:
            head[i] = head[j]
            chains[head[j]].append(i)
        else:
            head[i] = i
            chains[i] = [i]
    return list(chains.values())


def _long_regions(begin: np.ndarray, end: np.ndarray, slack: int, least: int) -> np.ndarray:
    """Mark the spans that lie, with others near by, in a region of at least ``least`` words."""
    order = np.argsort(begin, kind="stable")
    reached = np.maximum.accumulate(end[order])
    region = np.cumsum(np.append(True, begin[order][1:] > reached[:-1] + slack)) - 1
    first = np.flatnonzero(np.append(True, np.diff(region) != 0))
    length = reached[np.append(first[1:], len(region)) - 1] - begin[order][first]
    marked = np.empty(len(begin), dtype=bool)
    marked[order] = length[region] >= least
    return marked


def _chain(matches: pa.Array, seed_words: int, window: int, least: int) -> pa.Array:
    """Chains of one document with each document it shares seeds with.

    Only places where seeds cover ``least`` words are looked at, whichever
    documents share them: a passage may change its first holder on the way.
    """
    found = []
    reach = seed_words + window
    for own in matches:
        other, x, y = (own.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("other", "at", "other_at"))
        order = np.lexsort((x, x - y, other))
        other, x, y = other[order], x[order], y[order]
        # seeds on one diagonal, close together, are one run, cut at fixed places to bound what is aligned at once
        cut = np.flatnonzero(np.append(True, (np.diff(other) != 0) | (np.diff(x - y) != 0) | (np.diff(x) > reach)
                                       | (np.diff(x // PIECE) != 0)))
        last = np.append(cut[1:], len(x)) - 1
        other, x, y, n = other[cut], x[cut], y[cut], x[last] - x[cut] + seed_words
        wanted = _long_regions(x, x + n, 2 * reach, least)
        other, x, y, n = other[wanted], x[wanted], y[wanted], n[wanted]
        chains = []
        if not len(x):
            found.append(chains)
            continue
        edges = np.flatnonzero(np.append(True, np.diff(other) != 0)).tolist() + [len(other)]
        for a, b in zip(edges[:-1], edges[1:]):
            for chain in _best_chains(x[a:b], y[a:b], n[a:b], 0.25, 2 * reach):
                runs = [(int(x[a + i]), int(y[a + i]), int(n[a + i])) for i in chain]
                pieces: dict[int, list[dict]] = {}
                for run in runs:
                    pieces.setdefault(run[0] // PIECE, []).append(dict(zip("xyn", run)))
                chains += [{"other": int(other[a]), "runs": piece} for piece in pieces.values()]
        found.append(chains)
    return pa.array(found, _CHAIN_ARROW)


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the equal start of two word sequences."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _equal_parts(a: np.ndarray, b: np.ndarray, x: int, y: int) -> list[tuple[int, int, int]]:
    """Runs of equal words in two texts of one length that start at ``x`` and ``y``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], a == b, [False]]))).tolist()
    return [(x + first, y + first, last - first) for first, last in zip(edges[::2], edges[1::2])]


def _good_parts(parts: list[tuple[int, int, int]], identity: float) -> list[list[tuple[int, int, int]]]:
    """Split a chain of equal runs at its largest gap until enough words of every piece agree."""
    found, waiting = [], [parts] if parts else []
    while waiting:
        own = waiting.pop()
        (x, y, _), (last_x, last_y, n) = own[0], own[-1]
        if sum(part[2] for part in own) >= identity * max(last_x + n - x, last_y + n - y):
            found.append(own)
            continue
        gaps = [max(q[0] - p[0], q[1] - p[1]) - p[2] for p, q in zip(own[:-1], own[1:])]
        at = gaps.index(max(gaps)) + 1
        waiting += [own[at:], own[:at]]
    return found


def _past_changes(a: np.ndarray, b: np.ndarray, same: int, length: int, identity: float, reach: int) -> tuple[int, int, int]:
    """How far a passage goes on behind changed words that no seed bridges: words in each text, and equal ones.

    It goes on where three words agree again, and more than were skipped.
    """
    x = y = more = 0
    while min(len(a) - x, len(b) - y) > 3:
        equal = a[x:x + reach, None] == b[None, y:y + reach]
        skip_x, skip_y = np.nonzero(equal[:-2, :-2] & equal[1:-1, 1:-1] & equal[2:, 2:])
        if not len(skip_x):
            break
        nearest = np.maximum(skip_x, skip_y).argmin()
        i, j = int(skip_x[nearest]), int(skip_y[nearest])
        run = _equal_run(a[x + i:], b[y + j:])
        if run <= max(i, j) or same + more + run < identity * (length + max(x + i, y + j) + run):
            break
        x, y, more = x + i + run, y + j + run, more + run
    return x, y, more


def _align(own: pa.Array, other: pa.Array, runs: pa.Array, margin: int, identity: float, min_words: int) -> pa.Array:
    """Aligned spans of each chain in both texts.

    Where too few words of a chain agree, its pieces are judged by themselves;
    short ones count only at its ends, where another chain may go on.
    """
    found = []
    for a, b, chain in zip(own, other, runs.to_pylist()):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        x0, y0 = chain[0]["x"], chain[0]["y"]
        shift_x, shift_y = x0 - min(x0, margin), y0 - min(y0, margin)
        end_x, end_y = x0 - shift_x, y0 - shift_y
        back = _equal_run(a[:end_x][::-1], b[:end_y][::-1])
        parts = [(end_x - back, end_y - back, back)] if back else []
        for run in chain:
            x, y, n = run["x"] - shift_x, run["y"] - shift_y, run["n"]
            overlap = max(0, end_x - x, end_y - y)
            x, y, n = x + overlap, y + overlap, n - overlap
            if n <= 0:
                continue
            gap_a, gap_b = a[end_x:x], b[end_y:y]
            if len(gap_a) == len(gap_b):
                parts += _equal_parts(gap_a, gap_b, end_x, end_y)
            elif len(gap_a) and len(gap_b):
                parts += [(end_x + m.a, end_y + m.b, m.size) for m in SequenceMatcher(
                    None, gap_a.tolist(), gap_b.tolist(), False).get_matching_blocks() if m.size]
            parts += _equal_parts(a[x:x + n], b[y:y + n], x, y)
            end_x, end_y = x + n, y + n
        ahead = _equal_run(a[end_x:], b[end_y:])
        parts += [(end_x, end_y, ahead)] if ahead else []
        spans = []
        for good in _good_parts(parts, identity):
            (start_x, start_y, _), (end_x, end_y, n) = good[0], good[-1]
            end_x, end_y, same = end_x + n, end_y + n, sum(part[2] for part in good)
            length = max(end_x - start_x, end_y - start_y)
            x, y, more = _past_changes(a[:start_x][::-1], b[:start_y][::-1], same, length, identity, margin)
            start_x, start_y, same = start_x - x, start_y - y, same + more
            length = max(end_x - start_x, end_y - start_y)
            x, y, _ = _past_changes(a[end_x:], b[end_y:], same, length, identity, margin)
            end_x, end_y = end_x + x, end_y + y
            if good[0] is parts[0] or good[-1] is parts[-1] or end_x - start_x >= min_words:
                spans.append({"start": start_x + shift_x, "end": end_x + shift_x, "other_start": start_y + shift_y,
                              "other_end": end_y + shift_y})
        found.append(spans)
    return pa.array(found, pa.list_(pa.struct([(k, pa.int32()) for k in ("start", "end", "other_start", "other_end")])))


def _joined(spans: pa.Array, min_words: int, slack: int) -> pa.Array:
    """Merge spans of one document that touch, whichever document they are shared with; keep the long ones."""
    found = []
    for own in spans.to_pylist():
        merged: list[dict] = []
        for span in sorted(own, key=lambda s: (s["start"], -s["end"], s["other"])):
            if merged and span["start"] <= merged[-1]["end"] + slack:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(dict(span))
        found.append([m for m in merged if m["end"] - m["start"] >= min_words])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("other", pa.int64())])))


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      seed_words: int = 6, window: int = 10, identity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in several documents.

    Returns ``doc_id, start, n_words, other_id, first`` for each place: a word
    span, a document that shares it, and whether this is its first holder, the
    one with the smallest id; what is not first can be cut. A first holder that
    repeats itself may show a shorter span than ``min_words``. ``identity`` is the
    least share of equal words. A-Z count as a-z. Null ids and texts, and texts
    shorter than a passage, have none; repeats inside one document do not count;
    rows that share an id are one document whose texts should be equal.
    """
    margin = 2 * (seed_words + window)

    @F.arrow_udf("array<struct<key: long, at: int>>")
    def seeds(texts: pa.Array) -> pa.Array:
        return _seeds(texts, seed_words, window)

    @F.arrow_udf(_CHAIN)
    def chain(matches: pa.Array) -> pa.Array:
        return _chain(matches, seed_words, window, max(seed_words, min_words - margin))

    @F.arrow_udf("array<int>")
    def word_codes(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(texts):
            words = find_words(part)
            codes = part.span_hashes(words.begin, words.end, lower=True).astype(np.uint32).view(np.int32)
            parts.append(_lists(pa.array(codes), words.row_ptr))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<start: int, end: int, other_start: int, other_end: int>>")
    def align(own: pa.Array, other: pa.Array, runs: pa.Array) -> pa.Array:
        return _align(own, other, runs, margin, identity, min_words)

    @F.arrow_udf("array<struct<start: int, end: int, other: long>>")
    def joined(spans: pa.Array) -> pa.Array:
        return _joined(spans, min_words, 2)

    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where(
        "id is not null")
    of_seed = Window.partitionBy("key")
    matches = (docs.select("id", F.explode(seeds("text")).alias("s")).select("id", "s.key", "s.at")
               .withColumn("first", F.min(F.struct("id", "at")).over(of_seed))
               .where(F.col("id") > F.col("first.id"))
               .groupBy("id").agg(F.collect_list(F.struct(  # as many as the document has seeds
                   F.col("first.id").alias("other"), "at", F.col("first.at").alias("other_at"))).alias("matches")))
    chains = saved(matches.select("id", F.explode(chain("matches")).alias("c")).select("id", "c.other", "c.runs"), "chains")

    ids = saved(chains.select(F.explode(F.array("id", "other")).alias("id")).distinct(), "chained-ids")
    wanted = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    codes = saved(docs.join(wanted, "id", "left_semi").select("id", word_codes("text").alias("codes"))
                  .dropDuplicates(["id"]), "word-codes")

    def part(axis: str):
        first, last = F.col("runs")[0][axis], F.element_at("runs", -1)
        begin = F.greatest(first - margin, F.lit(0))
        return F.slice("codes", begin + 1, last[axis] + last["n"] + margin - begin)

    with_own = chains.join(codes, "id").select("id", "other", "runs", part("x").alias("own"))
    with_both = with_own.join(codes.withColumnRenamed("id", "other"), "other").select(
        "id", "other", "runs", "own", part("y").alias("others"))
    spans = saved(with_both.select("id", "other", F.explode(align("own", "others", "runs")).alias("s"))
                  .select("id", "other", "s.*"), "aligned-passages")

    later = (spans.groupBy("id").agg(F.collect_list(F.struct("start", "end", "other")).alias("spans"))
             .select("id", F.explode(joined("spans")).alias("s"))
             .select(F.col("id").alias("doc_id"), F.col("s.start").alias("start"), (F.col("s.end") - F.col("s.start"))
                     .alias("n_words"), F.col("s.other").alias("other_id"), F.lit(False).alias("first")))
    # first holders: spans by place, merged as the later ones are; few distinct ones remain of a passage with many copies
    place = [F.floor(F.col(c) / 16) for c in ("other_start", "other_end")]
    held = (spans.groupBy("other", *place).agg(F.min("other_start").alias("start"), F.max("other_end").alias("end"),
                                               F.min("id").alias("id"))
            .groupBy("other").agg(F.collect_list(F.struct("start", "end", F.col("id").alias("other"))).alias("spans")))
    holders = held.select("other", F.explode(joined("spans")).alias("s")).select(
        F.col("other").alias("doc_id"), F.col("s.start").alias("start"), (F.col("s.end") - F.col("s.start"))
        .alias("n_words"), F.col("s.other").alias("other_id"), F.lit(True).alias("first"))
    # a text that repeats itself matches at one place only, so its own span is shorter than what others share with it
    short = (spans.join(later.select(F.col("other_id").alias("other")).distinct(), "other", "left_semi")
             .join(holders.select(F.col("doc_id").alias("other")), "other", "left_anti").groupBy("other")
             .agg(F.min("other_start").alias("start"), F.max("other_end").alias("end"), F.min("id").alias("id"))
             .select(F.col("other").alias("doc_id"), "start", (F.col("end") - F.col("start")).alias("n_words"),
                     F.col("id").alias("other_id"), F.lit(True).alias("first")))
    return later.union(holders).union(short)


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text its passages that stand in an earlier document.

    Other text, white space included, stays as it is. A document of which no
    word is left is dropped; one without such passages passes through unchanged.
    """
    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        kept = []
        for text, spans in zip(texts, cuts.to_pylist()):
            if not spans:
                kept.append(text.as_py())
                continue
            part = next(text_slices(pa.array([text.as_py() or ""])))
            words = find_words(part)
            data, at, pieces = part.data.tobytes(), 0, []
            for span in sorted(spans, key=lambda s: s["start"]):
                pieces.append(data[at:words.begin[span["start"]]])
                stop = span["start"] + span["n_words"]
                at = words.begin[stop] if stop < len(words.begin) else len(data)
            left = b"".join([*pieces, data[at:]]).decode()
            kept.append(left if left.strip() else None)
        return pa.array(kept, pa.string())

    # else Spark cuts every text twice, for the filter and for the result, in two Python workers at a time
    without = without.asNondeterministic()
    key, spans = free_names(docs, "id", "cuts")
    cuts = (passages.where("not first").groupBy(F.col("doc_id").alias(key))
            .agg(F.collect_list(F.struct("start", "n_words")).alias(spans)))
    cut = docs.join(cuts, F.col(f"`{id_col}`") == F.col(key), "left")
    text = F.col(f"`{text_col}`")
    changed = F.when(F.col(spans).isNull(), text).otherwise(without(text, spans))
    return (cut.withColumn(text_col, changed).where(F.col(spans).isNull() | text.isNotNull())
            .select(*[f"`{c}`" for c in docs.columns]))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
