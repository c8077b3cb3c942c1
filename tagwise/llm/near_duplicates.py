"""Near-duplicate documents by exact Jaccard similarity of word shingles, found with parity sketches.

A document is the set of its distinct shingles. Every shingle toggles one bit of
a sketch, so two sketches differ in at most as many bits as the sets differ in
shingles. Two sets of ``a`` and ``b`` shingles with similarity ``s`` or more
differ in at most ``(a + b) (1 - s) / (1 + s)``. Both facts are used:

* Pigeonhole: documents of one size band cut their shingles into the same number
  of segments. A pair that may differ in ``d`` shingles differs in at most ``d``
  segments, so among the first ``d + 1`` segments of each, in an order they
  share, one is equal in both. Only these segments, as parity sums, are joined.
* Filter: a joined pair is dropped when its bit sketches differ in too many bits.

What remains is verified on the shingles themselves, so no link is missed and
none is false. Only the groups that links form are asked for, not all links:
a pair whose documents are in one group already is never compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import as_signed, find_words, gram_hashes, mix64, text_slices

MAX_BROADCAST_IDS = 1_000_000
BLOCK = 1024
_PARITY = "n long, sum_a long, sum_b long, sketch array<long>, segments array<long>"


def _shingle_sets(texts: pa.Array, words_per_shingle: int):
    """Distinct shingle hashes of every row: values in row order, and where each row starts."""
    for part in text_slices(texts):
        words = find_words(part)
        grams, first = gram_hashes(part.span_hashes(words.begin, words.end, lower=True), words.row_ptr,
                                   words_per_shingle, whole_short_rows=True)
        row = np.searchsorted(words.row_ptr, first, "right") - 1
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield grams[new], np.searchsorted(row[new], np.arange(part.rows + 1))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(as_signed(values)))


def _largest_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which a set may differ from a similar one, whose size is at most 100/percent of its own."""
    partner = sizes * 100 // percent
    return (sizes + partner) * (100 - percent) // (100 + percent)


def _segment_keys(grams: np.ndarray, row: np.ndarray, sizes: np.ndarray, band: int,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments to join for rows of one size band, and the row of each key."""
    count = max(32, 3 * (1 << band) // 4)
    segment = (mix64(grams + np.uint64(1)) % np.uint64(count)).astype(np.int64)
    place = row * count + segment
    order = np.argsort(place, kind="stable")
    place, value = place[order], mix64(grams[order] + np.uint64(2))
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    held = np.diff(np.append(starts, len(place)))
    parity, place = np.bitwise_xor.reduceat(value, starts), place[starts]
    wanted = _largest_difference(sizes, percent) + 1
    lacking = np.flatnonzero(np.bincount(place // count, minlength=len(sizes)) < wanted)
    if len(lacking):  # empty segments are equal in all documents that have them, and come last in the order
        free = np.setdiff1d((lacking[:, None] * count + np.arange(count)).ravel(), place)
        place, parity = np.append(place, free), np.append(parity, np.zeros(len(free), np.uint64))
        held = np.append(held, np.zeros(len(free), held.dtype))
    owner = place // count
    key = mix64(parity ^ mix64(((place % count) * 64 + band).astype(np.uint64)) + held.astype(np.uint64))
    order = np.lexsort((key, -held, owner))  # fuller segments first: fewer documents share them by chance
    owner, key = owner[order], key[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = rank < wanted[owner]
    return key[kept], owner[kept]


def _parity(texts: pa.Array, words_per_shingle: int, percent: int) -> pa.Array:
    parts = []
    for grams, starts in _shingle_sets(texts, words_per_shingle):
        size = np.diff(starts)
        row = np.repeat(np.arange(len(size)), size)
        sums = []
        for salt in (3, 4):
            total = np.append(np.uint64(0), np.cumsum(mix64(grams + np.uint64(salt)), dtype=np.uint64))
            sums.append(as_signed(total[starts[1:]] - total[starts[:-1]]))
        bits = 1 << np.ceil(np.log2(np.maximum(2 * size, 64))).astype(np.int64)
        bit_start = np.append(0, np.cumsum(bits))
        toggled = bit_start[row] + (mix64(grams + np.uint64(5)) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
        odd = (np.bincount(toggled, minlength=bit_start[-1]) & 1).astype(np.uint8)
        sketch = np.packbits(odd, bitorder="little").view("<u8")
        own_band = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        joins = _largest_difference(size, percent) > 0  # else only an equal set is similar
        for band in np.unique(own_band[joins]).tolist():
            for guest, inside in ((0, own_band == band), (1, (own_band == band) & (size * percent < 100 << band))):
                rows = np.flatnonzero(inside & joins)
                if len(rows) and band - guest >= 0:
                    chosen = np.isin(row, rows)
                    key, owner = _segment_keys(grams[chosen], np.searchsorted(rows, row[chosen]), size[rows],
                                               band - guest, percent)
                    keys.append(key)
                    owners.append(rows[owner])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        key_starts = np.searchsorted(owner[order], np.arange(len(size) + 1))
        parts.append(pa.StructArray.from_arrays(
            [pa.array(size.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), _lists(sketch, bit_start // 64),
             _lists(np.concatenate(keys)[order], key_starts)], names=["n", "sum_a", "sum_b", "sketch", "segments"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [(n, pa.int64()) for n in ("n", "sum_a", "sum_b")] + [(n, pa.list_(pa.int64())) for n in ("sketch", "segments")]))


def _folded(sketch: Column, longs: Column) -> Column:
    """A sketch of twice the bits, brought to the shorter length."""
    return F.when(F.size(sketch) <= longs, sketch).otherwise(F.zip_with(
        F.slice(sketch, 1, longs), F.slice(sketch, longs + 1, longs), lambda x, y: x.bitwiseXOR(y)))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of the two sides allow the similarity."""
    longs = F.least(F.size("sketch_a"), F.size("sketch_b"))
    differ = F.aggregate(F.zip_with(_folded(F.col("sketch_a"), longs), _folded(F.col("sketch_b"), longs),
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    sizes = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return sizes & (differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))


def _cross_pairs(groups: pa.Array, percent: int) -> pa.Array:
    """Pairs between two blocks of one bucket whose groups differ and whose sketches allow a link."""
    found = []
    for members in groups:
        ids, comps, sizes, side = (members.values.field(n).to_numpy() for n in ("id", "comp", "n", "side"))
        sketches = members.values.field("sketch")
        length = np.diff(sketches.offsets.to_numpy())
        shortest = int(length.min())
        flat, at = sketches.values.to_numpy().view(np.uint64), sketches.offsets.to_numpy()[:-1]
        table = np.zeros((len(ids), shortest), dtype=np.uint64)
        for part in range(0, int(length.max()), shortest):
            has = length > part
            table[has] ^= flat[(at[has] + part)[:, None] + np.arange(shortest)]
        pairs = []
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        for i in left:
            near = right[(comps[right] != comps[i]) & (ids[right] != ids[i]) & ((side[i] == 0) | (ids[right] > ids[i]))]
            total = sizes[near] + sizes[i]
            near = near[(np.minimum(sizes[near], sizes[i]) * 100 >= np.maximum(sizes[near], sizes[i]) * percent)
                        & (np.bitwise_count(table[near] ^ table[i]).sum(axis=1, dtype=np.int64) * (100 + percent)
                           <= total * (100 - percent))]
            pairs += [{"a": int(max(ids[i], ids[j])), "b": int(min(ids[i], ids[j]))} for j in near]
        found.append(pairs)
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _verified(pairs: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar."""
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [_lists(g, s) for g, s in _shingle_sets(texts, words_per_shingle)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    wanted = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    sets = saved(docs.join(wanted, "id", "left_semi").select("id", shingles("text").alias("set")), "compared-sets")
    left, right = (sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(left, "a").join(right, "b").where(shared * 100 >= union * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` hundredths.

    Returns ``id, n_shingles, component_id`` for every row: the size of its
    shingle set and the smallest id reachable over links, its own included. A-Z
    count as a-z. A text with fewer words than a shingle is one shingle; a null
    or empty one has none and links with nothing. Rows that share an id count as
    one document. A null id gets a null group. An empty table gives no rows.
    """
    @F.arrow_udf(_PARITY)
    def parity(texts: pa.Array) -> pa.Array:
        return _parity(texts, words_per_shingle, percent)

    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sets = saved(docs.select("id", parity("text").alias("p")).select("id", "p.*"), "parity-sketches")
    known = sets.where("id is not null and n > 0")

    # equal sets: one document stands for all
    first = known.groupBy("n", "sum_a", "sum_b").agg(F.min("id").alias("rep"))
    standing = saved(known.select("id", "n", "sum_a", "sum_b").join(first, ["n", "sum_a", "sum_b"]).select("id", "rep"),
                     "equal-sets")
    copies = standing.where("id <> rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))

    # segments that several documents share; equal sets have equal ones, so only the first of them is asked
    in_bucket = Window.partitionBy("key")
    again = copies.select(F.col("a").alias("id"))
    again = F.broadcast(again) if again.count() <= MAX_BROADCAST_IDS else again
    shared = (known.select("id", "segments").join(again, "id", "left_anti").select("id", F.explode("segments").alias("key"))
              .withColumn("_low", F.min("id").over(in_bucket)).withColumn("_high", F.max("id").over(in_bucket))
              .where("_low < _high").select("key", "id").distinct())
    shared = saved(shared.withColumn("members", F.count("*").over(in_bucket)).where("members > 1"), "shared-segments")

    # first compare each document with the one of its bucket that shares most with others
    weight = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    centre = (shared.join(weight, "id").groupBy("key")
              .agg(F.min_by("id", F.struct(-F.col("weight"), "id")).alias("centre")))
    tried = shared.join(centre, "key").where("id <> centre").select(
        F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
    sketches = known.select("id", "n", "sketch").dropDuplicates(["id"])
    a, b = (sketches.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
            for x in "ab")
    tried = saved(tried.join(a, "a").join(b, "b").where(_may_link(percent)).select("a", "b"), "centre-pairs")
    links = saved(_verified(tried, docs, words_per_shingle, percent), "centre-links")

    # then compare what shares a bucket but is in different groups still
    groups = connected_components(links)
    labelled = (shared.where("members > 2").join(groups, "id", "left")
                .select("key", "id", F.coalesce("component_id", "id").alias("comp")))
    mixed = (labelled.withColumn("_low", F.min("comp").over(in_bucket)).withColumn("_high", F.max("comp").over(in_bucket))
             .withColumn("_blocks", F.ceil(F.count("*").over(in_bucket) / BLOCK)).where("_low < _high"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    spread = (mixed.join(sketches, "id").withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .groupBy("key", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
              .agg(F.collect_list(F.struct("id", "comp", "n", "sketch", F.when(
                  F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
                  .alias("side"))).alias("members")))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def cross_pairs(members: pa.Array) -> pa.Array:
        return _cross_pairs(members, percent)

    rest = (spread.select(F.explode(cross_pairs("members")).alias("pair")).select("pair.a", "pair.b").distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = _verified(saved(rest, "remaining-pairs"), docs, words_per_shingle, percent)
    found = connected_components(copies.union(links).union(more))
    return (sets.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **similarity) -> DataFrame:
    """Keep the document with the smallest id of each group, and all that have no id."""
    groups = near_duplicate_groups(docs, id_col=id_col, **similarity)
    dropped = saved(groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct(), "near-duplicates")
    listed = F.broadcast(dropped) if dropped.count() <= MAX_BROADCAST_IDS else dropped
    return docs.join(listed, id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
