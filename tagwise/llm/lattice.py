"""Near-duplicate vectors by E8 lattice hashing.

Unit vectors are projected to eight random dimensions at a time, and the closest
point of the E8 lattice is noted. Several such points make a vector's cell in one
table, so unrelated vectors rarely share one. Close vectors fall into the
same or a neighbouring cell in most tables, so each vector looks into its own
cell and the neighbours nearest to it, and cosines are computed for what it
finds there.

Large groups of copies are folded first: vectors within half the linking angle
of one leader are all linked with each other, so such a class is counted, not
compared pair by pair. Classes that meet are compared by their leaders, and each member
with the other class's leader. Only where the angles leave it open are members compared one by one.
"""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.tables import read_table, saved
from tagwise.llm.words import as_signed, mix64

#: The 240 shortest vectors of the lattice, which lead to the neighbouring cells.
_NEIGHBOURS = np.array(
    [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0], dtype=np.float64)


def _closest_even(x: np.ndarray) -> np.ndarray:
    """Closest point with whole coordinates of even sum: round, and mend an odd sum where it costs least."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def closest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Closest E8 point of each row: an even-sum whole point, or one moved by a half in every coordinate."""
    whole, half = _closest_even(x), _closest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _cell_keys(points: np.ndarray, table: int) -> np.ndarray:
    value = np.full(len(points), table + 1, dtype=np.uint64)
    for column in np.rint(2 * points).astype(np.int64).T:
        value = mix64(value ^ column.view(np.uint64)) if column.flags.c_contiguous else mix64(
            value ^ np.ascontiguousarray(column).view(np.uint64))
    return value


def _cells(vectors: pa.Array, tables: int, points: int, probes: int, cell: float, seed: int) -> pa.Array:
    """For every unit vector, per table: its own cell, then the neighbours nearest to it.

    A neighbour differs in one of the ``points`` lattice points that make a cell.
    """
    ends = vectors.offsets.to_numpy()
    length, values = np.diff(ends), vectors.values.to_numpy()
    keys = np.empty((len(vectors), tables, probes + 1), dtype=np.uint64)
    for size in np.unique(length).tolist():  # vectors of different lengths never share a cell
        rows = np.flatnonzero(length == size)
        x = values[ends[rows][:, None] + np.arange(size)]
        for table in range(tables):
            own, parts, toward = [], [], []
            for point in range(points):
                pick = np.random.default_rng([seed, table, point, size])
                y = x @ (pick.standard_normal((size, 8)) / cell) + 2 * pick.random(8)
                own.append(closest_lattice_point(y))
                parts.append(_cell_keys(own[-1], table * points + point))
                toward.append((y - own[-1]) @ _NEIGHBOURS.T)
            whole = np.sum(parts, axis=0, dtype=np.uint64) + np.uint64(size)
            keys[rows, table, 0] = mix64(whole)
            nearest = np.argpartition(-np.concatenate(toward, axis=1), probes, axis=1)[:, :probes]
            for k, (point, way) in enumerate(zip(nearest.T // len(_NEIGHBOURS), nearest.T % len(_NEIGHBOURS)), 1):
                for changed in range(points):
                    at = np.flatnonzero(point == changed)
                    moved = _cell_keys(own[changed][at] + _NEIGHBOURS[way[at]], table * points + changed)
                    keys[rows[at], table, k] = mix64(whole[at] - parts[changed][at] + moved)
    starts = np.arange(len(vectors) + 1, dtype=np.int32) * tables * (probes + 1)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(as_signed(keys.reshape(-1))))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _angle(a: str, b: str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _dot(a, b))))


def _unit(vector: Column) -> Column:
    """The vector at length 1 in double precision; null when it has no direction."""
    wide = vector.cast("array<double>")
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda s, x: s + x * x))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (length > 0)
    return F.when(fine, F.transform(wide, lambda x: x / length))


def near_vector_groups(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       cosine: float = 0.9, tables: int = 16, points: int = 3, probes: int = 12,
                       cell: float = 2.2, folding_rounds: int = 3, seed: int = 17) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns ``id, n_links, component_id, kept`` for every row: how many other
    vectors it is linked with, the smallest id reachable over links, and whether
    that is its own. Null vectors, and those that are zero or hold a null or
    non-finite number, link with nothing, nor do vectors of different lengths.
    Ids should be unique; rows that share one are one vector. No false link is
    made; a true one is missed when no table brings the two together.
    """
    @F.arrow_udf("array<long>")
    def cells(unit: pa.Array) -> pa.Array:
        return _cells(unit, tables, points, probes, cell, seed)

    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), _unit(F.col(f"`{vector_col}`")).alias("v"))
    usable = rows.where("id is not null and v is not null").dropDuplicates(["id"])
    placed = saved(usable.select("id", "v", cells("v").alias("cells")), "vector-cells")
    own_cells = F.filter("cells", lambda _, i: i % (probes + 1) == 0)
    linked = _linked(placed, own_cells, cosine, min(folding_rounds, tables))
    result = rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _linked(points: DataFrame, own_cells: Column, cosine: float, folding_rounds: int) -> DataFrame:
    """``id, n_links, component_id`` of vectors with their cells."""
    vector = points.select("id", "v")
    angle = math.acos(cosine)
    safe = math.cos(angle / 2) + 1e-9

    # fold: in one table after another, join vectors close to the smallest free id of their cell
    members = None
    free = points.select("id", "v", own_cells.alias("own"))
    for table in range(folding_rounds):
        placed = free.select("id", "v", F.col("own")[table].alias("cell"))
        leaders = placed.groupBy("cell").agg(F.min_by(F.struct("id", "v"), "id").alias("l"))
        near = saved(placed.join(leaders, "cell").withColumn("lv", F.col("l.v")).withColumn("cos", _dot("v", "lv"))
                     .where((F.col("cos") >= safe) & (F.col("id") != F.col("l.id")))
                     .select("id", F.col("l.id").alias("leader"), F.least("cos", F.lit(1.0)).alias("cos")), "folded-vectors")
        members = near if members is None else members.union(near)
        gone = near.select("id").union(near.select(F.col("leader").alias("id"))).distinct()
        free = free.join(gone, "id", "left_anti")
    leaders = members.select(F.col("leader").alias("id")).distinct()
    single = vector.select("id").join(members.select("id").union(leaders), "id", "left_anti")
    classes = saved(members.union(leaders.union(single).select("id", F.col("id").alias("leader"), F.lit(1.0).alias("cos"))),
                    "vector-classes")
    of_class = saved(classes.groupBy("leader").agg(F.count("*").alias("size"), F.max(F.acos("cos")).alias("radius"))
                     .join(vector.select(F.col("id").alias("leader"), F.col("v").alias("lv")), "leader"), "class-leaders")

    # meet: one class looks into a cell where another has a member, and their leaders are close enough
    members = points.join(classes, "id").select("leader", "cells")
    stands = members.select("leader", F.explode(own_cells).alias("cell")).distinct()
    looks = members.select(F.col("leader").alias("other"), F.explode("cells").alias("cell")).distinct()
    pairs = looks.join(stands, "cell").where("leader <> other").select(
        F.least("leader", "other").alias("a"), F.greatest("leader", "other").alias("b")).distinct()
    a, b = (of_class.select(F.col("leader").alias(x), F.col("radius").alias(f"radius_{x}"), F.col("lv").alias(f"v_{x}"))
            for x in "ab")
    pairs = saved(pairs.join(a, "a").join(b, "b").where(
        _angle("v_a", "v_b") - F.col("radius_a") - F.col("radius_b") <= angle + 1e-9).select("a", "b"), "met-classes")

    # both sides count: every member is compared with the leader of the class that its own has met
    both = pairs.select(F.col("a").alias("own"), F.col("b").alias("leader")).union(pairs.select("b", "a"))
    met = (both.join(classes.select("id", F.col("leader").alias("own")), "own").join(vector, "id").join(of_class, "leader")
           .withColumn("apart", _angle("v", "lv")).where(F.col("apart") - F.col("radius") <= angle + 1e-9))
    met = saved(met.select("id", "leader", "size", (F.col("apart") + F.col("radius") <= angle - 1e-9).alias("sure")), "met-members")
    single = saved(met.where("not sure").select("id", "leader")
                   .join(classes.select(F.col("id").alias("other"), "leader"), "leader").join(vector, "id")
                   .join(vector.select(F.col("id").alias("other"), F.col("v").alias("lv")), "other")
                   .where(_dot("v", "lv") >= cosine).select("id", "other"), "single-links")
    counts = (classes.join(of_class, "leader").select("id", (F.col("size") - 1).alias("n"))
              .union(met.where("sure").select("id", F.col("size").alias("n")))
              .union(single.groupBy("id").agg(F.count("*").alias("n")))
              .groupBy("id").agg(F.sum("n").alias("n_links")))
    links = (classes.select(F.col("id").alias("a"), F.col("leader").alias("b"))
             .union(met.where("sure").select("id", "leader")).union(single))
    return counts.join(connected_components(links), "id", "left").select(
        "id", "n_links", F.coalesce("component_id", "id").alias("component_id"))


def document_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding, at cosine 0.9."""
    return near_vector_groups(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
