"""Mixing of document sources to target weights by pivotal rounding.

Every source has a target number of words, so each of its documents should be
taken ``target / size`` times on average. The whole part of that number is taken
surely. Fractional parts are settled by pivotal steps: two documents exchange
probability, measured in words, in a random direction until one of them is
certainly in or out. Each step keeps the expected number of words and every
document's chance. Steps run in small groups; what is left undecided in a group
moves up a tree, so a source ends within one document of its target however
large it is. Everything is built-in SQL functions, and the random numbers are
hashes of document ids, so runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.tables import WORD, free_names, read_table, saved, unit_hash

GROUP = 32


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Target words of every source: ``source, source_size, n_docs, target``.

    Sources take ``weights`` in turn, ordered by code point with null last, and
    share ``total_share`` times all words. No target exceeds ``most_repeats``
    times its source; the rest goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name, whole = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(
        F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    ranked = sources.select("*", weight.alias("_weight")).withColumn("_full", F.col("source_size") * most_repeats)
    # fill like water: sources are full in the order of their room per weight
    by_room = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    level = left / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = ranked.withColumn("_level", level).withColumn("_room", F.col("_full") / F.col("_weight"))
    final = F.min_by("_level", F.when(F.col("_level") < F.col("_room"), F.col("_room"))).over(whole)
    any_open = F.max(F.col("_level") < F.col("_room")).over(whole)
    target = F.when(any_open, F.least("_full", final * F.col("_weight"))).otherwise(F.col("_full"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def _settle(state: Column, item: Column) -> Column:
    """One pivotal step between the undecided document of ``state`` and the next one."""
    held = state["held"]
    a_in, a_out = (1 - held["p"]) * held["size"], held["p"] * held["size"]
    b_in, b_out = (1 - item["p"]) * item["size"], item["p"] * item["size"]
    up, down = F.least(a_in, b_out), F.least(a_out, b_in)
    rises = item["u"] * (up + down) < down
    held_decided = F.when(rises, a_in <= b_out).otherwise(a_out <= b_in)
    moved = F.when(rises, up).otherwise(-down)

    def undecided(x: Column, p: Column) -> Column:
        return F.struct(x["u"].alias("u"), x["key"].alias("key"), x["size"].alias("size"), p.alias("p"))

    stays = F.when(held_decided, undecided(item, item["p"] - moved / item["size"])).otherwise(
        undecided(held, held["p"] + moved / held["size"]))
    settled = F.struct(F.when(held_decided, held["key"]).otherwise(item["key"]).alias("key"),
                       (held_decided == rises).alias("taken"))
    return F.when(held.isNull(), F.struct(item.alias("held"), state["settled"].alias("settled"))).otherwise(
        F.struct(stays.alias("held"), F.concat(state["settled"], F.array(settled)).alias("settled")))


def pivotal_choice(items: DataFrame, levels: int, seed: int = 5) -> DataFrame:
    """Choose rows by their probability ``p``: ``key`` of the chosen ones.

    ``items`` has ``source, group, id, key, size, p`` with sizes above zero and
    ``p`` between 0 and 1. Groups are numbered from 0 in each source, and
    ``levels`` divisions by 32 must bring every number to 0.
    """
    kind = "struct<u: double, key: bigint, size: bigint, p: double>"
    start = F.struct(F.lit(None).cast(kind).alias("held"), F.array().cast("array<struct<key: bigint, taken: boolean>>")
                     .alias("settled"))
    chosen = []
    for level in range(levels + 1):
        item = F.struct(unit_hash(F.col("id"), F.lit(level), seed=seed).alias("u"), "key", "size", "p")
        state = F.aggregate(F.array_sort(F.collect_list(item)), start, _settle)
        folded = saved(items.groupBy("source", "group").agg(state.alias("state"), F.min("id").alias("id")),
                       f"pivotal-{level}")
        chosen.append(folded.select(F.explode("state.settled").alias("s")).where("s.taken").select("s.key"))
        items = folded.select("source", F.floor(F.col("group") / GROUP).alias("group"), "id", "state.held.key",
                              "state.held.size", "state.held.p")
    chosen.append(items.where(unit_hash(F.col("id"), seed=seed + 1) < F.col("p")).select("key"))
    result = chosen[0]
    for more in chosen[1:]:
        result = result.union(more)
    return result


def mix_to_targets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   seed: int = 5, **mixture) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies, taken`` for every row:
    its words, those of its source, the source's target, the whole number of
    copies and the words they hold. Null and empty texts have size 0 and are not
    taken; a null source is a source of its own; repeated rows are decided each;
    an empty table gives no rows. ``mixture`` goes to :func:`source_targets`.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col(f"`{text_col}`").cast("string"), F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"), F.monotonically_increasing_id().alias("key"))
    rows = saved(rows, "document-sizes")
    targets = saved(source_targets(rows, **mixture), "source-targets")
    per_copy = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .drop("_source").withColumn("whole", F.floor(per_copy + 1e-12))
               .withColumn("p", F.greatest(per_copy - F.col("whole"), F.lit(0.0))))
    groups = F.ceil(F.col("n_docs") / GROUP)
    largest = targets.agg(F.max(groups)).first()[0] or 1
    levels = next(n for n in range(64) if GROUP ** n >= largest)
    open_rows = planned.where("p > 1e-12 and size > 0").select(
        "source", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups).alias("group"), F.col("doc_id").alias("id"),
        "key", "size", "p")
    chosen = pivotal_choice(open_rows, levels, seed).withColumn("_more", F.lit(1))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("_more", F.lit(0))).otherwise(0)
    return (planned.join(chosen, "key", "left").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", **mixture) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_to_targets` takes it, with its own columns.

    Of rows that share an id, each comes as often as the one taken most; rows
    with a null id count as sharing one.
    """
    key, copies, copy = free_names(docs, "id", "copies", "copy")
    plan = (mix_to_targets(docs, id_col=id_col, **mixture).where("copies > 0").groupBy(F.col("doc_id").alias(key))
            .agg(F.max("copies").alias(copies)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.join(plan, F.col(f"`{id_col}`").eqNullSafe(F.col(key)))
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).select(*columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each."""
    return mix_to_targets(read_table(spark, folder, "documents"))
