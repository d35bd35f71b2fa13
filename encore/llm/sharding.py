"""Shards of nearly equal bytes, through a fixed number of virtual slots.

A document hashes into one of `SLOTS` slots, and a small versioned table maps slots to shards. Rebalancing never
touches documents: it weighs the slots and edits the map, moving as few slots as it takes, so most of the data stays
where it is. Equal texts share a slot and so a shard. Only a text whose copies outweigh a whole
shard can't stay together: its documents are spread over all slots by their ids, and the map records its hash.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import written


SLOTS = 4096
CELL_ROWS = 50_000


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: the shard of each slot, and the hashes of texts spread by document id."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    spread: tuple[int, ...] = ()


def first_map(shards: int) -> SlotMap:
    """Version 0: equal runs of slots, before any weights are known."""
    return SlotMap(0, shards, tuple(slot * shards // SLOTS for slot in range(SLOTS)))


def text_hash(text: Column) -> Column:
    """The hash that decides a text's slot; null and empty texts are equal."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def slot_of(spread: tuple[int, ...], hashed: Column, doc_id: Column) -> Column:
    """The slot of a document by its `text_hash`, or by its id if the text is spread."""
    own = F.pmod(hashed, F.lit(SLOTS)).cast("int")
    return F.when(hashed.isin(*spread), F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")).otherwise(own) if spread else own


def size_of(text: Column) -> Column:
    """Stored bytes of a text and its end mark."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("bigint")


def rebalance(old: SlotMap, weights: dict[int, int]) -> SlotMap:
    """The next version of the map: slots move from the heaviest to the lightest shard while that evens them out."""
    shard_of, loads = list(old.shard_of), [0] * old.shards
    members: list[set[int]] = [set() for _ in range(old.shards)]
    for slot, weight in weights.items():
        loads[shard_of[slot]] += weight
        members[shard_of[slot]].add(slot)
    while True:
        heavy, light = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[heavy] - loads[light]
        slot = min(members[heavy], key=lambda s: (abs(2 * weights[s] - gap), s), default=None)
        if slot is None or weights[slot] >= gap:
            return replace(old, version=old.version + 1, shard_of=tuple(shard_of))
        members[heavy].remove(slot)
        members[light].add(slot)
        shard_of[slot] = light
        loads[heavy] -= weights[slot]
        loads[light] += weights[slot]


def save_map(spark: SparkSession, slots: SlotMap, path: str) -> None:
    """Add a version to the stored map."""
    spark.createDataFrame([(slots.version, slots.shards, list(slots.shard_of), list(slots.spread))],
                          "version int, shards int, shard_of array<int>, spread array<bigint>").write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, the newest by default."""
    rows = spark.read.parquet(path)
    row = (rows if version is None else rows.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    return SlotMap(row.version, row.shards, tuple(row.shard_of), tuple(row.spread))


def last_map(spark: SparkSession, path: str, shards: int) -> SlotMap:
    """The newest stored map, its slots dealt over `shards` if it had another number of them; version 0 if none is stored."""
    try:
        slots = load_map(spark, path)
    except AnalysisException:
        return first_map(shards)
    left = zip(slots.shard_of, first_map(shards).shard_of, strict=True)
    return replace(slots, shards=shards, shard_of=tuple(now if now < shards else new for now, new in left))


def balanced_map(rows: DataFrame, old: SlotMap) -> SlotMap:
    """Weigh the slots of rows of (doc_id, text_hash, size) and edit the map.

    The driver sees one weight per slot, and the few texts that outweigh a shard: there are fewer of them than shards.
    """

    def weigh(spread: tuple[int, ...]) -> dict[int, int]:
        slot = slot_of(spread, F.col("text_hash"), F.col("doc_id"))
        return {r.slot: r.bytes for r in rows.groupBy(slot.alias("slot")).agg(F.sum("size").alias("bytes")).collect()}

    weights = weigh(old.spread)
    total = sum(weights.values())
    crowded = [slot for slot, weight in weights.items() if weight * old.shards > total]
    if crowded:
        slot = slot_of(old.spread, F.col("text_hash"), F.col("doc_id"))
        by_text = rows.where(slot.isin(crowded)).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
        heavy = {r.text_hash for r in by_text.where(F.col("bytes") * old.shards > total).collect()} - set(old.spread)
        if heavy:
            old = replace(old, spread=tuple(sorted(heavy.union(old.spread))))
            weights = weigh(old.spread)
    return rebalance(old, weights)


def with_shard(docs: DataFrame, slots: SlotMap, hashed: Column | None = None) -> DataFrame:
    """Add virtual_slot and shard to rows with doc_id and text, or with their `text_hash` given as `hashed`.

    The map is broadcast, as it never has more than `SLOTS` rows.
    """
    hashed = text_hash(F.col("text")) if hashed is None else hashed
    table = docs.sparkSession.createDataFrame(list(enumerate(slots.shard_of)), "virtual_slot int, shard int")
    return (docs.drop("shard").withColumn("virtual_slot", slot_of(slots.spread, hashed, F.col("doc_id")))
            .join(F.broadcast(table), "virtual_slot"))


def with_place(rows: DataFrame, row: str) -> DataFrame:
    """Number the rows of each shard from 0 in `place`; `row` is a unique bigint of a written table.

    Rows are numbered in cells of about `CELL_ROWS`, each moved on by the rows before it: no task sorts a whole shard.
    """
    cells = F.lit(max(1, -(-rows.count() // CELL_ROWS)))
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(row), cells))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(row)) - 1
    return (celled.withColumn("_place", place).join(offsets, ["shard", "_cell"])
            .withColumn("place", F.col("_before") + F.col("_place")).drop("_cell", "_place", "_before"))


def write_shards(docs: DataFrame, slots: SlotMap, path: str) -> None:
    """Write the documents with one folder per shard."""
    with_shard(docs, slots).write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = 8, map_path: str | None = None) -> tuple[DataFrame, SlotMap]:
    """Balance the documents over `shards`: (doc_id, size, text_crc32, virtual_slot, shard, place) and the new map.

    With `map_path` the last map stored there is edited, and the result stored as its next version; so what was sharded
    before mostly stays in place. `size` counts UTF-8 bytes and one more; null texts count as empty. Equal texts share a shard
    unless they outweigh one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", size_of(text).alias("size"),
        F.crc32(text).alias("text_crc32"), text_hash(text).alias("text_hash")), "shard_sizes")
    slots = balanced_map(slim, last_map(docs.sparkSession, map_path, shards) if map_path else first_map(shards))
    if map_path:
        save_map(docs.sparkSession, slots, map_path)
    placed = with_place(with_shard(slim, slots, F.col("text_hash")), "row")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "place"), slots
