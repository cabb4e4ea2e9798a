"""Shards of nearly equal size, by way of a fixed number of virtual slots.

Every record hashes into one of a few thousand slots for good.  A small,
versioned map says which shard holds each slot; to rebalance, slots move in
the map, and only their records move between shards.
"""

from __future__ import annotations

import heapq
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources import files
from lendlake.sources.tables import read_export, work_dir

SLOTS = 4096


def virtual_slot(key: str, slots: int = SLOTS) -> F.Column:
    """The slot of a record, from its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def spread_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map, slot to shard: the largest slots first, each to the shard with least so far."""
    heap = [(0, s) for s in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard_of[slot] = heap[0]
        heapq.heapreplace(heap, (load + max(1, sizes.get(slot, 0)), shard_of[slot]))
    return shard_of


def rebalance_slots(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """An edited map for new slot sizes or another number of shards, which moves few slots.

    Slots of shards that are given up go first, each to the emptiest shard.
    All others move only from the fullest to the emptiest shard, each move
    narrowing the gap between the two; it ends when none can.
    """
    shard_of = list(shard_of)
    load = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot in sorted(range(len(shard_of)), key=lambda s: (shard_of[s] >= shards, -sizes.get(s, 0), s)):
        if shard_of[slot] >= shards:
            shard_of[slot] = min(range(shards), key=lambda s: (load[s], len(held[s])))
        load[shard_of[slot]] += sizes.get(slot, 0)
        held[shard_of[slot]].append(slot)
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not movable:
            return shard_of
        slot = min(movable, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        held[full].remove(slot)
        held[empty].append(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        shard_of[slot] = empty


def save_slot_map(spark: SparkSession, shard_of: list[int], folder: str, version: int) -> DataFrame:
    """Writes version ``version`` of the map below ``folder`` and returns it: ``virtual_slot``, ``shard``."""
    literal = F.from_json(F.lit(str(shard_of)), "array<int>")
    path = posixpath.join(folder, f"version={version}")
    spark.range(1).select(F.posexplode(literal).alias("virtual_slot", "shard")).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def newest_slot_map(spark: SparkSession, folder: str) -> tuple[int, list[int] | None]:
    """The highest version number used below ``folder`` (0 if none is), and the newest map saved in full, slot to shard."""
    used = sorted((int(n.split("=")[1]) for n, _, _ in files.listing(spark, folder) if n.startswith("version=")), reverse=True)
    for version in used:
        path = posixpath.join(folder, f"version={version}")
        if files.exists(spark, posixpath.join(path, "_SUCCESS")):
            return used[0], [r.shard for r in spark.read.parquet(path).orderBy("virtual_slot").collect()]  # SLOTS rows
    return max(used, default=0), None


def slot_sizes(sized: DataFrame) -> DataFrame:
    """Bytes and records of every slot that holds any."""
    return sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def shard_documents(docs: DataFrame, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """The shard and the place in it of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, plus one),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, the record's place
    in its shard, without gaps from 0.  A null text has no bytes.  Repeated
    rows are records of their own; rows without an id share a slot.

    The map of slots to shards is saved below ``map_folder``.  If that holds one
    from an earlier run, it is edited for the present sizes and number of
    shards and saved as the next version, so that few records change their
    shard when the corpus has grown.  By default the map is a new one, in the
    session's shared work folder.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        virtual_slot("doc_id").alias("virtual_slot"),
    )
    known = slot_sizes(sized).collect()  # at most SLOTS rows
    folder = map_folder or posixpath.join(work_dir(spark), "slot-maps", uuid.uuid4().hex)
    version, saved = newest_slot_map(spark, folder)
    sizes = {r.virtual_slot: r.bytes for r in known}
    shard_of = rebalance_slots(saved, sizes, shards) if saved else spread_slots(sizes, shards)
    records = {r.virtual_slot: r.records for r in known}
    before, starts = [0] * shards, []
    for slot in range(SLOTS):
        starts.append(before[shard_of[slot]])
        before[shard_of[slot]] += records.get(slot, 0)
    slot_map = save_slot_map(spark, shard_of, folder, version + 1)
    start = F.from_json(F.lit(str(starts)), "array<bigint>")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        sized.withColumn("place", place)
        .join(F.broadcast(slot_map), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (start[F.col("virtual_slot")] + F.col("place") - 1).alias("slot"))
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents."""
    placed = shard_documents(read_export(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
