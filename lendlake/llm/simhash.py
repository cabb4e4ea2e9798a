"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidate pairs come from covering locality-sensitive hashing: the 64 bit
positions get non-zero codes of ``distance + 1`` bits, and every non-zero code
``v`` gives one table, which keeps the positions whose code has odd overlap
with ``v``.  Up to ``distance`` differing positions are at most ``distance``
linear conditions on ``v``, so some table keeps none of them: every pair
within the distance has the same key there, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.columns import checkpointed, in_slices, unused_name, utf8_texts
from lendlake.llm.components import component_roots
from lendlake.sources.tables import read_export

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of a UTF-8 text over runs of ``shingle`` words, as a signed integer.

    A bit is set if more than half of the shingle hashes have it.  Words are
    lower-cased (A-Z) and separated by white space; a text with fewer words is
    one shingle, one without words has the fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    for at in range(0, count, 8192):
        part = np.fromiter(hashes, np.uint64, min(8192, count - at))
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = pa.array([fingerprint(t, shingle) for t in utf8_texts(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def covering_masks(distance: int) -> list[int]:
    """The bit masks of the tables, as signed integers: ``2 ** (distance + 1) - 1`` of them."""
    codes = 2 ** (distance + 1) - 1
    masks = []
    for v in range(1, codes + 1):
        mask = sum(1 << bit for bit in range(64) if ((bit % codes + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (member, root) that connect all ``prints`` linked by chains of close pairs.

    Each fingerprint is compared only with those not yet reached, so a dense
    group, where one comparison reaches most of the rest, costs little more
    than reading it.
    """
    prints = prints.astype(np.uint64)  # the bits of a negative number would be counted after its sign is dropped
    rest = np.arange(len(prints))
    members, roots = [], []
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[:1]]
        while reached and len(rest):
            for at in reached.pop():
                near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
                if near.any():
                    reached.append(rest[near])
                    members.append(rest[near])
                    roots.append(np.full(int(near.sum()), root))
                    rest = rest[~near]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *members]), np.concatenate([none, *roots])


def close_links(prints: DataFrame, distance: int = 4, group_rows: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` holds one ``id`` for each distinct ``fingerprint``.  Keys with
    one fingerprint, nearly all of them, end in the first aggregate; keys with
    two are compared there.  The members of larger keys are gathered; a key
    with more than ``group_rows`` members is divided, and each pair of its
    parts compared by itself, so no task holds more than two parts.
    """
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(m).alias("key")) for t, m in enumerate(covering_masks(distance))])
    entries = prints.select("id", "fingerprint", F.inline(keys))
    per_key = checkpointed(
        entries.groupBy("table", "key")
        .agg(F.count("id").alias("members"), *[f(c).alias(f"{n}_{c}") for c in ("id", "fingerprint") for n, f in (("min", F.min), ("max", F.max))])
        .where("members > 1")
    )
    differing = F.bit_count(F.col("min_fingerprint").bitwiseXOR(F.col("max_fingerprint")))
    pairs = per_key.where((F.col("members") == 2) & (differing <= distance)).select(F.col("max_id").alias("a"), F.col("min_id").alias("b"))

    parts = F.ceil(F.col("members") / group_rows).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    grouped = (
        entries.join(per_key.where("members > 2").select("table", "key", "members"), ["table", "key"])
        .select("table", "key", "id", "fingerprint", F.inline(others))
        .repartition("table", "key", "i", "j")
        .sortWithinPartitions("table", "key", "i", "j", "id")
    )
    return pairs.union(grouped.mapInArrow(_group_linker(distance), "a long, b long")).distinct()


def _group_linker(distance: int):
    """Links within each run of rows that have the same key and parts; rows arrive sorted by them."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(group: np.ndarray) -> pa.RecordBatch:
            members, roots = spanning_links(group[:, 1], distance)
            return pa.RecordBatch.from_arrays([pa.array(group[members, 0]), pa.array(group[roots, 0])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            col = {n: batch.column(i).to_numpy() for i, n in enumerate(batch.schema.names)}
            labels = np.stack([col[n].astype(np.int64) for n in ("table", "key", "i", "j")], 1)
            rows = np.stack([col["id"], col["fingerprint"]], 1)
            starts = np.flatnonzero((labels[1:] != labels[:-1]).any(1)) + 1
            if held and (labels[0] != last).any():
                yield links(np.concatenate(held))
                held = []
            last = labels[-1]
            *whole, open_group = np.split(rows, starts)
            if whole:
                yield links(np.concatenate([*held, whole[0]]))
                held = []
                for group in whole[1:]:
                    yield links(group)
            held.append(open_group)
        if held:
            yield links(np.concatenate(held))

    return link


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (columns ``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are joined first, so copies, however many, count once.
    Null texts count as empty; texts without words share the fingerprint 0.
    Rows without a ``doc_id`` keep their fingerprint but lend no id; a
    component without any id has a null ``component_id``.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    named = distinct.where("id IS NOT NULL")
    roots = component_roots(close_links(named, distance))
    groups = distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each near-duplicate group.

    Rows without a ``doc_id`` are compared with nothing and stay.  Rows that
    share a ``doc_id`` are judged each by its own text: unlike texts both stay,
    and of rows with equal fingerprints one does.  Up to ``broadcast_rows`` ids
    to drop are sent to every executor, so the texts stay where they are; more
    are joined.
    """
    groups = near_duplicate_groups(docs.where("doc_id IS NOT NULL"), shingle, distance)
    kept = F.bool_or(F.col("doc_id") == F.col("component_id"))
    ids = checkpointed(groups.groupBy("doc_id").agg(kept.alias("kept"), F.count(F.lit(1)).alias("rows")))
    counts = ids.agg(F.count_if(~F.col("kept")), F.count_if(F.col("kept") & (F.col("rows") > 1))).first()
    dropped = ids.where(~F.col("kept")).select("doc_id")
    out = docs.join(F.broadcast(dropped) if counts[0] <= broadcast_rows else dropped, "doc_id", "left_anti").select(docs.columns)
    if not counts[1]:
        return out
    repeated = ids.where("kept AND rows > 1").select("doc_id")
    fitting = groups.where("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    name = unused_name(docs.columns, "fingerprint")
    marked = _with_fingerprints(out.join(repeated, "doc_id", "left_semi").select(docs.columns), name, shingle)
    judged = marked.join(fitting.withColumnRenamed("fingerprint", name), ["doc_id", name], "left_semi").dropDuplicates(["doc_id", name])
    return out.join(repeated, "doc_id", "left_anti").select(docs.columns).union(judged.select(docs.columns))


def _with_fingerprints(docs: DataFrame, name: str, shingle: int) -> DataFrame:
    """``docs`` with the fingerprints of their texts in a further column ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = utf8_texts(batch.column(batch.schema.get_field_index("text")))
            prints = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (four-word shingles, up to four differing bits)."""
    groups = near_duplicate_groups(read_export(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
