"""Documents packed into training sequences that mix sources and hold no two copies of a text.

Best fit with conflicts: open sequences are kept in the order of their free
space, each with bitmaps of the sources and duplicate clusters in it.  For the
next document, the search starts at the fullest sequence that has room and
goes on to emptier ones until the bitmaps allow one.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.tables import read_export


def pack(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """The bin of every item and its offset there.

    No bin holds more than ``capacity``, more than ``per_source`` items of one
    source, or two items of one cluster.  A cluster of None conflicts with
    nothing; None is a source like any other.  Items go in by falling size.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    repeated = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    free: list[tuple[int, int]] = []  # (free space, bin), ascending
    held_sources: list[list[int]] = []  # of each bin: sources seen at least once, twice, ...
    held_clusters: list[int] = []
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    smallest = min(sizes, default=0)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[item], source_bit[sources[item]], cluster_bit.get(clusters[item], 0)
        at = bisect_left(free, (size, -1))
        while at < len(free) and (held_clusters[free[at][1]] & cluster or held_sources[free[at][1]][-1] & source):
            at += 1
        room, chosen = free.pop(at) if at < len(free) else (capacity, len(held_clusters))
        if chosen == len(held_clusters):
            held_sources.append([0] * per_source)
            held_clusters.append(0)
        held_clusters[chosen] |= cluster
        carried = source
        for level, seen in enumerate(held_sources[chosen]):
            held_sources[chosen][level], carried = seen | carried, seen & carried
        bins[item], offsets[item] = chosen, capacity - room
        if room - size >= smallest:
            insort(free, (room - size, chosen))
    return bins, offsets


def pack_documents(docs: DataFrame, capacity: int = 16_384, per_source: int = 6, block_rows: int = 8_192) -> DataFrame:
    """A place in a sequence for every row of ``docs`` (columns ``doc_id``, ``text``, ``source``).

    Sizes are UTF-8 bytes, the tokens of a byte-level model, plus one for the
    end mark.  A document longer than ``capacity`` is divided into full pieces,
    each a sequence by itself, and a rest that is packed like the others.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (byte in the document),
    ``size``, ``sequence_id`` and ``offset``.  Equal texts never share a
    sequence; null and empty texts are no copies of each other.  Documents are
    dealt at random into blocks of about ``block_rows`` rows that are packed
    side by side, which leaves one part-filled sequence for each block.
    """
    text = F.coalesce("text", F.lit(""))
    blocks = max(1, math.ceil(docs.count() / block_rows))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("total"),
        F.when(text != "", F.xxhash64(text)).alias("cluster"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(blocks)))

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("total", "descending"), ("doc_id", "ascending")])
        total = table.column("total").to_numpy()
        last = (total - 1) // capacity  # number of the last piece
        rest = total - last * capacity
        bins, offsets = pack(rest.tolist(), table.column("source").to_pylist(), table.column("cluster").to_pylist(), capacity, per_source)
        row = np.repeat(np.arange(len(total)), last + 1)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(last + 1) - last - 1, last + 1)
        end = piece == last[row]
        full = max(bins, default=-1) + np.cumsum(~end)
        sequence = np.where(end, np.array(bins, np.int64)[row], full)
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()),
                "size": pa.array(np.where(end, rest[row], capacity), pa.int32()),
                "sequence_id": pa.array((table.column("block")[0].as_py() << 32) + sequence, pa.int64()),
                "offset": pa.array(np.where(end, np.array(offsets, np.int64)[row], 0), pa.int32()),
            }
        )

    return sized.groupBy("block").applyInArrow(pack_block, "doc_id long, piece int, start long, size int, sequence_id long, offset int")


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 16,384 bytes."""
    return pack_documents(read_export(spark, data_dir, "documents"))
