"""Documents that share most of their word n-grams: an exact Jaccard join.

Every document is a set of n-grams (hashes of runs of words), sorted from rare
to frequent.  Two sets that are similar enough must share one of the first few
n-grams of both, the prefixes, so only documents that meet in a prefix n-gram
are candidates.  Three bounds on what they can share remove most of these: by
their lengths, by the positions at which they meet, and by how the n-grams
behind those positions are spread over ranges of hashes.  Each remaining pair is verified
once, on the whole sets.

Members of a large group of near-copies meet in nearly all their prefixes.  So
first every document is compared only with the leader it meets most often, and
then just with documents that this has not linked already.  Each n-gram is led
by the document whose n-grams are the most common on average: among near-copies,
that is the one with the fewest changes of its own, which is similar to most others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed, in_slices, utf8_texts
from lendlake.llm.components import component_roots
from lendlake.sources.tables import read_export

SLOTS = 1 << 20  # counters by which n-grams are ranked
BLOCK = 1 << 14  # counters sent in one row
RANGES = 8  # ranges of hashes that the rest of a set is counted in
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # the odd number next to 2**64 divided by the golden ratio


def ngram_set(text: bytes | None, n: int = 4) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words in a UTF-8 text.

    Words are lower-cased (A-Z) and separated by white space.  Fewer words are
    one run; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - n + 1)
    out = np.full(runs, min(n, len(words)), np.uint64)
    for i in range(min(n, len(words))):  # wraps around at 64 bits
        out = (out ^ hashes[i : i + runs]) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return np.unique(out)


def set_id(ngrams: np.ndarray) -> int:
    """64-bit name of a set, as a signed integer."""
    return int(np.uint64(xxhash.xxh64_intdigest(ngrams.tobytes())).view(np.int64))


def _sets(batches: Iterable[pa.RecordBatch], n: int, firsts=None) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and n-gram sets of the documents in each slice; with the bitmap ``firsts``, only of those whose ``key`` it marks."""
    for batch in in_slices(batches):
        if firsts:
            batch = batch.filter(pa.array(marked(batch.column(2).to_numpy().view(np.uint64), firsts.value)))
        yield batch.column(0), [ngram_set(t, n) for t in utf8_texts(batch.column(1))]


# ---------------------------------------------------------------- rarity


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """A row for every document (``doc_id``, ``size``, ``set_id``), and rows that count n-grams by slot (``block``, ``counts``)."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "size", "set_id", "block", "counts"]
        slots, none_met = np.zeros(SLOTS, np.int64), np.empty(0, np.uint64)
        for ids, sets in _sets(batches, n):
            slots += np.bincount((np.concatenate([none_met, *sets]) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
            sizes, names_of_sets = [len(s) for s in sets], [set_id(s) for s in sets]
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int32()), pa.array(names_of_sets, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names
            )
        blocks = [b for b in range(SLOTS // BLOCK) if slots[b * BLOCK : (b + 1) * BLOCK].any()]
        none = pa.nulls(len(blocks))
        counts = [slots[b * BLOCK : (b + 1) * BLOCK].tobytes() for b in blocks]
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.int64()), pa.array(blocks, pa.int32()), pa.array(counts, pa.binary())], names
        )

    return docs.mapInArrow(describe, "doc_id long, size int, set_id long, block int, counts binary")


def slot_counts(blocks: DataFrame) -> np.ndarray:
    """How many n-grams of all documents fall into each of the ``SLOTS`` slots."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(BLOCK, np.int64))
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[block] += np.frombuffer(counts, np.int64)
        rows = [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["block", "counts"])

    out = np.zeros(SLOTS, np.int64)
    for row in blocks.select("block", "counts").repartition("block").mapInArrow(add, "block int, counts binary").collect():
        out[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.int64)
    return out


# ---------------------------------------------------------------- ids that matter


def bitmap(ids: DataFrame, column: str, bits_each: int = 16, most_bits: int = 1 << 27) -> np.ndarray:
    """A bitmap in which the bits of all ``ids`` (evenly spread 64-bit numbers) are set.

    It has ``bits_each`` bits or more for every id, but at most ``most_bits`` in all.
    """
    bits = 1 << 16
    while bits < min(most_bits, bits_each * ids.count()):
        bits *= 2
    marks = ids.select(F.col(column).bitwiseAND(F.lit(bits - 1)).alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("place"))
    found = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))"))).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return out


def marked(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True for all ids whose bit is set: those the bitmap was made of, and a few others."""
    bit = ids & np.uint64(64 * len(bits) - 1)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


# ---------------------------------------------------------------- candidates


def prefix_entries(ngrams: np.ndarray, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefix of a set, rarest first, and for each of its n-grams how the n-grams after it are spread.

    The spread is a number of eight bytes, each a count (255 at most) of
    n-grams in one range of hashes.
    """
    size = len(ngrams)
    order = np.lexsort((ngrams, rarity[(ngrams & np.uint64(SLOTS - 1)).astype(np.int64)]))
    ngrams = ngrams[order]
    prefix = size - -(-size * percent // 100) + 1
    ranges = (ngrams >> np.uint64(61)).astype(np.int64)
    passed = np.cumsum(ranges[:prefix, None] == np.arange(RANGES), axis=0)
    left = np.minimum(np.bincount(ranges, minlength=RANGES) - passed, 255).astype(np.uint8)
    return ngrams[:prefix], left.view(np.int64)[:, 0]


def _prefixes(docs: DataFrame, n: int, percent: int, firsts, rarity, shared=None) -> DataFrame:
    """Prefix n-grams of all documents; with the bitmap ``shared``, only those it marks, and with all the filters need.

    ``common`` tells how common the n-grams of the whole document are on average.
    """

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, n, firsts):
            columns = []
            for ngrams in sets:
                if len(ngrams):
                    prefix, spread = prefix_entries(ngrams, rarity.value, percent)
                    at = np.flatnonzero(marked(prefix, shared.value)) if shared else np.arange(len(prefix))
                    if len(at):
                        common = rarity.value[(ngrams & np.uint64(SLOTS - 1)).astype(np.int64)].mean()
                        whole = [np.full(len(at), set_id(ngrams)), np.full(len(at), len(ngrams), np.int32), np.full(len(at), common, np.float32)]
                        columns.append((prefix[at].view(np.int64), *whole, at.astype(np.int32), spread[at]))
            if columns:
                arrays = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["ngram", "set_id", "size", "common", "position", "spread"])

    return docs.mapInArrow(entries, "ngram long, set_id long, size int, common float, position int, spread long")


def may_be_similar(percent: int) -> Column:
    """Whether the sets ``x`` and ``y`` that meet in an n-gram can share enough, if it is the first that they share.

    With sizes x and y, they must share ``percent * (x + y) / (100 + percent)``
    n-grams.  If they share an earlier one, they are also met there.
    """
    least = f"{percent} * (x.size + y.size)"
    left = "x.size - x.position + y.size - y.position"  # both counted with the n-gram they meet in
    apart = " + ".join(f"abs((shiftrightunsigned(x.spread, {8 * r}) & 255) - (shiftrightunsigned(y.spread, {8 * r}) & 255))" for r in range(RANGES))
    return F.expr(
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        f" AND {100 + percent} * least(x.size - x.position, y.size - y.position) >= {least}"
        f" AND {100 + percent} * ({left} - ({apart})) >= 2 * {least}"
    )


# ---------------------------------------------------------------- verification


def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int, firsts) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``: ids of sets) that are similar, checked on the whole sets.

    The sets are shuffled once, by id, and both joins read that shuffle; then those of ``a`` travel to those of ``b``.
    """
    spark = docs.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = spark.sparkContext.broadcast(bitmap(ids, "id", bits_each=64))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, n, firsts):
            names = np.array([set_id(s) for s in sets], np.int64)
            at = np.flatnonzero(marked(names.view(np.uint64), wanted.value))
            yield pa.RecordBatch.from_arrays([pa.array(names[at]), pa.array([sets[i].tobytes() for i in at], pa.binary())], ["id", "ngrams"])

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sets = docs.mapInArrow(whole, "id long, ngrams binary").repartition("id").dropDuplicates(["id"])
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(check, "a long, b long")


# ---------------------------------------------------------------- the join


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Links between similar documents: every document's set of n-grams, and pairs of sets that connect all similar ones.

    Returns ``doc_id``, ``size`` and ``set_id`` of each row of ``docs``, and
    links (``a``, ``b``) between set ids.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id").alias("key"))
    described = checkpointed(describe_sets(texts, n))
    sets = described.where("set_id IS NOT NULL").select("doc_id", "size", "set_id")
    rarity = spark.sparkContext.broadcast(slot_counts(described.where("block IS NOT NULL")))
    # From here on, one document stands for all with the same set.
    first = sets.where("size > 0").groupBy("set_id").agg(F.min(F.xxhash64("doc_id")).alias("key"))
    firsts = spark.sparkContext.broadcast(bitmap(first, "key"))

    met = checkpointed(_prefixes(texts, n, percent, firsts, rarity).groupBy("ngram").count().where("count > 1").select("ngram"))
    shared = spark.sparkContext.broadcast(bitmap(met, "ngram"))
    entries = checkpointed(_prefixes(texts, n, percent, firsts, rarity, shared).join(met, "ngram", "left_semi").distinct())

    leader = F.max(F.struct("common", "set_id", "size", "position", "spread")).alias("leader")
    leaders = entries.groupBy("ngram").agg(leader, F.count(F.lit(1)).alias("members")).where("members > 1").select("ngram", "leader.*")
    x, y, meet = entries.alias("x"), leaders.alias("y"), F.col("x.ngram") == F.col("y.ngram")
    led = x.join(y, meet & (F.col("x.set_id") != F.col("y.set_id")) & may_be_similar(percent))
    meetings = led.groupBy(F.col("x.set_id").alias("member"), F.col("y.set_id").alias("leader")).agg(F.count(F.lit(1)).alias("count"), F.max("y.common").alias("common"))
    likeliest = meetings.groupBy("member").agg(F.max(F.struct("count", "common", "leader")).getField("leader").alias("leader"))
    tried = checkpointed(likeliest.select(F.col("leader").alias("a"), F.col("member").alias("b")))
    links = checkpointed(verified(tried, texts, n, percent, firsts))

    groups = component_roots(links).select(F.col("id").alias("set_id"), "root")
    grouped = entries.drop("common").join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = grouped.groupBy("ngram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("ngram")
    rest = checkpointed(grouped.join(mixed, "ngram", "left_semi"))
    x, y = rest.alias("x"), rest.alias("y")
    apart = (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root"))
    second = x.join(y, meet & apart & may_be_similar(percent)).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    known = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = verified(checkpointed(second.join(known, ["a", "b"], "left_anti")), texts, n, percent, firsts)
    return sets, checkpointed(links.union(more))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``n``-word runs have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` reachable over links.  Texts without words are linked with
    nothing, a null text included.  Every row is judged by its own text, also
    if its ``doc_id`` is repeated; rows without a ``doc_id`` lend no id, and
    get a null component if nothing they are linked with has one.  Texts of
    any length are compared as a whole.
    """
    sets, links = similar_sets(docs, n, percent)
    roots = component_roots(links).select(F.col("id").alias("set_id"), "root")
    grouped = sets.where("size > 0").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "root").select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id")
    wordless = sets.where("size = 0").select("doc_id", F.lit(0).cast("long"), "doc_id")
    return found.union(wordless)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return similar_documents(read_export(spark, data_dir, "documents"), n=4, percent=85)
