"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Each hash turns the vectors by a fast pseudo-random rotation (three rounds of
random signs and a Hadamard transform) and takes the signed axis a vector lies
nearest to.  Each table files every vector under one or more hashes together,
as many as its size calls for.  A query looks into its several nearest cells in
every table, and every vector found there is compared exactly.  Queries that meet too few vectors there are compared with all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed
from lendlake.sources.tables import read_export


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors`` (rows) under the pseudo-random rotation of ``table``, padded with zeros to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:  # fast Hadamard transform
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def hash_sizes(length: int, vectors: int, cell_rows: int = 4) -> list[int]:
    """Axes used by each of the hashes that make up a cell, for about ``cell_rows`` of ``vectors`` in a cell.

    The first hash uses all axes.  Larger tables get more hashes, of which the
    last uses only as many axes as are still needed.
    """
    axes = 1 << max(0, length - 1).bit_length()
    sizes, wanted = [axes], vectors / cell_rows / (2 * axes)
    while wanted >= 2:
        sizes.append(min(axes, 1 << int(np.log2(wanted)) - 1))
        wanted /= 2 * sizes[-1]
    return sizes


def largest(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` largest values of each row, largest first; of equal ones the first."""
    return values.argmax(1)[:, None] if n == 1 else np.argsort(-values, axis=1, kind="stable")[:, :n]


def nearest_cells(vectors: np.ndarray, table: int, probes: int, sizes: list[int]) -> np.ndarray:
    """The ``probes`` cells of ``table`` nearest to each vector, nearest first.

    A cell is one signed axis for each hash; its nearness is the sum of the
    vector's components along them.
    """
    near, cells = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
    for nth, axes in enumerate(sizes):
        turned = rotated(vectors, table + 1000 * nth)[:, :axes]
        ends = np.stack([turned, -turned], 2).reshape(len(turned), -1)
        end = largest(ends, probes)
        sums = (near[:, :, None] + np.take_along_axis(ends, end, 1)[:, None]).reshape(len(vectors), -1)
        numbers = (cells[:, :, None] * (2 * axes) + end[:, None]).reshape(len(vectors), -1)
        best = largest(sums, probes)
        near, cells = np.take_along_axis(sums, best, 1), np.take_along_axis(numbers, best, 1)
    return cells


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a vector that has a direction: no null or non-finite component, and not all zero."""
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return vectors.where(finite & F.exists(embedding, lambda x: x != 0))


@dataclass(frozen=True)
class Layout:
    """How vectors are filed: the number of tables, and of vectors, which sets the number of cells.

    Cells are handed out in bundles of about 5,000 vectors, since most hold only a few.
    """

    tables: int
    vectors: int

    @property
    def bundles(self) -> int:
        return max(1, self.vectors // 5_000)


def _located(batch: pa.RecordBatch, layout: Layout, probes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, pa.Array]]:
    """Length, table, rows, bundles and lists of cells of the vectors in the second column of ``batch``.

    A row comes once for each bundle that holds any of its nearest ``probes`` cells.
    """
    values = batch.column(1)
    lengths = values.value_lengths().to_numpy()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    at = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        sizes = hash_sizes(int(length), layout.vectors)
        same = np.flatnonzero(lengths == length)
        for rows in np.split(same, range(1000, len(same), 1000)):
            block = flat[at[rows][:, None] + np.arange(length)]
            scaled = block / np.abs(block).max(1, keepdims=True)
            for table in range(layout.tables):
                cells = nearest_cells(scaled, table, probes, sizes)
                row, cell = np.repeat(rows, cells.shape[1]), cells.ravel()
                bundle = cell % layout.bundles
                order = np.lexsort((bundle, row))
                row, bundle, cell = row[order], bundle[order], cell[order]
                first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (bundle[1:] != bundle[:-1])])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(cell)], pa.int32()), pa.array(cell))
                yield int(length), table, row[first], bundle[first], lists


def _pieces(vectors: DataFrame, layout: Layout, probes: int, piece_rows: int) -> dict[tuple[int, int], dict[int, int]]:
    """Into how many pieces each bundle with more than ``piece_rows`` of ``vectors`` is divided, by length and table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, table, _, bundles, _ in _located(batch, layout, probes):
                bundle, n = np.unique(bundles, return_counts=True)
                columns = [np.full(len(bundle), length), np.full(len(bundle), table), bundle, n]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "table", "bundle", "n"])

    counted = vectors.select("id", "embedding").mapInArrow(count, "length long, table long, bundle long, n long")
    large = counted.groupBy("length", "table", "bundle").agg(F.sum("n").alias("n")).where(F.col("n") > piece_rows)
    pieces: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for r in large.collect():
        pieces[r["length"], r["table"]][r["bundle"]] = -(-r["n"] // piece_rows)
    return dict(pieces)


def _filed(vectors: DataFrame, layout: Layout, probes: int, own: dict, other: dict, names: tuple[str, str]) -> DataFrame:
    """A row for each vector, table, bundle of probed cells and piece of the other side.

    ``own`` and ``other`` give the pieces of large bundles on this side and on
    the one it is compared with; ``names`` are the columns of their numbers.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
            for length, table, row, bundle, cells in _located(batch, layout, probes):
                mine, theirs = np.ones((2, layout.bundles), np.int64)
                for pieces, known in ((mine, own), (theirs, other)):
                    for b, n in known.get((length, table), {}).items():
                        pieces[b] = n
                copies = theirs[bundle]
                place = np.cumsum(copies)
                for at in range(0, int(place[-1]), 20_000):  # a few rows at a time, however many copies there are
                    copy = np.arange(at, min(at + 20_000, place[-1]))
                    entry = np.searchsorted(place, copy, side="right")
                    r, b = row[entry], bundle[entry]
                    numbers = [np.full(len(r), length), np.full(len(r), table), b, mixed[r] % mine[b], copy - (place - copies)[entry]]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(n, pa.int32()) for n in numbers), pa.array(ids[r]), batch.column(1).take(pa.array(r)), cells.take(pa.array(entry))],
                        ["length", "table", "bundle", *names, "id", "embedding", "cells"],
                    )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("id", "embedding").mapInArrow(
        file, f"length int, table int, bundle int, {names[0]} int, {names[1]} int, id long, embedding {kind}, cells array<long>"
    )


def _by_cell(side: pa.Table) -> dict[int, np.ndarray]:
    """The rows of ``side`` in each cell; all in one if it names no cells."""
    if "cells" not in side.column_names:
        return {0: np.arange(side.num_rows)}
    cells = side.column("cells").combine_chunks()
    row, cell = np.repeat(np.arange(side.num_rows), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()
    order = np.argsort(cell, kind="stable")
    found, first = np.unique(cell[order], return_index=True)
    return dict(zip(found.tolist(), np.split(row[order], first[1:]), strict=True))


def _compare(k: int):
    """The ``k`` vectors nearest to each query among those that share a cell with it; of equally near ones those with the smallest ids."""

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        kind = {"query": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        if not queries.num_rows or not members.num_rows:
            return pa.schema(list(kind.items())).empty_table()
        q, m = (np.stack(t.column("embedding").to_numpy()).astype(np.float64) for t in (queries, members))
        ids = members.column("id").to_numpy()
        unit = m / np.sqrt((m * m).sum(1, keepdims=True))
        margin = 1e-9 * np.sqrt((q * q).sum(1))  # more than rounding can part equal cosines
        held, pairs = _by_cell(members), []
        for cell, looking in _by_cell(queries).items():
            inside = held.get(cell, ())
            if 0 < len(inside) <= k:
                pairs.append((np.repeat(looking, len(inside)), np.tile(inside, len(looking))))
            elif len(inside):
                step = max(1, 4_000_000 // len(inside))
                for part in np.split(looking, range(step, len(looking), step)):
                    close = q[part] @ unit[inside].T
                    least = np.partition(close, len(inside) - k, axis=1)[:, len(inside) - k]
                    row, member = np.nonzero(close >= (least - margin[part])[:, None])
                    pairs.append((part[row], inside[member]))
        if not pairs:
            return pa.schema(list(kind.items())).empty_table()
        row, member = (np.concatenate(x) for x in zip(*pairs, strict=True))
        parts = range(0, len(row), 100_000)  # a few pairs at a time, however many are equally near
        score = np.concatenate([cosines(q[row[i : i + 100_000]], m[member[i : i + 100_000]]) for i in parts])
        order = np.lexsort((ids[member], -score, row))
        row, member, score = row[order], member[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.table([queries.column("id").to_numpy()[row[best]], ids[member[best]], score[best]], pa.schema(list(kind.items())))

    return compare


def _compared_with_all(vectors: DataFrame, queries: DataFrame, k: int, piece_rows: int) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` of its length to each query, from every pair of pieces of both sides."""
    members, asked = (max(1, -(-side.count() // piece_rows)) for side in (vectors, queries))

    def piece(n: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("embedding").alias("size")
    held = vectors.select(size, piece(members).alias("member_piece"), every(asked).alias("query_piece"), "id", "embedding")
    looking = queries.select(size, every(members).alias("member_piece"), piece(asked).alias("query_piece"), "id", "embedding")
    pair = ["size", "member_piece", "query_piece"]
    return looking.groupBy(pair).cogroup(held.groupBy(pair)).applyInArrow(_compare(k), "query long, id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 16, probes: int = 50, piece_rows: int = 10_000
) -> DataFrame:
    """The ``k`` nearest vectors to each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (cosine).

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has the
    ``vec_id`` of the rows to search for, each of which never finds itself.
    Ties go to the smaller ``vec_id``.  Null, zero and non-finite vectors take
    no part, nor do rows without an id; vectors of another length are never
    compared.  Equal vectors are filed once, with their ``k + 1`` smallest
    ids, which is all that any answer can name.  The defaults
    find over nine tenths of the true neighbours even if the vectors have no
    structure at all (95 % among 50,000 such vectors of 64 components, by comparing
    a ninth of them); clustered vectors need fewer ``tables`` and ``probes``.
    Cells keep their size as the table grows, since more hashes make up each.
    Bundles of cells that hold, or are searched by, more than ``piece_rows``
    vectors are divided, and each pair of pieces is compared by itself, so no task
    grows with a popular cell.
    Queries that find fewer than ``k`` vectors in their cells are compared with
    all vectors of their length.
    """
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id IS NOT NULL")).distinct()
    first = usable.withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    distinct = checkpointed(
        first.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    searched = usable.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    asked = checkpointed(searched.join(distinct.select("embedding", "id"), "embedding").select("vec_id", "id"))

    searching = distinct.join(asked.select("id").distinct(), "id", "left_semi")
    layout = Layout(tables, distinct.count())
    held, probed = _pieces(distinct, layout, 1, piece_rows), _pieces(searching, layout, probes, piece_rows)
    members = _filed(distinct, layout, 1, held, probed, ("member_piece", "query_piece"))
    looking = _filed(searching, layout, probes, probed, held, ("query_piece", "member_piece"))
    bundle = ["length", "table", "bundle", "member_piece", "query_piece"]
    found = looking.groupBy(bundle).cogroup(members.groupBy(bundle)).applyInArrow(_compare(k + 1), "query long, id long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def nearest(pairs: DataFrame) -> DataFrame:
        scored = pairs.groupBy("query", "id").agg(F.max("score").alias("score"))
        return scored.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).join(distinct.select("id", "ids"), "id")

    close = checkpointed(nearest(found))
    enough = close.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)  # each query finds itself too
    short = checkpointed(searching.join(enough.select(F.col("query").alias("id")), "id", "left_anti"))
    if not short.isEmpty():
        rest = nearest(_compared_with_all(distinct, short, k + 1, piece_rows))
        close = close.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(rest)
    near = close.select("query", "score", F.explode("ids").alias("vec_id"))
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(near, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one (ids divisible by 50)."""
    vectors = read_export(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
