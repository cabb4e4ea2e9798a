"""Token ids of documents in fixed-length rows, ready to be read as a matrix.

Documents are encoded with a given vocabulary, divided where they are longer
than a row, and packed by best-fit decreasing: a segment tree over the amounts
of free space finds the fullest row that still has room.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.tables import read_export

# How byte-level BPE vocabularies divide text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
LONGEST_RUN = 20_000  # characters encoded at once


class FreeSpace:
    """Rows by free space: a segment tree whose leaves are the amounts 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the fullest row with at least ``size`` free, and its free space."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit_rows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Segments (positions in ``sizes``) of each row, longest segments placed first."""
    space, rows = FreeSpace(capacity), []
    for segment in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[segment])
        row, free = space.take(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if free > size:
            space.add(row, free - size)
    return rows


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a vocabulary file in tiktoken's format."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def run_ends(text: str, longest: int = LONGEST_RUN) -> Iterator[int]:
    """Where to cut ``text`` into runs of up to ``longest`` characters without changing its token ids.

    Cuts come after pieces of ``SPLIT_PATTERN`` that end in no white space,
    since how white space is divided depends on what follows it.  Only a
    single piece longer than a run, or white space as long, is cut inside.
    """
    at = last = 0
    for piece in SPLIT.finditer(text):
        end = piece.end()
        if end - at > longest:
            if last > at:
                yield (at := last)
            while end - at > longest:
                yield (at := at + longest)
        if not text[end - 1].isspace():
            last = end
    yield len(text)


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text.  Very long texts are encoded in runs, which keeps the time in proportion to their length."""
    if len(text) <= LONGEST_RUN:
        return encoding.encode_to_numpy(text, disallowed_special=())
    ends = [0, *run_ends(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(ends, ends[1:])])


def pack_token_rows(docs: DataFrame, vocabulary: str, row_tokens: int = 2048, block_tokens: int = 4_000_000) -> DataFrame:
    """The token ids of ``docs`` (columns ``doc_id``, ``text``) in rows of ``row_tokens``.

    ``vocabulary`` is the path of a vocabulary file in tiktoken's format, read
    once where the job is started.  Its first free id ends every document and
    fills the rest of a row.  Each row has ``tokens`` (little-endian unsigned
    integers of ``token_bytes`` bytes each), ``cumulative_lengths`` (0, then
    the end of every segment), ``position_resets`` (where positions start at 0
    again, the filling included), and for each segment its ``doc_ids`` and
    ``doc_offsets``, the place of its first token in the document.  Segments of
    a document, put together by offset and without the end mark, are exactly
    its tokens.  Null and empty texts are a single end mark.  Each task packs
    its documents in blocks of ``block_tokens`` tokens, so its memory does not
    grow with its input.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks.value)
        end = encoding.max_token_value + 1
        kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
        segments: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or "", encoding), end).astype(kind)
                segments += [(doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= block_tokens:
                    yield from _rows(segments, row_tokens, end, kind)
                    segments, held = [], 0
        yield from _rows(segments, row_tokens, end, kind)

    lists = "cumulative_lengths array<int>, position_resets array<int>, doc_ids array<long>, doc_offsets array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, f"tokens binary, token_bytes int, {lists}")


def _rows(segments: list[tuple[int | None, int, np.ndarray]], row_tokens: int, end: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Record batches of packed rows."""
    packed = best_fit_rows(np.array([len(ids) for _, _, ids in segments], np.int64), row_tokens)
    for at in range(0, len(packed), 1000):
        columns: list[list] = [[], [], [], [], [], []]
        for row in packed[at : at + 1000]:
            parts = [segments[s] for s in row]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)]).tolist()
            filling = np.full(row_tokens - ends[-1], end, kind)
            values = (
                np.concatenate([*(ids for _, _, ids in parts), filling]).tobytes(),
                kind.itemsize,
                ends,
                ends if len(filling) else ends[:-1],
                [doc_id for doc_id, _, _ in parts],
                [offset for _, offset, _ in parts],
            )
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = (pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        names = ["tokens", "token_bytes", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def document_token_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in rows of 2048, by the byte-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_token_rows(read_export(spark, data_dir, "documents"), vocabulary)
