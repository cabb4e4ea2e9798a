"""Removal of benchmark passages from training text.

The benchmark items are normalised to words and held in one generalised
suffix automaton: a state for every set of word sequences that end at the same
places of the items.  A document's words are streamed through it while the
length of the longest match that ends at the current word is tracked, so every
shared passage is found in time proportional to the document, wherever it
starts in the item and whatever surrounds it in the document.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed, in_slices, replace_column, unused_name, utf8_texts
from lendlake.sources.tables import read_export

# A-Z become a-z; digits, letters and all bytes of non-ASCII characters stay; anything else separates words.
WORD_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same words as a regular expression


def normalised_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: lower-case ASCII, no punctuation; a null text has none."""
    return text.translate(WORD_TABLE).split() if text else []


class PassageAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window as a whole.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.full: dict[int, set[str]] = defaultdict(set)  # state of a full window -> its items
        self.short: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))  # state -> length -> items
        for item_id, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.full[self._window_state(state)].add(item_id)
            if len(words) < window:
                self.short[state][len(words)].add(item_id)
        self.shortest = min((min(len(words), window) for _, words in items), default=0)

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence at ``last`` followed by ``word``, added if it is new."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, before: int, word: bytes, state: int) -> int:
        """Divides ``state``: the sequences that also end elsewhere get a state of their own."""
        shorter = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while before != -1 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _window_state(self, state: int) -> int:
        """The state that holds the last ``window`` words of the sequences at ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Every occurrence of a window in ``words``, as (first, end) word positions, and the items they belong to."""
        found: list[tuple[int, int]] = []
        item_ids: set[str] = set()
        if not self.shortest:
            return found, item_ids
        known = bytes(map(self.next[0].__contains__, words))  # a word of no item ends every match
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = matched = 0
            for i in range(*run.span()):
                word = words[i]
                while word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state, matched = self.next[state][word], matched + 1
                if matched >= self.window:
                    found.append((i + 1 - self.window, i + 1))
                    item_ids |= self.full[self._window_state(state)]
                if self.short:
                    at = state
                    while at > 0:
                        for length, ids in self.short.get(at, {}).items():
                            if length <= matched:
                                found.append((i + 1 - length, i + 1))
                                item_ids |= ids
                        at = self.link[at]
        return found, item_ids


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, end) spans joined into one, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def mark_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 500_000, marks: str = "marks"
) -> DataFrame:
    """``docs`` with a column ``marks``: number of words, benchmark passages and the ids of the items they come from.

    ``passages`` lists word positions in pairs (first, end).  ``docs`` needs a
    ``text`` column, ``items`` has ``item_id`` and ``text``.  The items are
    sent to every executor in blocks of about ``block_bytes`` bytes of text;
    documents pass once for each block, and are saved in the checkpoint folder
    between blocks.  Null and empty texts have no words and no passages; null
    or empty items match nothing; repeated items count once per item id.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    empty = F.struct(
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("passages"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    out = docs.withColumn(marks, F.when(F.lit(True), empty))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        texts = spark.sparkContext.broadcast(
            [tuple(r) for r in part.where("text != ''").select(F.col("item_id").cast("string"), "text").collect()]
        )
        if block:
            out = checkpointed(out)
        out = out.mapInArrow(_marker(texts, window, marks), out.schema)
    return out


def _marker(texts, window: int, marks: str):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PassageAutomaton(
            ((item_id or "", normalised_words(text.encode())) for item_id, text in texts.value), window
        )
        for batch in in_slices(batches):
            rows = []
            old = batch.column(batch.schema.get_field_index(marks)).to_pylist()
            for text, before in zip(utf8_texts(batch.column(batch.schema.get_field_index("text"))), old, strict=True):
                words = normalised_words(text)
                spans, item_ids = automaton.find(words)
                passages = before["passages"]
                spans += zip(passages[::2], passages[1::2], strict=True)
                rows.append(
                    {
                        "n_words": len(words),
                        "passages": [x for span in merged(spans) for x in span],
                        "item_ids": sorted(item_ids | set(before["item_ids"])),
                    }
                )
            yield replace_column(batch, marks, rows)

    return mark


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_TABLE))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, span_limit: int = 0, coverage_limit: float = 0.5
) -> DataFrame:
    """``docs`` without the benchmark passages in their texts; all other columns and rows stay as they are.

    Items of fewer than ``window`` words are not looked for: words such as
    "yes" are no benchmark passage wherever they stand.  Passages of more than
    ``span_limit`` words are cut out of the text, however long it is.  A
    document of which passages cover more than the share ``coverage_limit`` of
    its words is dropped whole.  Documents without a passage, null and empty
    texts included, are returned unchanged.
    """
    marks = unused_name(docs.columns, "marks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            keep, texts = [], {}
            for i, found in enumerate(batch.column(batch.schema.get_field_index(marks)).to_pylist()):
                spans = list(zip(found["passages"][::2], found["passages"][1::2], strict=True))
                keep.append(sum(end - first for first, end in spans) <= coverage_limit * found["n_words"])
                if spans := [s for s in spans if s[1] - s[0] > span_limit]:
                    texts[i] = without_spans(batch.column(at)[i].as_py().encode(), spans).decode()
            batch = batch.select([n for n in batch.schema.names if n != marks])
            if texts:
                batch = replace_column(batch, "text", [texts.get(i, t) for i, t in enumerate(batch.column(at).to_pylist())])
            yield batch.filter(pa.array(keep))

    long_enough = items.where(F.regexp_count("text", F.lit(WORD)) >= window)
    return mark_passages(docs, long_enough, window, marks=marks).mapInArrow(cut, docs.schema)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages of ten words, and which benchmark items they come from.

    ``items_sha256`` is the SHA-256 of the item ids, sorted as text and joined with commas.
    """
    docs = read_export(spark, data_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, read_export(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(marks.passages, 0L, (sum, x) -> x - sum)")  # the alternating sum of first and end positions
    item_ids = F.col("marks.item_ids")
    return found.select(
        "doc_id",
        F.col("marks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
