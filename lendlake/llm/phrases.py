"""Mining of phrases: runs of two to four words that occur together unusually often.

Phrases are counted from short to long.  The frequent words of a language get
ids by frequency rank, and so do its frequent phrases of two and three words;
a longer phrase is then a pair (id of all but its last word, id of the last
word), and occurs only where the phrases inside it are frequent too.  The
plane of such pairs is divided into tiles, narrow ones for the most frequent
ids and wide ones for the others.  Tasks count their own texts, send one row
for each tile, and the tiles are added up: directly by address where they are
well filled, as sorted coordinates where they are sparse.

Every task knows the ids, so their number is bounded.  Frequent words and
phrases beyond that bound are marked in a bitmap of fixed size, and phrases
with them are counted by their text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.columns import checkpointed, in_slices, utf8_texts
from lendlake.sources.tables import read_export

LONGEST = 4
BREAK = b"."  # stands between pieces; no word is a full stop, since pieces end there
# A-Z become a-z; what ends a piece becomes a line feed.
PIECE_TABLE = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))

RARE, UNRANKED = -1, -2  # a word or phrase that is too rare to matter; one that is frequent but has no id
DENSE = 1 << 18  # cells of the tiles that are counted by address from the start
NARROW, WIDE, NARROW_IDS = 512, 4096, 4096  # sides of tiles, and how many ids the narrow ones cover
PENDING = 1_000_000  # pairs that a task holds before it counts them


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, with ``BREAK`` between pieces."""
    return text.translate(PIECE_TABLE).replace(b"\n", b" . ").split() if text else []


# ---------------------------------------------------------------- tiles


def tile_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and side of the row (or column) of tiles that each id falls into, and its place there."""
    narrow = ids < NARROW_IDS
    number = np.where(narrow, ids // NARROW, NARROW_IDS // NARROW + (ids - NARROW_IDS) // WIDE)
    side = np.where(narrow, NARROW, WIDE)
    return number, side, np.where(narrow, ids % NARROW, (ids - NARROW_IDS) % WIDE)


def first_id(number: int) -> tuple[int, int]:
    """Smallest id and side of a row of tiles."""
    narrow = NARROW_IDS // NARROW
    return (number * NARROW, NARROW) if number < narrow else (NARROW_IDS + (number - narrow) * WIDE, WIDE)


def counted(cells: np.ndarray, counts: np.ndarray | None, area: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``cells`` in order, and how often each occurs (or the sum of its ``counts``).

    Well-filled tiles are counted by address, sparse ones by sorting.
    """
    if area <= DENSE or len(cells) > area // 8:
        sums = np.bincount(cells) if counts is None else _sums_by_address(cells, counts)
        found = np.flatnonzero(sums)
        return found, sums[found]
    if counts is None:
        return np.unique(cells, return_counts=True)
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    return cells[starts], np.add.reduceat(counts[order], starts)


def _sums_by_address(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact sums; weights of ``bincount`` are floating-point numbers, so large counts are added in halves."""
    low, high = (np.bincount(cells, half).astype(np.int64) for half in (counts & 0xFFFFFF, counts >> 24))
    return low + (high << 24)


class Tiles:
    """Pairs of ids met by one task, per language, sent on as one row for each tile."""

    SCHEMA = "lang string, part int, upper int, lower int, cells binary, counts binary, phrase binary, count long"

    def __init__(self, part: int):
        self.part = part
        self.pending: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        self.texts: Counter = Counter()
        self.held = 0

    def add(self, lang: str, units: np.ndarray, words: np.ndarray) -> None:
        if len(units):
            self.pending[lang].append((units.astype(np.int32), words.astype(np.int32)))  # ids are bounded
        self.held += len(units)

    def rows(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """Everything counted so far, if it is at least ``least`` pairs and texts; one language after another, to hold little."""
        if self.held + len(self.texts) < max(1, least):
            return
        while self.pending:
            yield from _tile_batches(self._counted_pairs(*self.pending.popitem()))
        yield from _tile_batches([(lang, self.part, None, None, None, None, phrase, n) for (lang, phrase), n in self.texts.items()])
        self.texts.clear()
        self.held = 0

    def _counted_pairs(self, lang: str, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
        units, words = (np.concatenate(side).astype(np.int64) for side in zip(*pairs, strict=True))
        pairs.clear()
        (upper, _, i), (lower, side, j) = tile_of(units), tile_of(words)
        tile, cells = upper << 32 | lower, i * side + j
        del units, words, upper, lower, side, i, j
        order = np.argsort(tile, kind="stable")
        tile, cells = tile[order], cells[order]
        starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        rows = []
        for at, part in zip(tile[starts].tolist(), np.split(cells, starts[1:]), strict=True):
            up, low = at >> 32, at & 0xFFFFFFFF
            found, counts = counted(part, None, first_id(up)[1] * first_id(low)[1])
            rows.append((lang, self.part, up, low, found.astype(np.int32).tobytes(), counts.astype(np.int64).tobytes(), None, None))
        return rows


def _tile_batches(rows: list[tuple], size: int = 2000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in Tiles.SCHEMA.split(", ")]
    types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    for at in range(0, len(rows), size):
        columns = zip(*rows[at : at + size], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def merge_tiles(tiles: DataFrame, *by: str, into: Callable[[list[tuple]], Iterator[pa.RecordBatch]] = _tile_batches, schema: str = Tiles.SCHEMA) -> DataFrame:
    """Adds up the rows of each tile (and ``by``), which arrive one after another; memory is bounded by the tile's area.

    ``into`` makes batches of ``schema`` from the sums.  It runs in the same
    Python process, as a step of its own would need a second one per task.
    """
    keys = ["lang", "upper", "lower", *by]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size = None, [], 0

        def total() -> tuple[np.ndarray, np.ndarray]:
            area = first_id(current[1])[1] * first_id(current[2])[1]
            return counted(*(np.concatenate(side) for side in zip(*held, strict=True)), area)

        def row() -> tuple:
            cells, counts = total()
            return (current[0], current[3], *current[1:3], cells.astype(np.int32).tobytes(), counts.tobytes(), None, None)

        for batch in in_slices(batches):
            done = []
            columns = [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("lang", "upper", "lower", "part", "cells", "counts")]
            for lang, upper, lower, part, cells, counts in zip(*columns, strict=True):
                key = (lang, upper, lower, part if by else 0)
                if key != current:
                    if held:
                        done.append(row())
                    current, held, size = key, [], 0
                held.append((np.frombuffer(cells, np.int32), np.frombuffer(counts, np.int64)))
                size += len(held[-1][0])
                if size > PENDING and len(held) > 1:
                    held = [total()]
                    size = 0
            yield from into(done)
        if held:
            yield from into([row()])

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema)


# ---------------------------------------------------------------- ids of frequent words and phrases


@dataclass
class Known:
    """Frequent phrases of one length: ids by frequency rank for most, a bitmap for those beyond the bound."""

    texts: dict[str, pa.BinaryArray]  # by language, in order of rank
    codes: dict[str, np.ndarray]  # id of the phrase without its last word, and of that word, sorted
    ranks: dict[str, np.ndarray]  # the ids that belong to ``codes``
    others: np.ndarray | None  # 64-bit words of the bitmap

    def has_other(self, lang: str, phrase: bytes) -> bool:
        """True for every frequent phrase without an id, and for few others."""
        if self.others is None:
            return False
        bit = xxhash.xxh64_intdigest(phrase, xxhash.xxh64_intdigest(lang.encode(), 42)) % (64 * len(self.others))
        return bool(int(self.others[bit >> 6]) >> (bit & 63) & 1)

    def ids(self, lang: str, units: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Ids of the phrases that consist of ``units`` and ``words`` (ids, none negative), or ``RARE``."""
        codes = self.codes.get(lang)
        if codes is None or not len(codes):
            return np.full(len(units), RARE)
        wanted = units << 32 | words
        at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return np.where(codes[at] == wanted, self.ranks[lang][at], RARE)


def ranked(frequent: DataFrame, most: int, bitmap_bits: int) -> Known:
    """Ids for the ``most`` most frequent rows of ``frequent`` (``lang``, ``phrase``, ``count``, ``unit``, ``word``)."""
    with_ids = frequent.where("unit IS NOT NULL").orderBy(F.desc("count"), "lang", "phrase").limit(most)
    top = with_ids.select("lang", F.col("phrase").cast("binary"), "unit", "word").toArrow()
    texts, codes = defaultdict(list), defaultdict(list)
    for lang, phrase, unit, word in zip(*(c.to_pylist() for c in top.columns), strict=True):
        texts[lang].append(phrase)
        codes[lang].append(unit << 32 | word)
    order = {lang: np.argsort(c) for lang, c in codes.items()}
    others = None
    if frequent.count() > len(top):
        # All frequent phrases are marked; those with ids are never looked up here.
        bit = F.expr(f"cast(cast(conv(hex(xxhash64(lang, phrase)), 16, 10) AS decimal(20, 0)) % {bitmap_bits} AS long)")
        marks = frequent.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("place"))
        found = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))"))).toArrow()
        others = np.zeros(bitmap_bits // 64, np.uint64)
        others[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return Known({lang: pa.array(t, pa.binary()) for lang, t in texts.items()}, {lang: np.array(codes[lang])[o] for lang, o in order.items()}, order, others)


# ---------------------------------------------------------------- counting


def _runs(batches: Iterable[pa.RecordBatch], size: int = 50_000) -> Iterator[tuple[str, list[bytes]]]:
    """Languages and words of the texts, several texts of a language together."""
    held: dict[str, list[bytes]] = defaultdict(list)
    for batch in in_slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
            words = held[lang]
            words += words_of(text)
            words.append(BREAK)
            if len(words) >= size:
                yield lang, held.pop(lang)
    yield from held.items()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of every word of ``docs`` (``lang``, ``text``); the null phrase counts all words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                words.pop(BREAK, None)
                counts = [sum(words.values()), *words.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts)), pa.array([None, *words], pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                    ["lang", "phrase", "count"],
                )
            found.clear()

        for lang, words in _runs(batches):
            found[lang].update(words)
            if sum(map(len, found.values())) > 300_000:
                yield from rows()
        yield from rows()

    counts = docs.mapInArrow(count, "lang string, phrase string, count long")
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _count_longer(docs: DataFrame, known: list, parts: int) -> DataFrame:
    """Rows of ``Tiles`` for the phrases one word longer than the last of ``known`` (broadcasts of ``Known``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: list[Known] = [k.value for k in known]
        words_by_lang = {lang: {w: i for i, w in enumerate(texts.to_pylist())} for lang, texts in levels[0].texts.items()}
        tiles = Tiles(TaskContext.get().partitionId() % parts)
        for lang, tokens in _runs(batches):
            ids = words_by_lang.get(lang, {})
            words = np.fromiter((ids.get(w, RARE) for w in tokens), np.int64, len(tokens))
            if levels[0].others is not None:
                for at in np.flatnonzero(words == RARE).tolist():
                    if tokens[at] != BREAK and levels[0].has_other(lang, tokens[at]):
                        words[at] = UNRANKED
            units = words
            for length, level in enumerate(levels[1:], 2):
                at, ranks = _possible(units, words, length)
                longer = np.full(len(units) - 1, RARE)
                longer[at[ranks]] = level.ids(lang, units[at[ranks]], words[at[ranks] + length - 1])
                if level.others is not None:
                    for i in at[longer[at] == RARE].tolist():
                        if level.has_other(lang, b" ".join(tokens[i : i + length])):
                            longer[i] = UNRANKED
                units = longer
            length = len(levels) + 1
            at, ranks = _possible(units, words, length)
            tiles.add(lang, units[at[ranks]], words[at[ranks] + length - 1])
            tiles.texts.update((lang, b" ".join(tokens[i : i + length])) for i in at[~ranks].tolist())
            yield from tiles.rows(PENDING)
        yield from tiles.rows()

    return docs.mapInArrow(count, Tiles.SCHEMA)


def _possible(units: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase of ``length`` words may be frequent, and whether its unit and last word have ids."""
    at = np.flatnonzero((units[:-1] != RARE) & (units[1:] != RARE))
    return at, (units[at] >= 0) & (words[at + length - 1] >= 0)


NAMED = "lang string, phrase string, count long, unit long, word long"


def _named(known: list, least: int) -> Callable[[list[tuple]], Iterator[pa.RecordBatch]]:
    """Turns summed tiles into the phrases (``NAMED``) behind their cells with a count of ``least`` or more."""

    def name(tiles: list[tuple]) -> Iterator[pa.RecordBatch]:
        units, words = known[-1].value.texts, known[0].value.texts
        for lang, _, upper, lower, cells, counts, *_ in tiles:
            counts = np.frombuffer(counts, np.int64)
            frequent = np.flatnonzero(counts >= least)
            if len(frequent):
                (first_unit, _), (first_word, side) = first_id(upper), first_id(lower)
                cells = np.frombuffer(cells, np.int32)[frequent].astype(np.int64)
                unit, word = first_unit + cells // side, first_word + cells % side
                phrases = pc.binary_join_element_wise(units[lang].take(pa.array(unit)), words[lang].take(pa.array(word)), b" ")
                columns = [pa.array([lang] * len(unit)), phrases.cast(pa.string()), pa.array(counts[frequent]), pa.array(unit), pa.array(word)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NAMED.split(", ")])

    return name


def frequent_phrases(
    docs: DataFrame, least: int = 30, most_ids: int = 500_000, bitmap_bits: int = 1 << 27
) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur ``least`` times or more in a language.

    Returns the phrases (``lang``, ``phrase``, ``length``, ``count``) and the
    number of all words of each language (``lang``, ``n``).  ``docs`` has
    ``lang`` and ``text``; a null language is ``und``, a null or empty text has
    no words, repeated rows count each time, and texts of any length are read
    whole.  Phrases do not go beyond ``. , ; : ! ?`` or a line break.
    ``most_ids`` bounds the words, and the phrases of each length, whose ids
    every task holds; it and ``bitmap_bits`` change the speed, not the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = checkpointed(count_words(texts).where(F.col("phrase").isNull() | (F.col("count") >= least)))
    totals = counts.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    frequent = counts.where("phrase IS NOT NULL").select("lang", "phrase", "count", F.lit(0).cast("long").alias("unit"), F.lit(0).cast("long").alias("word"))
    found, known = [frequent], [spark.sparkContext.broadcast(ranked(frequent, most_ids, bitmap_bits))]
    parts = max(1, round(texts.rdd.getNumPartitions() ** 0.5))
    for length in range(2, LONGEST + 1):
        tiles = checkpointed(_count_longer(texts, known, parts))
        named = merge_tiles(merge_tiles(tiles.where("phrase IS NULL"), "part"), into=_named(list(known), least), schema=NAMED)
        unranked = tiles.where("phrase IS NOT NULL").groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))
        frequent = named.unionByName(unranked.where(F.col("count") >= least), allowMissingColumns=True)
        found.append(checkpointed(frequent))
        if length < LONGEST:
            known.append(spark.sparkContext.broadcast(ranked(found[-1], most_ids, bitmap_bits)))
    phrases = [f.select("lang", "phrase", F.lit(n).alias("length"), "count") for n, f in enumerate(found, 1)]
    for more in phrases[1:]:
        phrases[0] = phrases[0].union(more)
    return phrases[0], totals


# ---------------------------------------------------------------- collocations


def _inner_phrases(length: int) -> list[tuple[int, int]]:
    """(first word, words) of the shorter phrases, of two words or more, inside one of ``length`` words."""
    return [(first, words) for words in range(2, length) for first in range(1, length - words + 2)]


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000, most_ids: int = 500_000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    A phrase that occurs ``a`` times is cut in two at the place where that
    explains it best: with ``l`` and ``r`` occurrences of the parts, its score
    is the smallest ``floor(2000000 * a / (l + r))``.  Phrases that mostly
    (``share`` percent) occur inside one longer phrase are left out.  Ties go
    to the more frequent phrase, then to the first in byte order.  Columns:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``.  See ``frequent_phrases`` for odd texts.
    """
    phrases, totals = frequent_phrases(docs, least, most_ids)
    words = F.split("phrase", " ")
    longer = phrases.where("length > 1").withColumn("words", words)

    def part(first, count):
        return F.array_join(F.slice("words", first, count), " ")

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("length") - 1),
        lambda k: F.struct(k.alias("k"), part(1, k).alias("left"), part(k + 1, F.col("length") - k).alias("right")),
    )
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    cut = longer.select("lang", "phrase", F.col("count").alias("a"), F.inline(cuts)).join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    scored = cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    inner = F.when(F.col("length") == 3, F.array(*[part(f, n) for f, n in _inner_phrases(3)])).when(
        F.col("length") == 4, F.array(*[part(f, n) for f, n in _inner_phrases(4)])
    )
    around = longer.select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    # 100 * around >= share * a, without products that could overflow
    mostly_inside = F.expr(f"cast(around AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * {int(share)}")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_export(spark, data_dir, "documents"))
