"""Phrase mining against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import no_documents, odd_documents

from lendlake.llm.phrases import Tiles, collocations, frequent_phrases, merge_tiles


def plain_counts(rows):
    """Occurrences of all phrases of up to four words, by language."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts, totals


def plain_collocations(rows, least, top):
    counts, totals = plain_counts(rows)
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in candidates.items():
        inside = any(
            la == lang and len(longer) > len(words) and 100 * b >= 80 * a and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (la, longer), b in candidates.items()
        )
        if not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, k, left, right = min((2_000_000 * a // (left + right), k, left, right) for left, right, k in cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


def texts(seed: int, n: int = 150):
    """Made-up texts with set phrases, all kinds of separators, and words that are far from equally frequent."""
    rng = random.Random(seed)
    words = ["Rot", "wein", "é漢", "a|b", "x\x00y", "in", "situ", "per", "se", "ad", "hoc"] + [f"w{i}" for i in range(30)]
    phrases = ["in situ", "Per Se ad hoc", "é漢 rot wein", "w1 w2 w3 w4"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("de", " .\n. "), ("en", "in situ " * 5000)]


@pytest.mark.parametrize("most_ids", [500_000, 25, 1])
def test_phrases_match_plain_counting(spark, most_ids):
    rows = texts(3)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    counts, totals = plain_counts(rows)
    phrases, n = frequent_phrases(docs, least=12, most_ids=most_ids, bitmap_bits=1 << 12)
    got = {(r.lang, tuple(r.phrase.split(" "))): r["count"] for r in phrases.collect()}
    assert got == {p: a for p, a in counts.items() if a >= 12}
    assert {r.lang: r.n for r in n.collect()} == dict(totals)


def test_pairs_are_counted_one_language_after_another():
    tiles = Tiles(0)
    for lang in ("en", "de"):
        tiles.add(lang, np.array([1, 1, 5000]), np.array([2, 2, 7]))
    rows = tiles.rows()
    first = next(rows)
    assert set(first["lang"].to_pylist()) == {"de"} and list(tiles.pending) == ["en"]
    counts = [np.frombuffer(c, np.int64).tolist() for batch in (first, *rows) for c in batch["counts"].to_pylist()]
    assert counts == [[2], [1]] * 2 and not tiles.pending


def test_sums_are_turned_into_results_in_the_python_process_that_adds_them_up(spark):
    def sums(tiles):
        if tiles:
            yield pa.RecordBatch.from_arrays([pa.array([int(np.frombuffer(t[5], np.int64).sum()) for t in tiles])], ["total"])

    rows = []
    for part in (0, 1):
        tiles = Tiles(part)
        tiles.add("en", np.array([1, 1, 5000]), np.array([2, 2, 7]))
        rows += [r for batch in tiles.rows() for r in batch.to_pylist()]
    merged = merge_tiles(spark.createDataFrame([tuple(r.values()) for r in rows], Tiles.SCHEMA), into=sums, schema="total long")
    assert merged._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(r.total for r in merged.collect()) == [2, 4]


def test_collocations_match_plain_scores(spark):
    rows = texts(4)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {tuple(r) for r in collocations(docs, least=8, top=15).collect()}
    assert got == plain_collocations(rows, 8, 15)


def test_odd_and_missing_documents(spark):
    assert collocations(no_documents(spark)).count() == 0
    assert collocations(odd_documents(spark), least=2).count() > 0
