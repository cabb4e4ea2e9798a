"""The n-gram Jaccard join against comparing every pair of small made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from odd_documents import no_documents, odd_documents, prose, rows

from lendlake.llm import similar_texts


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(docs, n, percent):
    """(doc_id, set size, smallest linked doc_id) of every row, in order, by comparing all pairs."""
    sets = [shingles(text, n) for _, text in docs]
    group = list(range(len(docs)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, docs, strict=True):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((d, len(s), least.get(g)) for g, s, (d, _) in zip(group, sets, docs, strict=True)), key=str)


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def families(seed):
    """Made-up texts: dense and loose families of near-copies, a passage that many share, and unrelated texts."""
    rng = random.Random(seed)
    passage = prose(7, 25)
    texts = [prose(100 + i, rng.randrange(3, 120)) for i in range(40)]
    for i, (size, edits) in enumerate([(60, 2), (30, 6), (12, 4), (3, 1)]):
        base = prose(i, 150)
        texts += [edited(base, rng, rng.randrange(edits + 1)) for _ in range(size)]
    texts += [passage + " " + prose(300 + i, rng.randrange(1, 12)) for i in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_groups_match_comparing_all_pairs(spark, n, percent):
    docs = families(n)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = sorted((tuple(r) for r in similar_texts.similar_documents(frame, n, percent).collect()), key=str)
    assert got == plain_components(docs, n, percent)


def test_odd_documents(spark):
    want = plain_components([r[:2] for r in rows()], 4, 85)
    got = sorted((tuple(r) for r in similar_texts.similar_documents(odd_documents(spark), 4, 85).collect()), key=str)
    assert got == want
    assert similar_texts.similar_documents(no_documents(spark)).count() == 0


def test_spread_counts_what_comes_after_each_prefix_ngram():
    ngrams = similar_texts.ngram_set(prose(1, 300).encode())
    prefix, spread = similar_texts.prefix_entries(ngrams, np.zeros(similar_texts.SLOTS, np.int64), 85)
    assert len(prefix) == len(ngrams) - -(-len(ngrams) * 85 // 100) + 1
    assert list(prefix) == list(ngrams[: len(prefix)])
    for i in range(len(prefix)):
        after = np.bincount((ngrams[i + 1 :] >> np.uint64(61)).astype(int), minlength=8)
        assert list(spread[i : i + 1].view(np.uint8)) == list(after)


def test_a_large_family_of_near_copies_is_compared_in_proportion_to_its_size(spark, monkeypatch):
    # Made-up text, and copies with two words changed: each is similar to the first text, but not to most other copies.
    base = prose(1, 150).split()
    changes = [(at, word) for at in range(5, 145, 10) for word in ("changed", "altered")]
    texts = []
    for (i, x), (j, y) in itertools.combinations(changes, 2):
        if i != j:
            texts.append(" ".join([*base[:i], x, *base[i + 1 : j], y, *base[j + 1 :]]))
    docs = list(enumerate([*texts, " ".join(base)]))
    compared, verified = [], similar_texts.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(similar_texts, "verified", counted)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = sorted((tuple(r) for r in similar_texts.similar_documents(frame, 4, 85).collect()), key=str)
    assert got == plain_components(docs, 4, 85)
    assert sum(compared) < 2 * len(docs), compared
