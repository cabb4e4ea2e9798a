"""Search, near-duplicates, packing and sharding against plain versions on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from odd_documents import no_documents, odd_documents, prose, rows

from lendlake.llm import components, document_packing, neighbours, sharding, simhash, token_rows


def test_fingerprints_follow_the_shingle_hashes():
    for text in [r[1] for r in rows() if r[1] and len(r[1]) < 3000] + ["A b  C\td", "a b c d e"]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % 2**64 == want


def test_masks_cover_every_pair_within_the_distance():
    r = random.Random(0)
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    for _ in range(5000):
        differing = sum(1 << b for b in r.sample(range(64), r.randrange(1, 5)))
        assert any(not differing & m for m in masks)


@pytest.mark.parametrize("group_rows", [50_000, 5])
def test_close_links_connect_exactly_the_close_fingerprints(spark, group_rows):
    r = random.Random(group_rows)
    prints = [r.getrandbits(64) for _ in range(60)]
    for _ in range(200):  # chains and dense groups of neighbours
        prints.append(r.choice(prints[:70]) ^ sum(1 << b for b in r.sample(range(64), r.randrange(1, 7))))
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    got = {x.id: x.root for x in components.component_roots(simhash.close_links(frame, 4, group_rows)).collect()}
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    assert [got.get(i, i) for i in range(len(prints))] == root


def test_components_of_a_path_a_star_and_a_self_link(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(50, i) for i in range(200, 260)] + [(7, 7), (None, 3)]
    got = {r.id: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 131), 100), **dict.fromkeys([50, *range(200, 260)], 50), 7: 7}


def test_near_duplicates(spark):
    docs = odd_documents(spark)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[12] == groups[13] == groups[14 - 2] == 0 and groups[14] == 1 and groups[17] == groups[18] == groups[22] == 16
    kept = simhash.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *{v for k, v in groups.items() if k is not None}])
    assert simhash.remove_near_duplicates(no_documents(spark)).count() == 0


@pytest.mark.parametrize("piece_rows", [10_000, 7])
def test_neighbours_against_brute_force(spark, piece_rows):
    r = np.random.default_rng(4)
    x = r.normal(size=(800, 24)).astype(np.float32)
    x[300:420] = x[50]  # many copies of one vector, itself a query
    data = [(i, v.tolist()) for i, v in enumerate(x)]
    strange = [(1000, None), (1050, [0.0] * 24), (1001, [float("nan")] * 24), (1002, [None] * 24), (1003, [1.0, 2.0]), (1100, [2.0, 1.0]), (None, [1.0] * 24), (1004, [])]
    vectors = spark.createDataFrame(data + strange + data[:3], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), piece_rows=piece_rows)
    got = defaultdict(list)
    for row in found.orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    assert got.pop(1100) == [(1003, pytest.approx(0.8))]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, answer in got.items():
        score = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(800), -score.round(12))) if i != q][:5]
        hits += len(set(order) & {v for v, _ in answer})
        assert [s for _, s in answer] == pytest.approx([score[v] for v, _ in answer])
    assert len(got) == 16 and hits >= 0.9 * 80
    assert [v for v, _ in got[50]] == [300, 301, 302, 303, 304]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_cells_keep_their_size_and_probes_are_the_nearest():
    assert [neighbours.hash_sizes(64, n) for n in (0, 900, 10_000, 60_000)] == [[64], [64], [64, 8], [64, 32]]
    for n in (10**6, 10**8):
        assert 4 <= n / np.prod([2.0 * axes for axes in neighbours.hash_sizes(50, n)]) < 16
    x = np.random.default_rng(1).normal(size=(30, 7))
    cells = neighbours.nearest_cells(x, 3, 9, [8, 4])
    first, second = neighbours.rotated(x, 3), neighbours.rotated(x, 1003)[:, :4]
    for row in range(30):
        near = {a * 8 + b: (-1) ** a * first[row, a // 2] + (-1) ** b * second[row, b // 2] for a in range(16) for b in range(8)}
        assert len(set(cells[row])) == 9 and [near[c] for c in cells[row]] == pytest.approx(sorted(near.values(), reverse=True)[:9])


def test_larger_tables_are_searched_in_part(spark):
    """Clusters made up for the test; cells, bundles and pieces are all more than one."""
    r = np.random.default_rng(2)
    x = (r.normal(size=(600, 32))[r.integers(0, 600, 12_000)] + 0.3 * r.normal(size=(12_000, 32))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), tables=6, probes=20, piece_rows=2000).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit[::100] @ unit.T
    close[np.arange(120), np.arange(0, 12_000, 100)] = -2
    best = {(100 * q, int(v)) for q, row in enumerate(np.argsort(-close, axis=1)[:, :5]) for v in row}
    assert len(found) == 600 and len(best & {(f.query_id, f.vec_id) for f in found}) > 0.95 * 600


def test_equally_near_members_of_a_cell_are_chosen_by_id():
    ids = list(range(40))[::-1]
    members = pa.table({"id": ids, "embedding": [[2.0 ** (i % 9), 0.0] for i in ids]})
    assert neighbours._compare(6)(members.slice(0, 1), members).column("id").to_pylist() == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("piece_rows", [10_000, 4])
def test_equally_near_vectors_come_by_id_and_small_tables_in_full(spark, piece_rows):
    ties = [(i, [float(2 ** (i * 7 % 40)), 0.0, 0.0, 0.0]) for i in range(40)]  # one direction, 40 lengths
    few = np.random.default_rng(8).normal(size=(6, 64)).tolist()
    vectors = spark.createDataFrame([*ties, *((100 + i, v) for i, v in enumerate(few))], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id IN (30, 100, 103)"), tables=1, probes=1, piece_rows=piece_rows)
    got = defaultdict(list)
    for row in found.orderBy("query_id", "rank").collect():
        got[row.query_id].append(row.vec_id)
    assert got[30] == [0, 1, 2, 3, 4]
    assert sorted(got[100]) == [101, 102, 103, 104, 105] and sorted(got[103]) == [100, 101, 102, 104, 105]


def plain_sizes() -> list[int]:
    return [len((r[1] or "").encode()) + 1 for r in rows()]


def test_packed_documents_keep_every_byte_and_every_rule(spark):
    docs = odd_documents(spark)
    packed = document_packing.pack_documents(docs, capacity=2000, per_source=2, block_rows=12).collect()
    assert sum(r.size for r in packed) == sum(plain_sizes())
    text, source = ({r[0]: r[i] for r in rows()} for i in (1, 3))
    for members in defaultdict(list, {k: [r for r in packed if r.sequence_id == k] for k in {r.sequence_id for r in packed}}).values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [sum(m.size for m in members[:i]) for i in range(len(members))]
        assert sum(r.size for r in members) <= 2000
        assert max(Counter(source[r.doc_id] for r in members).values()) <= 2
        texts = [text[r.doc_id] for r in members if text[r.doc_id]]
        assert len(texts) == len(set(texts))
    assert document_packing.pack_documents(no_documents(spark)).count() == 0


def test_best_fit_takes_the_fullest_compatible_bin():
    bins, offsets = document_packing.pack([60, 50, 40, 35], ["a", "b", "a", "c"], [1, 2, 1, 3], 100, 3)
    assert (bins, offsets) == ([0, 1, 1, 0], [0, 0, 50, 60])


def test_token_rows_give_back_every_text(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = token_rows.pack_token_rows(odd_documents(spark).dropDuplicates(["doc_id"]), vocabulary, row_tokens=128, block_tokens=3000).collect()
    with open(vocabulary, "rb") as f:
        encoding = token_rows.encoder(f.read())
    parts = defaultdict(dict)
    for row in packed:
        ids = np.frombuffer(row.tokens, "<u2")
        assert len(ids) == 128 and row.cumulative_lengths[0] == 0
        for i, (doc_id, offset) in enumerate(zip(row.doc_ids, row.doc_offsets, strict=True)):
            parts[doc_id][offset] = ids[row.cumulative_lengths[i] : row.cumulative_lengths[i + 1]]
        assert (ids[row.cumulative_lengths[-1] :] == encoding.max_token_value + 1).all()
    for doc_id, text in {r[0]: r[1] for r in rows()}.items():
        ids = np.concatenate([parts[doc_id][k] for k in sorted(parts[doc_id])])
        assert ids[-1] == encoding.max_token_value + 1
        assert encoding.decode_bytes(ids[:-1].tolist()).decode() == (text or "")
    assert token_rows.pack_token_rows(no_documents(spark), vocabulary).count() == 0


def test_free_space_tree_finds_the_tightest_row():
    r = random.Random(8)
    tree, held = token_rows.FreeSpace(100), []
    for i in range(3000):
        if r.random() < 0.5:
            free = r.randrange(1, 101)
            tree.add(i, free)
            held.append(free)
        else:
            size = r.randrange(1, 101)
            want = min((f for f in held if f >= size), default=None)
            got = tree.take(size)
            assert (got and got[1]) == want
            if want:
                held.remove(want)


def test_shards_are_even_and_numbered_without_gaps(spark):
    data = [(i, prose(i, i % 50)) for i in range(3000)]
    docs = odd_documents(spark).select("doc_id", "text").where("length(text) < 5000 OR text IS NULL").union(spark.createDataFrame(data, "doc_id long, text string"))
    placed = sharding.shard_documents(docs, 8).collect()
    assert len(placed) == docs.count()
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 8 and max(size.values()) - min(size.values()) < 0.01 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    crc = {(r.size, r.text_crc32) for r in placed}
    assert crc >= {(len(t.encode()) + 1, zlib.crc32(t.encode())) for _, t in data} and (1, 0) in crc
    assert sharding.shard_documents(no_documents(spark)).count() == 0


def test_rebalancing_moves_few_slots():
    r = random.Random(6)
    sizes = {s: r.randrange(1, 1000) for s in range(sharding.SLOTS)}
    before = sharding.spread_slots(sizes, 16)
    after = sharding.rebalance_slots(before, sizes, 17)
    load = Counter()
    for slot, shard in enumerate(after):
        load[shard] += sizes[slot]
    assert len(load) == 17 and max(load.values()) - min(load.values()) <= 1000
    assert sum(a != b for a, b in zip(before, after, strict=True)) < sharding.SLOTS / 8


def test_a_grown_corpus_keeps_most_records_where_they_are(spark, scratch):
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "slot map")
    docs = spark.createDataFrame([(i, prose(i, i % 50)) for i in range(6000)], "doc_id long, text string")
    first = {r.doc_id: r.shard for r in sharding.shard_documents(docs.where("doc_id < 4500"), 8, folder).collect()}
    os.makedirs(os.path.join(folder, "version=2", "_temporary"))  # left by a run that was stopped
    for shards, most_moved in [(8, 0.1), (9, 0.2), (6, 0.5)]:
        placed = sharding.shard_documents(docs, shards, folder).collect()
        size, slots = Counter(), defaultdict(list)
        for r in placed:
            size[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert sorted(size) == list(range(shards)) and max(size.values()) - min(size.values()) < 0.01 * sum(size.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert sum(first[r.doc_id] != r.shard for r in placed if r.doc_id in first) < most_moved * len(first)
        first = {r.doc_id: r.shard for r in placed}
    assert sharding.newest_slot_map(spark, folder)[0] == 5


def test_document_shards_job(spark, sf001):
    """Every column against values worked out without Spark."""
    text = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    placed = sharding.document_shards_job(spark, sf001).collect()
    assert sorted(r.doc_id for r in placed) == sorted(text)
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) for r in placed)
    assert {(r.law, r.grown_shard) for r in placed} == {("bytes", None)}
    places = Counter((r.shard, r.slot) for r in placed)
    held = Counter(r.shard for r in placed)
    assert set(places) == {(s, i) for s, n in held.items() for i in range(n)} and set(held) <= set(range(16))
