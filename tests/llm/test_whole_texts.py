"""Texts of any length, and rows that share an id, lose nothing."""

from __future__ import annotations

import os
import random
import time

from odd_documents import prose

from lendlake.llm import decontamination, licences, line_quality, simhash, token_rows

SCHEMA = "doc_id long, text string"


def test_short_benchmark_items_cut_nothing(spark):
    # Made-up documents and items.
    docs = [(1, "Yes yes yes we can, and the river is wide. " * 3), (2, f"Before {prose(5, 12)} after {prose(6, 30)}")]
    frame = spark.createDataFrame(docs, SCHEMA)
    items = spark.createDataFrame([("a", "the"), ("b", "Yes."), ("c", "yes, yes"), ("d", prose(5, 12))], "item_id string, text string")
    kept = {r.doc_id: r.text for r in decontamination.remove_passages(frame, items).collect()}
    assert kept == {1: docs[0][1], 2: f"Before  after {prose(6, 30)}"}
    marks = {r.doc_id: r.marks.item_ids for r in decontamination.mark_passages(frame, items).collect()}
    assert marks == {1: ["a", "b", "c"], 2: ["d"]}


def test_long_texts_have_the_token_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = token_rows.encoder(f.read())
    rng = random.Random(2)
    gaps = [" ", "  ", "\n", "\n\n \n", "\t\t", "!", "'s ", "漢字", "   \n"]
    for _ in range(20):
        text = "".join(rng.choice(["word", "it", "12345", "é"]) + rng.choice(gaps) for _ in range(300))
        ends = [0, *token_rows.run_ends(text, 40)]
        assert max(b - a for a, b in zip(ends, ends[1:])) <= 40
        assert [t for a, b in zip(ends, ends[1:]) for t in encoding.encode(text[a:b])] == encoding.encode(text)
    lines = "\n".join(prose(3, 9000).split())
    assert token_rows.encode(lines, encoding).tolist() == encoding.encode(lines)


def test_unlike_texts_with_one_id_both_stay(spark):
    texts = [prose(i, 60) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (2, texts[2]), (3, texts[0]), (4, texts[3]), (4, texts[0])]
    kept = simhash.remove_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (4, texts[3])])


def test_blank_lines_take_time_in_proportion():
    notice = "Licensed under the MIT License."
    start = time.monotonic()
    found = list(licences.known_sentences("\n" * 300_000 + notice + "\n \n" * 100_000))
    assert found == [(name, a + 300_000, b + 300_000) for name, a, b in licences.known_sentences(notice + "\n\n")] and time.monotonic() - start < 20


def test_one_labelled_document_of_very_many_lines_does_not_slow_training(spark):
    docs = [(i, "\n".join(prose(i, 12) + ("." if i % 2 else " @@ ##") for _ in range(3))) for i in range(60)] + [(99, "a line.\n" * 100_000)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, quality int")
    start = time.monotonic()
    model = line_quality.fit(spark.createDataFrame(docs, SCHEMA), labels)
    assert time.monotonic() - start < 60
    scores = {r.doc_id: r.score for r in line_quality.score_documents(spark.createDataFrame(docs, SCHEMA), model).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)
