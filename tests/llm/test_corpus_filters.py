"""Operators that judge or change documents, against plain versions of their rules on small made-up rows."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest
from odd_documents import WORDS, no_documents, odd_documents, prose, rows

from lendlake.llm import decontamination, licences, line_quality, personal_data, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_passages(text: str, items: dict[str, str], window: int) -> tuple[set[int], set[str]]:
    """Word positions inside benchmark windows, and the items, by comparing every window with every place."""
    words, hit, found = WORD.findall(text.lower()), set(), set()
    for name, item in items.items():
        known = WORD.findall(item.lower())
        n = min(window, len(known))
        for a in range(len(known) - n + 1 if known else 0):
            for b in range(len(words) - n + 1):
                if words[b : b + n] == known[a : a + n]:
                    hit |= set(range(b, b + n))
                    found.add(name)
    return hit, found


def test_automaton_finds_every_window():
    r = random.Random(5)
    few = WORDS[:3]  # few words, so that matches overlap and repeat
    for _ in range(300):
        items = {str(i): " ".join(r.choices(few, k=r.randrange(0, 9))) for i in range(4)}
        automaton = decontamination.PassageAutomaton([(k, v.encode().split()) for k, v in items.items()], 4)
        text = " ".join(r.choices([*few, "other"], weights=[5, 5, 5, 1], k=25))
        spans, found = automaton.find(text.encode().split())
        assert ({i for a, b in spans for i in range(a, b)}, found) == plain_passages(text, items, 4)


@pytest.mark.parametrize("block_bytes", [500_000, 300])
def test_marked_passages(spark, block_bytes):
    items = [(1, prose(0, 60)), (2, prose(1, 14)), (3, "once"), (4, None), (5, ""), (2, prose(1, 14))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.mark_passages(odd_documents(spark).select("doc_id", "text"), benchmark, block_bytes=block_bytes)
    names = {str(i): t for i, t in items if t}
    for row in marked.where("length(text) < 2000 OR text IS NULL").collect():
        hit, found = plain_passages(row.text or "", names, 10)
        spans = row.marks.passages
        assert {i for a, b in zip(spans[::2], spans[1::2], strict=True) for i in range(a, b)} == hit
        assert row.marks.item_ids == sorted(found)


def test_passages_are_cut_and_clean_documents_stay(spark):
    passage = prose(500, 15)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    leak = f"{prose(501, 40)}, ({passage.upper()}) {prose(502, 40)}"
    docs = odd_documents(spark).union(spark.createDataFrame([(900, leak, *[None] * 5), (901, f"see {passage}", *[None] * 5)], odd_documents(spark).schema))
    kept = decontamination.remove_passages(docs, benchmark)
    assert kept.schema == docs.schema
    got = kept.collect()
    assert sorted(map(str, (r for r in got if r.doc_id != 900))) == sorted(map(str, odd_documents(spark).collect()))
    assert [r.text for r in got if r.doc_id == 900] == [f"{prose(501, 40)}, () {prose(502, 40)}"]
    assert decontamination.remove_passages(no_documents(spark), benchmark).count() == 0
    assert decontamination.remove_passages(docs, benchmark.limit(0)).count() == docs.count()


# Made-up addresses and numbers that belong to nobody.
PERSONAL = "mail bo.li@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, host 10.1.2.3 and v1.2.3.999; bo(at)example.com"


def test_personal_spans_and_redaction(spark):
    spans = personal_data.strict_spans(PERSONAL)
    assert [(k, PERSONAL[a:b]) for k, a, b in spans] == [
        ("email", "bo.li@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
    ]
    docs = odd_documents(spark).union(spark.createDataFrame([(900, PERSONAL, *[None] * 5)], odd_documents(spark).schema))
    masked = personal_data.redact_personal_data(docs).collect()
    text = next(r.text for r in masked if r.doc_id == 900)
    assert text.startswith("mail <email> or <phone>, card <card>, host <ip> and v1.2.3.999")
    assert sorted(map(str, (r for r in masked if r.doc_id != 900))) == sorted(map(str, odd_documents(spark).collect()))
    assert personal_data.redact_personal_data(no_documents(spark)).count() == 0


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_strict_spans_are_those_of_the_plain_patterns():
    r = random.Random(3)
    for _ in range(20_000):
        text = "".join(r.choices(["1", "25", "4111111111111111", "0", ".", ".", "-", " ", "+", "(", "@", "a", "b.c", "\n", "é", "_"], k=r.randrange(1, 16)))
        want = []
        for kind, pattern in PLAIN_PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                drop = {
                    "email": lambda: False,
                    "ip": lambda: any(int(p) > 255 for p in m.group().split(".")),
                    "card": lambda: not (12 <= len(digits) <= 19 and personal_data.luhn(digits)),
                    "phone": lambda: not 9 <= len(digits) <= 15,
                }[kind]
                if not drop():
                    want.append((kind, *m.span()))
        assert personal_data.strict_spans(text) == want, text


def test_addresses_with_very_long_parts():
    zeros = "0" * 5000
    assert personal_data.strict_spans(f"{zeros}1.{zeros}.2.255") == [("ip", 0, 10_008)]
    assert personal_data.strict_spans(f"{'9' * 5000}.1.1.1") == []


def test_estimated_reliabilities_follow_the_better_labelers():
    r = np.random.default_rng(0)
    truth = r.random(5000) < 0.4
    votes = np.stack([np.where(r.random(5000) < p, truth, ~truth) * 2 - 1 for p in (0.95, 0.9, 0.9, 0.85, 0.55)], 1)
    counts: dict[tuple, int] = {}
    for v in votes.tolist():
        counts["phone", tuple(v)] = counts.get(("phone", tuple(v)), 0) + 1
    guess = personal_data.reliabilities(counts)
    right = np.mean([(guess["phone", tuple(v)] > 0.5) == t for v, t in zip(votes.tolist(), truth, strict=True)])
    assert right > 0.95


def junk(seed: int) -> str:
    return " ".join(w.upper() + "!!" for w in prose(seed, 30).split())


def test_line_quality_on_held_out_documents(spark):
    r = random.Random(1)
    data = []
    for i in range(600):
        bad = r.random() < 0.4
        lines = [junk(i * 10 + k) if bad and k % 3 else prose(i * 10 + k, 20).capitalize() + "." for k in range(r.randrange(1, 7))]
        lines = [junk(i)] if bad and len(lines) == 1 else lines
        data.append((i, "\n".join(lines), int(not bad)))
    docs = spark.createDataFrame(data, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(9999, 1), (None, 0), (3, None)], "doc_id long, quality int"))
    model = line_quality.fit(docs, labels, sample=400)
    scored = line_quality.score_documents(docs, model).join(docs, "doc_id").where(line_quality.held_out()).collect()
    assert len(scored) > 80
    assert np.mean([(x.score >= 0.3) == bool(x.quality) for x in scored]) > 0.97
    odd = line_quality.score_documents(odd_documents(spark), model).collect()
    assert len(odd) == len(rows()) and all(0 <= x.score <= 1 for x in odd)
    assert line_quality.score_documents(no_documents(spark), model).count() == 0
    untrained = line_quality.fit(docs, labels.limit(0))
    assert {x.score for x in line_quality.score_documents(docs, untrained).collect()} == {0.5}


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(2)
    per_doc, stay = np.array([3, 1, 0, 5]), 0.8
    emission = r.normal(size=9)
    good, same = line_quality.forward_backward(emission, per_doc, stay)
    at = 0
    for n in per_doc:
        paths = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T if n else np.empty((0, 0))
        kept = paths[:, 1:] == paths[:, :-1]
        weight = np.exp(paths @ emission[at : at + n] + stay * kept.sum(1)) if n else np.empty(0)
        if n:
            assert np.allclose(good[at : at + n], weight @ paths / weight.sum())
            assert np.allclose(same[at + 1 : at + n], weight @ kept / weight.sum())
        at += n


def test_licence_notices(spark):
    mit = licences.SENTENCES["mit-grant"][0] + ":\n\n" + licences.SENTENCES["mit-notice"][0] + "."
    texts = {
        1: "Intro.\nLicensed under the Apache License, Version 2.0.\nMore text",
        2: f"# {mit}",
        3: "released UNDER the mit license",
        4: "This text mentions the MIT License in passing.",
        5: "All rights reserved. Licensed under CC BY-NC 4.0.",
    }
    docs = odd_documents(spark).union(spark.createDataFrame([(k + 900, t, *[None] * 5) for k, t in texts.items()], odd_documents(spark).schema))
    found = sorted((r.doc_id - 900, r.notice, r.licence) for r in licences.find_licences(docs).collect())
    assert found == [(1, 0, "Apache-2.0"), (2, 0, "MIT"), (3, 0, "MIT"), (5, 0, "all-rights-reserved"), (5, 1, "CC-BY-NC-4.0")]
    start, end = next(n[2:] for n in licences.licence_notices(texts[1]))
    assert texts[1][start:end] == "Licensed under the Apache License, Version 2.0."
    assert licences.find_licences(no_documents(spark)).count() == 0


@pytest.mark.parametrize("rule", licences.RULES, ids=lambda r: "+".join(r.sentences))
def test_every_licence_is_found_plain_and_in_wrapped_comments(rule):
    notice = ".\n\n".join(licences.SENTENCES[s][0] for s in rule.sentences) + "."
    found = [(rule.licence, rule.sentences)]
    assert [n[:2] for n in licences.licence_notices(f"Some text.\n{notice}\nMore text.")] == found
    for width in (30, 50, 72):
        for mark in (" * ", "# ", "// ", "-- ", ""):
            lines = [mark + line for part in notice.split("\n") for line in textwrap.wrap(part, width, break_long_words=False) or [""]]
            assert [n[:2] for n in licences.licence_notices("\n".join(["int x;", *lines, "int y;"]))] == found


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("/* SPDX-License-Identifier: MIT */", "MIT"),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause\nimport os", "(GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause"),
        ("<!-- SPDX-License-Identifier: GPL-2.0+-->", "GPL-2.0+"),
        (
            "This file is part of Shelf.\n\nShelf is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
            "Public License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
            "LGPL-2.1-or-later",
        ),
        ("To the extent possible under law, Ann Reader has waived all copyright and related or neighboring rights to Shelf.", "CC0-1.0"),
        ("This library is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"),
    ],
)
def test_notices_with_names_and_identifiers(text, licence):
    assert [n[0] for n in licences.licence_notices(text)] == [licence]


def test_licences_of_the_callers_own(spark):
    docs = spark.createDataFrame([(1, "Free for members of the library. Released under the MIT License.")], "doc_id long, text string")
    rules = (licences.Rule("members", ("members-only",)),)
    found = licences.find_licences(docs, rules, {"members-only": ("Free for members of <place>",)}).collect()
    assert [(r.licence, r.start_char, r.end_char) for r in found] == [("members", 0, 32)]


def test_url_verdicts(spark):
    urls = [
        "https://www.Example.com/en/1?x=/en/", "http://example.com/en/2", "http://shop.example.com/de/3", "http://a.net/es/4", "http://a.net/esx",
        "http://freecasino.org/win", "http://casino.org/free/win", "http://garden.org/notes", "http://gardennotes.org/", None, "", "no scheme", "http://", "http://a.com",
        "http://notnet/es/", "http://garden.org/notes",
    ]
    pages = spark.createDataFrame([(i, u, 1.0, "x") for i, u in enumerate(urls)], "page_id long, url string, score double, host string")
    texts = spark.createDataFrame([("free garden notes " * 20,), (None,)], "text string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, texts).collect()}
    assert len(got) == len(urls)
    assert [got[i].rule for i in range(5)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None]
    assert [got[i].verdict for i in range(5)] == ["allow", "block", "allow", "block", "allow"]
    assert [got[i].verdict for i in (5, 6, 7, 8, 9, 10, 11, 15)] == ["block", "block", *["allow"] * 6]
    assert (got[0].host, got[0].path, got[9].host, got[11].path, got[13].host) == ("www.example.com", "/en/1", "", "", "a.com")
    assert url_filter.judge_urls(pages.limit(0), texts).count() == 0


def test_hosts_without_letters_are_judged_by_their_paths(spark):
    urls = ["http://casino.org/poker/win"] * 5 + ["http://garden.org/notes"] * 5
    urls += ["http://10.1.2.3/poker/win", "http://10.1.2.3/notes", "http://例え.例え/poker/win", "http://10.1.2.3/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    texts = spark.createDataFrame([("garden notes casino poker win " * 20,)], "text string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, texts).collect()}
    assert [got[i].verdict for i in range(10, 16)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert [got[i].score is None for i in range(10, 16)] == [False] * 4 + [True] * 2
    assert got[13].score == pytest.approx(np.log((5 + 1) / (9 + 1)))  # no words at all: the share of blocked pages decides


def test_names_split_into_their_likeliest_words():
    costs = {"cheap": 5.0, "pills": 5.0, "pill": 6.0, "heap": 7.0, "s": 4.0}
    assert url_filter.best_split("cheappills", costs, 4.0) == ["cheap", "pills"]
    assert url_filter.best_split("qqq", costs, 4.0) == ["qqq"]
    assert url_filter.best_split("x" * 25, {"x" * 25: 9.0}, 4.0) == ["x" * 25]


def test_labelled_urls_teach_words_beyond_the_list(spark):
    """URLs made up for the test; no host holds a word of the built-in list."""
    bad, good = ["quickloans", "loansnow", "easyloans"], ["gardennotes", "citynotes", "rivernotes"]
    labelled = [(f"http://{h}.org/{i}", h in bad) for h in bad + good for i in range(3)] + [("http://mixed.org/", None), (None, True)]
    pages = spark.createDataFrame([(1, "http://superloans.net/a"), (2, "http://mountainnotes.net/a"), (3, "http://mixed.org/"), (3, "http://mixed.org/")], "page_id long, url string")
    texts = spark.createDataFrame([("quick loans now easy garden notes city river super mountain mixed " * 9,)], "text string")
    got = url_filter.judge_urls(pages, texts, labelled=spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [(1, "block"), (2, "allow"), (3, "allow"), (3, "allow")]
    assert {r.verdict for r in url_filter.judge_urls(pages, texts).collect()} == {"allow"}


def test_visible_text(spark):
    html = '<p class="x">One&amp;two</p><script>var a = 1;</script><STYLE>p{}</STYLE><b>three</b> 1 < 2' + "<" * 100_000
    text = spark.createDataFrame([(html,), (None,)], "html string").select(url_filter.visible_text("html")).collect()
    assert text[0][0].replace("<", " ").split() == ["One", "two", "three", "1", "2"] and text[1][0] is None


def test_page_verdicts_job(spark, sf001):
    """Host, path and rule of every page against plain string steps; listed words block."""
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    url = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = url_filter.page_verdicts_job(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(url)
    for r in got:
        rest = (url[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        assert (r.host, r.path) == (host.lower(), path)
        fits = [(h, p) for h, p in rules if ("." + r.host).endswith("." + h) and path.startswith(p)]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert r.rule == (best and best[0] + best[1])
        assert r.verdict == rules[best] if best else r.verdict == ("block" if r.score and r.score > 0 else "allow")
