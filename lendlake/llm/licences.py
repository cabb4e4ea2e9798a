"""Licence notices in text, recognised sentence by sentence.

Known sentences of licence notices have identifiers.  A text is turned into
the sequence of identifiers of its sentences, and ordered rules say which
sequences state which licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.columns import in_slices
from lendlake.sources.tables import read_export


def gnu_wordings(licence: str, version: str, later: bool) -> tuple[str, ...]:
    """How GNU notices allow redistribution under ``version`` of ``licence``, or under any later one too."""
    published = "as published by the Free Software Foundation"
    if later:
        option = "or (at your option) any later version"
        terms = (f"{published}; either version {version} of the License, {option}", f"{published}; either version {version}, {option}")
    else:
        terms = (
            f"{published}; version {version}",
            f"{published}; version {version} of the License",
            f"version {version} {published}",
            f"version {version} only, {published}",
        )
    return tuple(f"This <work> is free software; you can redistribute it and/or modify it under the terms of the {licence} {t}" for t in terms)


def short_wordings(*licences: str) -> tuple[str, ...]:
    """One-line statements that a work is under one of ``licences``, which are names of the same licence."""
    starts = ("Licensed under", "Released under", "This <work> is licensed under", "This <work> is released under")
    return tuple(f"{start} {licence}" for licence in licences for start in starts)


GPL, LGPL, AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero "))

# Sentence identifiers and the wordings they stand for; <...> stands for one to twenty words, such as a name.
SENTENCES = {
    "apache-2-licensed": ("Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    "apache-2-compliance": ("You may not use this file except in compliance with the License",),
    "apache-2-copy": ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",),
    "mit-released": ("Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",),
    "gpl-3-licensed": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "Licensed under GPL-3.0",
    ),
    "gpl-redistribute": gnu_wordings(GPL, "3", later=True),
    "gpl-3-redistribute-only": gnu_wordings(GPL, "3", later=False),
    "gpl-2-licensed": short_wordings(f"the {GPL}, version 2", f"the {GPL} v2.0", "GPL-2.0"),
    "gpl-2-redistribute": gnu_wordings(GPL, "2", later=True),
    "gpl-2-redistribute-only": gnu_wordings(GPL, "2", later=False),
    "lgpl-2-redistribute": gnu_wordings("GNU Library General Public License", "2", later=True) + gnu_wordings(LGPL, "2", later=True),
    "lgpl-2.1-licensed": short_wordings(f"the {LGPL}, version 2.1", "LGPL-2.1"),
    "lgpl-2.1-redistribute": gnu_wordings(LGPL, "2.1", later=True),
    "lgpl-2.1-redistribute-only": gnu_wordings(LGPL, "2.1", later=False),
    "lgpl-3-licensed": short_wordings(f"the {LGPL}, version 3", "LGPL-3.0"),
    "lgpl-3-redistribute": gnu_wordings(LGPL, "3", later=True),
    "lgpl-3-redistribute-only": gnu_wordings(LGPL, "3", later=False),
    "agpl-3-licensed": short_wordings(f"the {AGPL}, version 3", "AGPL-3.0"),
    "agpl-3-redistribute": gnu_wordings(AGPL, "3", later=True),
    "agpl-3-redistribute-only": gnu_wordings(AGPL, "3", later=False),
    "mpl-2-subject": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "mpl-2-copy": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    "mpl-2-licensed": short_wordings("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "isc-licensed": short_wordings("the ISC License"),
    "cc0-waived": (
        "To the extent possible under law, <author> has waived all copyright and related or neighboring rights to <work>",
        "To the extent possible under law, <authors> have waived all copyright and related or neighboring rights to <work>",
        "To the extent possible under law, <authors> have dedicated all copyright and related and neighboring rights to <work> "
        "to the public domain worldwide",
    ),
    "cc0-licensed": short_wordings("CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"),
    "unlicense-released": ("This is free and unencumbered software released into the public domain",),
    "unlicense-free": (
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ),
    "unlicense-licensed": short_wordings("the Unlicense"),
    "cc-by-4": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa-4": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc-4": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        "Neither the name of <owner> nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "rights-reserved": ("All rights reserved",),
}


@dataclass(frozen=True)
class Rule:
    """A licence, and the sentences that state it, in this order and with nothing else known between them."""

    licence: str
    sentences: tuple[str, ...]


# At each place the first rule that fits wins, so longer notices come before the shorter ones they begin with.
RULES = (
    Rule("Apache-2.0", ("apache-2-licensed", "apache-2-compliance", "apache-2-copy")),
    Rule("Apache-2.0", ("apache-2-licensed",)),
    Rule("MIT", ("mit-released", "mit-grant", "mit-notice")),
    Rule("MIT", ("mit-grant", "mit-notice")),
    Rule("MIT", ("mit-released",)),
    Rule("GPL-3.0-only", ("gpl-3-licensed",)),
    Rule("GPL-3.0-or-later", ("gpl-redistribute",)),
    Rule("GPL-3.0-only", ("gpl-3-redistribute-only",)),
    Rule("GPL-2.0-only", ("gpl-2-licensed",)),
    Rule("GPL-2.0-or-later", ("gpl-2-redistribute",)),
    Rule("GPL-2.0-only", ("gpl-2-redistribute-only",)),
    Rule("LGPL-2.0-or-later", ("lgpl-2-redistribute",)),
    Rule("LGPL-2.1-only", ("lgpl-2.1-licensed",)),
    Rule("LGPL-2.1-or-later", ("lgpl-2.1-redistribute",)),
    Rule("LGPL-2.1-only", ("lgpl-2.1-redistribute-only",)),
    Rule("LGPL-3.0-only", ("lgpl-3-licensed",)),
    Rule("LGPL-3.0-or-later", ("lgpl-3-redistribute",)),
    Rule("LGPL-3.0-only", ("lgpl-3-redistribute-only",)),
    Rule("AGPL-3.0-only", ("agpl-3-licensed",)),
    Rule("AGPL-3.0-or-later", ("agpl-3-redistribute",)),
    Rule("AGPL-3.0-only", ("agpl-3-redistribute-only",)),
    Rule("MPL-2.0", ("mpl-2-subject", "mpl-2-copy")),
    Rule("MPL-2.0", ("mpl-2-subject",)),
    Rule("MPL-2.0", ("mpl-2-licensed",)),
    Rule("ISC", ("isc-grant",)),
    Rule("ISC", ("isc-licensed",)),
    Rule("CC0-1.0", ("cc0-waived",)),
    Rule("CC0-1.0", ("cc0-licensed",)),
    Rule("Unlicense", ("unlicense-released", "unlicense-free")),
    Rule("Unlicense", ("unlicense-released",)),
    Rule("Unlicense", ("unlicense-licensed",)),
    Rule("CC-BY-4.0", ("cc-by-4",)),
    Rule("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    Rule("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    Rule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    Rule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    Rule("all-rights-reserved", ("rights-reserved",)),
)

# A sentence ends at ., !, ?, : or ; before white space, or where a line that ends so or starts anew breaks.
SENTENCE_END = r"[.!?:;]+(?=\s|$)|\n(?=[^\S\n]*(?:[A-Z*#/\n-]|$))"
NEXT_END = re.compile(SENTENCE_END)
WORD = re.compile(r"[A-Za-z0-9]+")

# A line that names its licence by SPDX identifiers, such as "MIT" or "(GPL-2.0-only WITH Linux-syscall-note) OR MIT".
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.:+-]*(?<=[A-Za-z0-9+])\)*"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+{SPDX_ID})*)")


def wording_pattern(wording: str) -> re.Pattern:
    """Finds the words of ``wording`` up to the end of a sentence, whatever marks, line breaks and comment signs stand between them.

    So a wording may hold a colon, and its lines may be wrapped anywhere.
    """
    gap, any_words = "[^A-Za-z0-9]+", "[A-Za-z0-9]+(?:[^A-Za-z0-9]+[A-Za-z0-9]+){0,19}?"
    words = gap.join(any_words if w[0] == "<" else w for w in re.findall("<[^>]*>|[A-Za-z0-9]+", wording))
    return re.compile(rf"(?i:{words})(?![A-Za-z0-9])[^A-Za-z0-9]*?(?:{SENTENCE_END}|\Z)")


def patterns_by_first_word(sentences: dict[str, tuple[str, ...]]) -> dict[str, list[tuple[re.Pattern, str]]]:
    """The patterns of all wordings with their sentence identifiers, under their first word in lower case."""
    found: dict[str, list[tuple[re.Pattern, str]]] = {}
    for name, wordings in sentences.items():
        for wording in wordings:
            found.setdefault(WORD.search(wording)[0].lower(), []).append((wording_pattern(wording), name))
    return found


PATTERNS = patterns_by_first_word(SENTENCES)


def known_sentences(text: str, patterns: dict[str, list[tuple[re.Pattern, str]]] = PATTERNS) -> Iterator[tuple[str, int, int]]:
    """(identifier, start, end) of every licence sentence, in order; positions count characters."""
    at = 0
    while at < len(text):
        mark = NEXT_END.search(text, at)
        end = mark.end() if mark else len(text)
        if first := WORD.search(text, at, end):
            matches = ((p.match(text, first.start()), name) for p, name in patterns.get(first[0].lower(), ()))
            longest = max(((m.end(), name) for m, name in matches if m), default=None)
            if longest:
                end, name = longest
                yield name, first.start(), end
        at = end


def licence_notices(
    text: str | None, rules: tuple[Rule, ...] = RULES, patterns: dict[str, list[tuple[re.Pattern, str]]] = PATTERNS
) -> list[tuple[str, tuple[str, ...], int, int]]:
    """(licence, sentence identifiers, start, end) of every notice, in order."""
    text = text or ""
    found = list(known_sentences(text, patterns))
    names = tuple(name for name, _, _ in found)
    notices, at = [], 0
    while at < len(names):
        rule = next((r for r in rules if names[at : at + len(r.sentences)] == r.sentences), None)
        n = len(rule.sentences) if rule else 1
        if rule:
            notices.append((rule.licence, rule.sentences, found[at][1], found[at + n - 1][2]))
        at += n
    notices += [(m[1], ("spdx-identifier",), m.start(), m.end()) for m in SPDX_LINE.finditer(text)]
    return sorted(notices, key=lambda notice: notice[2])


def find_licences(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sentences: dict[str, tuple[str, ...]] = SENTENCES) -> DataFrame:
    """A row for each licence notice in ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``notice`` (its number in the text, from 0),
    ``licence`` (SPDX identifier where there is one), ``sentences``,
    ``start_char`` and ``end_char`` (exclusive).  Texts without a notice, null
    and empty ones included, give no row; repeated rows give repeated results.

    ``sentences`` has the known wordings by identifier, and ``rules`` the
    licences they state; notices in other words are not found.  Lines with an
    ``SPDX-License-Identifier`` are notices of their own, whatever licence they
    name: the expression is given as written.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("notice", pa.int32()), ("licence", pa.string()), ("sentences", pa.list_(pa.string())), ("start_char", pa.int64()), ("end_char", pa.int64())]
        )
        patterns = patterns_by_first_word(sentences)
        for batch in in_slices(batches):
            rows = [
                dict(zip(schema.names, (doc_id, i, notice[0], list(notice[1]), *notice[2:]), strict=True))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for i, notice in enumerate(licence_notices(text, rules, patterns))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, notice int, licence string, sentences array<string>, start_char long, end_char long"
    )


def document_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_export(spark, data_dir, "documents"))
