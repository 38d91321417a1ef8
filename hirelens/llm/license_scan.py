"""Finding license wording in texts by templates.

A template is a license's wording with two kinds of markup: ``[...]`` encloses words that
may be missing, and ``<n>`` stands for up to ``n`` words of any kind, such as names of
copyright holders. Each template is compiled into an automaton over words. A text matches
where the words in a row satisfy the whole template; all wording outside the markup has to be
there exactly, whatever the punctuation, line breaks or capitals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each byte of a text: digits, lower-case letters and all beyond ASCII stay, A-Z become lower
#: case, and everything else separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Short phrases that point to a license, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: The parts of the BSD licenses; the third clause stands between them.
BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [1.] Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. [2.]
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_THIRD_CLAUSE = """
    [3.] Neither the name of <12> nor the names of <3> contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <12> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
    NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED. IN NO EVENT SHALL <12> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE"""
#: Wording of common public licenses and license notices, by SPDX identifier.
TEMPLATES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL <12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
        THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    "ISC": """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <12> DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL <12> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE""",
    "BSD-2-Clause": BSD_CLAUSES + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT-notice": "released under the [terms of the] MIT License",
    "GPL-notice": """
        This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation[, either]
        version <3> of the License[, or (at your option) any later version]""",
    "LGPL-notice": """
        is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation[; either]
        version <3> of the License[, or (at your option) any later version]""",
    "AGPL-notice": """
        is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation[, either]
        version <3> of the License[, or (at your option) any later version]""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        [If a copy of the MPL was not distributed with this file, You can obtain one at]""",
    "CC-notice": """
        This work is licensed under a Creative Commons Attribution <4> [International] License""",
}
#: Licenses whose whole terms are looked for, as in the files of the folder ``licenses``.
WHOLE_LICENSES = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1")


def terms(license: str) -> str:
    """The terms of a license: its text without title, preamble and advice on how to apply it."""
    text = (files(__package__) / "licenses" / f"{license}.txt").read_text("utf-8")
    return text[text.index("TERMS AND CONDITIONS"):text.index("END OF TERMS AND CONDITIONS")]


def all_templates() -> dict[str, str]:
    """The markups of all phrases, notices and whole licenses, by label."""
    return PHRASES | TEMPLATES | {f"{name}-text": terms(name) for name in WHOLE_LICENSES}


class Template:
    """An automaton over words: ``wanted[i]`` is the word that leads from state ``i`` to the
    next, None for any word, and ``skips[i]`` the states that need no word to reach."""

    def __init__(self, markup: str):
        self.wanted: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        opened = None
        for mark, words in re.findall(r"(\[|\]|<\d+>)|([^\[\]<>]+)", markup):
            at = len(self.wanted)
            if mark == "[":
                opened = at
            elif mark == "]":
                self.skips.setdefault(opened, []).append(at)
            elif mark:
                many = int(mark[1:-1])
                for i in range(many):
                    self.skips.setdefault(at + i, []).append(at + many)
                self.wanted += [None] * many
            else:
                self.wanted += words.encode().translate(WORD_BYTES).split()
        #: Words that every match begins with; a search for them finds the places to try.
        first = min(self.skips, default=len(self.wanted))
        self.head = b" " + b" ".join(self.wanted[:first]) + b" "
        self.after_head = first
        if not first:
            raise ValueError("a template has to begin with wording that is always there")

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that they lead to without a word."""
        todo, found = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the match that begins at word ``start`` ends; None if there is none."""
        states, at, last = self.reach({self.after_head}), start + self.after_head, None
        while states:
            if len(self.wanted) in states:
                last = at
            if at >= len(words):
                break
            states = self.reach({s + 1 for s in states if s < len(self.wanted)
                                 and self.wanted[s] in (None, words[at])})
            at += 1
        return last


def matches(text: bytes | None, templates: dict[str, Template]) -> tuple[int, list[tuple]]:
    """The number of words, and label, first word and end of each place that matches."""
    words = (text or b"").translate(WORD_BYTES).split()
    joined, found = b" " + b" ".join(words) + b" ", []
    for label, template in templates.items():
        at, counted, word = joined.find(template.head), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            if (end := template.end(words, word)) is not None:
                found.append((label, word, end))
            at = joined.find(template.head, at + 1)
    return len(words), sorted(found, key=lambda m: m[1:])


def covered(found: list[tuple]) -> int:
    """Words that lie in at least one match."""
    total = reached = 0
    for _, start, end in found:
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
         templates: dict[str, str] | None = None) -> DataFrame:
    """The license wording in every whole text.

    Returns ``doc_id``, ``n_words``, ``matches`` (label, first word and the word after the
    last, for every place, by place) and ``score``, the share of the text's words that are
    license wording. ``templates`` are markups by label, by default
    :func:`all_templates`; each has to begin with wording outside the markup.

    NULL and empty texts have no words, no matches and score 0. Repeated rows are scanned
    alike, and an empty table stays empty.
    """
    markups = all_templates() if templates is None else templates
    compiled = {label: Template(markup) for label, markup in markups.items()}
    kind = docs.schema[doc_id].dataType.simpleString()
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [matches(t.as_py(), compiled) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _ in rows], pa.int64()),
                pa.array([[dict(zip(("label", "start", "end"), m)) for m in found]
                          for _, found in rows], place),
                pa.array([covered(found) / n if n else 0.0 for n, found in rows], pa.float64()),
            ], ["doc_id", "n_words", "matches", "score"])

    return docs.select(doc_id, F.col(text).cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_words long, matches array<struct<label string, start long, end long>>,"
             " score double")
