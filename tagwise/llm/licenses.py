"""Licence texts and notices in documents.

Templates are cut into word runs, thinned by winnowing, and kept in an inverted
index from hash to template and place. A document's word runs are looked up in
it; hits that agree on where the template would start make a candidate, and a
banded alignment of words tells how much of the template is there and where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import free_names, read_table
from tagwise.llm.words import TextSlice, Words, find_words, gram_hashes, text_slices

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
_MIT_REST = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN "
    "THE SOFTWARE.")
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "3. _Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.")

# Licences of the GNU family: identifier, the word in its name, version, and the date in its heading.
_GNU = (("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.0", "_Library ", "2", "June 1991"), ("LGPL-2.1", "_Lesser ", "2.1", "February 1999"),
        ("LGPL-3.0", "_Lesser ", "3", "29 June 2007"), ("AGPL-3.0", "_Affero ", "3", "19 November 2007"))
# Creative Commons licences: the conditions in short and in full.
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-_ShareAlike"), ("BY-NC", "Attribution-_NonCommercial"),
       ("BY-ND", "Attribution-_NoDerivatives"), ("BY-NC-SA", "Attribution-_NonCommercial-_ShareAlike"),
       ("BY-NC-ND", "Attribution-_NonCommercial-_NoDerivatives"))


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for name, kind, version, date in _GNU:
        title = f"_GNU {kind}_General Public License"
        terms = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
                 "published by the Free Software Foundation")
        yield name, f"This work is licensed under the {title}, version {version}."
        yield name, f"{title} Version {version}, {date} Copyright (C) Free Software Foundation, Inc."
        yield f"{name}-only", f"{terms}, version {version} of the License."
        yield f"{name}-or-later", (f"{terms}, either version {version} of the License, or (at your option) any _later "
                                   "version.")


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for short, conditions in _CC:
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            yield f"CC-{short}-{version}", f"Licensed under _CC _{short.replace('-', '-_')} {version}."
            yield f"CC-{short}-{version}", (f"This work is licensed under a _Creative Commons {conditions} {version} {area} "
                                            "License.")


#: Usual notices, permission texts and headings, by SPDX identifier. A GNU licence without ``-only`` or ``-or-later``
#: is one whose notice does not say. Words after ``_`` and numbers tell licences apart and must be there.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the _Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the _Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "_Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
     "REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the _MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("BSD-2-Clause", _BSD_START),
    ("BSD-2-Clause", _BSD_START + _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_START + _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER),
    ("ISC", _ISC_GRANT),
    ("MPL-1.1", "The contents of this file are subject to the _Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the _Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the _Eclipse Public "
     "License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the _Eclipse Public "
     "License 2.0"),
    ("BSL-1.0", "Distributed under the _Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
     "this work."),
    *_gnu_templates(),
    *_creative_commons_templates(),
)

_FOUND = "array<struct<license: string, coverage: double, start: long, end: long>>"
_FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _letters_only(part: TextSlice) -> tuple[TextSlice, Words, np.ndarray]:
    """The slice with punctuation as space, its words and their hashes."""
    spaced = TextSlice(part.first_row, _SPACED[part.data], part.starts)
    words = find_words(spaced)
    return spaced, words, spaced.span_hashes(words.begin, words.end, lower=True)


class TemplateIndex:
    """Winnowed word runs of the templates: hash to template and place."""

    def __init__(self, templates: tuple[tuple[str, str], ...], run_words: int = 3, window: int = 3) -> None:
        self.run_words = run_words
        self.names = [name for name, _ in templates]
        part = next(text_slices(pa.array([t for _, t in templates]), 1 << 40))
        _, words, hashes = _letters_only(part)
        marked = (part.data[words.begin - 1] == ord("_")) & (words.begin > 0)
        telling = marked | ((part.data[words.begin] >= ord("0")) & (part.data[words.begin] <= ord("9")))
        rows = list(zip(words.row_ptr[:-1], words.row_ptr[1:]))
        self.words = [hashes[a:b] for a, b in rows]
        self.telling = [telling[a:b] for a, b in rows]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for template, own in enumerate(self.words):
            runs, _ = gram_hashes(own, np.array([0, len(own)]), run_words)
            picked = {at + int(runs[at:at + window].argmin()) for at in range(max(1, len(runs) - window + 1))}
            for at in sorted(picked):
                self.places.setdefault(int(runs[at]), []).append((template, at))
        self.keys = np.array(sorted(self.places), dtype=np.uint64)


def align_in_band(template: np.ndarray, weights: np.ndarray, words: np.ndarray, shift: int,
                  band: int) -> tuple[int, int, int]:
    """Greatest weight of template words found in order near one diagonal, and the word span they take.

    Template word ``i`` may match word ``i + shift + b`` for ``b`` within the
    band. Among equal weights the shorter span is taken.
    """
    width = 2 * band + 1
    # of each cell: weight matched, minus the first matched word, minus the last one
    row = [(0, 0, 0)] * (width + 1)
    best = (0, 0, 0)
    for i, (word, weight) in enumerate(zip(template.tolist(), weights.tolist())):
        following = [(0, 0, 0)] * (width + 1)
        for b in range(width):
            at = i + shift + b - band
            cell = max(row[b + 1], following[b - 1] if b else (0, 0, 0))
            if 0 <= at < len(words) and int(words[at]) == word:
                total, first, _ = row[b]
                cell = max(cell, (total + weight, first if total else -at, -at))
            following[b] = cell
        row = following
        best = max(best, max(row))
    return best[0], -best[1], -best[2] + 1


def _scan(texts: pa.Array, index: TemplateIndex, band: int, least: float) -> pa.Array:
    found: list[list[dict]] = []
    for part in text_slices(texts):
        _, words, hashes = _letters_only(part)
        runs, first = gram_hashes(hashes, words.row_ptr, index.run_words)
        at = np.minimum(np.searchsorted(index.keys, runs), len(index.keys) - 1)
        hits = np.flatnonzero(index.keys[at] == runs)
        in_row: list[list[dict]] = [[] for _ in range(part.rows)]
        candidates: dict[tuple[int, int], set[int]] = {}
        for hit in hits.tolist():
            row = int(np.searchsorted(words.row_ptr, first[hit], "right")) - 1
            place = int(first[hit] - words.row_ptr[row])
            for template, start in index.places[int(runs[hit])]:
                candidates.setdefault((row, template), set()).add(place - start)
        matches: dict[int, list[tuple[int, float, int, int, str]]] = {}
        for (row, template), shifts in candidates.items():
            own = hashes[words.row_ptr[row]:words.row_ptr[row + 1]]
            sought, telling = index.words[template], index.telling[template]
            size, all_telling = len(sought), int(telling.sum())
            reached = None
            for shift in sorted(shifts):
                if reached is not None and shift <= reached + band:
                    continue
                near = own[max(0, shift - band):shift + size + band]
                there = np.isin(sought, near)
                if there.sum() < least * size or not there[telling].all():
                    continue  # no alignment can match more words than occur here
                reached = shift
                # a telling word outweighs all others, so none is given up for them
                total, begin, end = align_in_band(sought, 1 + telling * (size + 1), own, shift, band)
                told, count = divmod(total, size + 1)
                if told == all_telling and count >= least * size:
                    matches.setdefault(row, []).append((-count, -count / size, begin, end, index.names[template]))
        for row, own_matches in matches.items():
            base = words.row_ptr[row]
            taken = np.zeros(words.row_ptr[row + 1] - base, dtype=bool)
            for _, coverage, begin, end, name in sorted(own_matches):
                if taken[begin:end].any():
                    continue
                taken[begin:end] = True
                edges = part.starts[row], words.begin[base + begin], words.end[base + end - 1]
                before, within = (int((part.data[a:b] & 0xC0 != 0x80).sum()) for a, b in zip(edges[:-1], edges[1:]))
                in_row[row].append({"license": name, "coverage": -coverage, "start": before, "end": before + within})
        found += [sorted(r, key=lambda f: f["start"]) for r in in_row]
    return pa.array(found, _FOUND_ARROW)


def find_licenses(docs: DataFrame, text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  band: int = 6, least: float = 0.8) -> DataFrame:
    """Rows for every licence found: the input's columns but the text, and ``license, coverage, start, end``.

    ``coverage`` is the share of the template's words, ``least`` the smallest
    that counts; the span is in characters. Case and punctuation do not matter.
    Where templates match the same words, the one with most words there is
    reported, so a notice gives one row and variants are told apart.
    Null and empty texts, and texts without a licence, give no rows; repeated
    texts give theirs each. New columns replace input columns of the same name.
    """
    index = TemplateIndex(templates)

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, index, band, least)

    new = ["license", "coverage", "start", "end"]
    kept = [f"`{c}`" for c in docs.columns if c != text_col and c.lower() not in new]
    notice, = free_names(docs, "notice")
    found = docs.select(*kept, F.explode(scan(F.col(f"`{text_col}`").cast("string"))).alias(notice))
    return found.select(*kept, *[F.col(notice)[c].alias(c) for c in new])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
