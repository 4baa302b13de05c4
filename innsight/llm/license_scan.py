"""Licence notices in texts, by matching statistics over an automaton of licence templates.

The templates' words form one generalised suffix automaton. Streaming a text
through it gives, at every word, the longest run of words ending there that
occurs in some template. Long runs that lie close together in the text and
follow each other in the same template are chained into one covered span; a
span counts when it covers enough of its template. Where spans overlap, the
text is the notice it covers best. Short fixed phrases are found by the same
walk: each phrase is a state, and it stands at a word exactly when that
state lies on the suffix links of the current match.

The automaton grows with the templates only (a few thousand states for the
built-in ones) and is sent to the tasks once.

Defined results for odd rows: a null text has no words and no findings, like
an empty one; repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Public licence notices, by label: the licence's SPDX identifier in lower case where the notice fits a single one.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        ' software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR'
        " CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    "lgpl-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version.",
    ),
    "agpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "cc0-1.0": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and"
        " related or neighboring rights to this work.",
    ),
    "cc-by-4.0": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa-4.0": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nc-4.0": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
}

PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32())]))
COVERED = pa.list_(
    pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])
)
FINDINGS = pa.struct([("n_words", pa.int32()), ("phrases", PLACES), ("spans", COVERED)])
FINDINGS_TYPE = (
    "struct<n_words:int,phrases:array<struct<label:string,start:int>>,"
    "spans:array<struct<label:string,start:int,end:int,coverage:double>>>"
)


def words_of(text: str) -> list[str]:
    """Words of a text with A-Z in lower case: runs of digits, letters and characters outside ASCII."""
    return WORD.findall(text.encode().lower().decode())


class LicenseAutomaton:
    """Generalised suffix automaton over the words of licence templates and phrases."""

    def __init__(
        self,
        templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        min_match: int = 4,
        max_gap: int = 6,
        min_coverage: float = 0.6,
    ):
        self.min_match, self.max_gap, self.min_coverage = min_match, max_gap, min_coverage
        self.templates = [(label, words_of(text)) for label, texts in templates.items() for text in texts]
        self.phrases = [(label, words_of(text)) for text, label in phrases.items()]
        self.step: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, (_, words) in enumerate([*self.templates, *self.phrases]):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, word)
                while len(ends) < len(self.step):
                    ends.append(set())
                ends[last].add((number, place))
        # A template that reaches a state also reaches every state on its suffix links.
        for state in sorted(range(1, len(self.step)), key=lambda s: -self.length[s]):
            ends[self.link[state]] |= ends[state]
        # Where a state's words end in templates: (number of the template, words up to there).
        self.ends = [tuple(e for e in sorted(found) if e[0] < len(self.templates)) for found in ends]
        self.hits: dict[int, list[tuple[int, str]]] = {}
        homes: dict[int, list[tuple[int, str]]] = {}
        for label, words in self.phrases:
            state = 0
            for word in words:
                state = self.step[state][word]
            homes.setdefault(state, []).append((len(words), label))
        for state in range(1, len(self.step)):
            found, at = [], state
            while at > 0:
                found += homes.get(at, [])
                at = self.link[at]
            if found:
                self.hits[state] = found

    def _split(self, state: int, word: str) -> int:
        """The state `state` reaches by `word`, cloned first if it also stands for longer contexts."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = len(self.step)
        self.step.append(dict(self.step[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: str) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = len(self.step)
        self.step.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def walk(self, words: list[str]) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
        """Phrase places (label, start), and the maximal matches (start, end, state) of at least `min_match` words."""
        step, link, length, hits = self.step, self.link, self.length, self.hits
        known = step[0]
        places, matches = [], []
        state = matched = 0
        for i, word in enumerate(words):
            if not state and word not in known:
                continue
            if word not in step[state]:
                if matched >= self.min_match:
                    matches.append((i - matched, i, state))
                while state > 0 and word not in step[state]:
                    state = link[state]
                matched = length[state]
                if word not in step[state]:
                    continue
            state = step[state][word]
            matched += 1
            if state in hits:
                places += [(label, i + 1 - size) for size, label in hits[state] if matched >= size]
        if matched >= self.min_match:
            matches.append((len(words) - matched, len(words), state))
        return places, matches

    def chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans (label, start, end, coverage) of matches that follow each other closely, and in their template's order.

        Every word counts once, in the text and in the template. Of spans that
        overlap in the text, the one with the highest coverage stays.
        """
        covering = []
        open_chains: dict[int, list[tuple[int, int, int, int]]] = {}
        for start, end, state in matches:
            found: dict[int, list[tuple[int, int, int, int]]] = {}
            for number, place in self.ends[state]:
                # The best chain that ends with this match here: words covered, start, and the ends in text and template.
                best = (end - start, start, end, place)
                for covered, first, text_end, template_end in open_chains.get(number, ()):
                    fresh = min(end - start, end - text_end, place - template_end)
                    if fresh > 0 and start - text_end <= self.max_gap:
                        best = max(best, (covered + fresh, first, end, place))
                found.setdefault(number, []).append(best)
                coverage = best[0] / len(self.templates[number][1])
                if coverage >= self.min_coverage:
                    covering.append((-coverage, -best[0], end - best[1], best[1], end, self.templates[number][0]))
            for number, chains in found.items():
                near = [c for c in open_chains.get(number, ()) if start - c[2] <= self.max_gap]
                open_chains[number] = near + chains
        kept: list[tuple[int, int, str, float]] = []
        for less_coverage, _, _, start, end, label in sorted(covering):
            at = bisect_left(kept, (start,))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, label, -less_coverage))
        return [(label, start, end, coverage) for start, end, label, coverage in kept]

    def scan(self, text: str | None) -> dict:
        words = words_of(text or "")
        places, matches = self.walk(words)
        return {
            "n_words": len(words),
            "phrases": [{"label": label, "start": start} for label, start in places],
            "spans": [dict(zip(("label", "start", "end", "coverage"), span)) for span in self.chain(matches)],
        }


def license_findings(text: Column, automaton: LicenseAutomaton) -> Column:
    """Column of findings: number of words, places of phrases, and covered template spans, in words from 0."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([automaton.scan(t.as_py()) for t in texts], type=FINDINGS)

    return F.arrow_udf(scan, FINDINGS_TYPE)(text)


def scan_licenses(docs: DataFrame, automaton: LicenseAutomaton | None = None) -> DataFrame:
    """doc_id, n_words, phrases and spans of every document."""
    found = license_findings(F.col("text"), automaton or LicenseAutomaton())
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
