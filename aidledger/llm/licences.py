"""Licence notices inside documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aidledger.llm.tables import read_corpus
from aidledger.llm.words import bare_words, hash_strings, mix, text_slices

LEAST_DICE = 0.85
# Usual notices of common licences, and the opening of their texts where it is what people copy.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "ISC": "Released under the ISC License",
    "Zlib text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"),
    "Unlicense text": "This is free and unencumbered software released into the public domain",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "Apache-2.0 title": "Apache License Version 2.0, January 2004",
    "MPL-2.0 title": "Mozilla Public License Version 2.0 1. Definitions",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",  # names of author and work stand around it
    "CC0-1.0 title": "CC0 1.0 Universal Statement of Purpose",
}
# The version lines under the titles of the GNU licences' own texts.
_GNU_DATES = {"GPL-1.0": "Version 1, February 1989", "GPL-2.0": "Version 2, June 1991", "GPL-3.0": "Version 3, 29 June 2007",
              "LGPL-2.1": "Version 2.1, February 1999", "LGPL-3.0": "Version 3, 29 June 2007",
              "AGPL-3.0": "Version 3, 19 November 2007"}
# Names that source files give after "SPDX-License-Identifier:", besides those of versions and variants below.
_IDENTIFIERS = ["Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "BSL-1.0", "MPL-1.1", "MPL-2.0",
                "EPL-1.0", "EPL-2.0", "CC0-1.0"]
_GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _add_versions() -> None:
    """The notices of licences that come in several versions and variants."""
    texts = set(TEMPLATES.values())

    def add(name: str, kind: str, text: str) -> None:
        if text not in texts:
            TEMPLATES[f"{name} {kind}" if name in TEMPLATES else name] = text

    for short, (title, versions) in _GNU.items():
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            add(name, "notice", f"This work is licensed under the GNU {title} Public License, version {version}")
            header = TEMPLATES["GPL header"].replace("GNU General", f"GNU {title}").replace("version 3", f"version {version}")
            add(name, "header", header)
            add(name, "title", f"GNU {title} Public License {_GNU_DATES[name]}")
            for identifier in (name, f"{name}-only", f"{name}-or-later"):
                add(identifier, "identifier", f"SPDX-License-Identifier: {identifier}")
    for short, title in _COMMONS.items():
        for version, place in _COMMONS_VERSIONS.items():
            name = f"CC-{short}-{version}"
            add(name, "notice", f"This work is licensed under a Creative Commons {title} {version} {place} License")
            add(name, "short", f"Licensed under CC {short} {version}")
            add(name, "identifier", f"SPDX-License-Identifier: {name}")
        add(f"CC-{short}-4.0", "title", f"Creative Commons {title} 4.0 International Public License")
    for identifier in _IDENTIFIERS:
        add(identifier, "identifier", f"SPDX-License-Identifier: {identifier}")


_add_versions()


def _bigrams(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


class LicenceScanner:
    """Finds passages of a text that match a template; see ``scan_licences``."""

    def __init__(self, templates: Mapping[str, str] = TEMPLATES, least: float = LEAST_DICE):
        self.least, self.templates = least, []
        for name, text in templates.items():
            codes, _, words = bare_words(pa.array([text]))
            self.templates.append((name, Counter(_bigrams(hash_strings(words)[codes]).tolist())))
        self.telling = {name: self._telling(name, own) for name, own in self.templates}
        self.holders: dict[int, list[int]] = {}
        for i, (_, template) in enumerate(self.templates):
            for bigram in template:
                self.holders.setdefault(bigram, []).append(i)
        self.known = np.unique(np.concatenate([np.fromiter(t, np.uint64) for _, t in self.templates]))

    def _telling(self, name: str, own: Counter) -> set[int]:
        """Bigrams that tell a template from nearly equal ones of other licences; a passage must have them all."""
        near = [other for n, other in self.templates if n.partition(" ")[0] != name.partition(" ")[0]
                and 2 * (own & other).total() >= (self.least - 0.1) * (own.total() + other.total())]
        return set().union(*(own.keys() - other.keys() for other in near))

    def matches(self, bigrams: np.ndarray, at: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        """Best passages of one text (its bigrams, and where those that any template has are), the best match first.

        Two bigram bags of sizes ``m`` and ``n`` reach at most ``2 * min(m, n) / (m + n)``: that bounds
        the passages worth looking at for a template, and drops templates larger than the text's hits allow.
        """
        found, places = [], {}
        for position, bigram in zip(at.tolist(), bigrams[at].tolist(), strict=True):
            for i in self.holders[bigram]:
                places.setdefault(i, []).append(position)
        for i, positions in places.items():
            name, template = self.templates[i]
            size = template.total()
            need = self.least * size / (2 - self.least)
            if len(positions) < need:
                continue
            hits = np.array(positions)
            longest = int(size * (2 - self.least) / self.least)
            ends = np.searchsorted(hits, hits + longest)
            for i in np.flatnonzero(ends - np.arange(len(hits)) >= need):
                for j in range(i + int(np.ceil(need)), ends[i] + 1):
                    start, end = int(hits[i]), int(hits[j - 1]) + 1
                    passage = Counter(bigrams[start:end].tolist())
                    dice = 2 * (passage & template).total() / (end - start + size)
                    if dice >= self.least and self.telling[name] <= passage.keys():
                        found.append((dice, size, name, start, end))
        taken: list[tuple[int, int]] = []
        for dice, _, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                yield name, dice, start, end - start + 1

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, str, float, int, int]]:
        codes, starts, words = bare_words(texts)
        if len(codes) < 2:
            return
        bigrams = _bigrams(hash_strings(words)[codes])
        place = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == bigrams)
        owner = np.searchsorted(starts, hits, side="right") - 1
        hits, owner = hits[hits + 1 < starts[owner + 1]], owner[hits + 1 < starts[owner + 1]]
        for row in np.unique(owner):
            own = hits[slice(*np.searchsorted(owner, [row, row + 1]))] - starts[row]
            for match in self.matches(bigrams[starts[row]:starts[row + 1] - 1], own):
                yield int(row), *match


def scan_licences(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                  least: float = LEAST_DICE) -> DataFrame:
    """Licence notices in every whole text, one row per notice.

    Words are lower-cased and freed of punctuation; a passage matches a template if the Dice
    coefficient of their word bigrams is at least ``least``. Passages don't overlap: the best
    match wins, then the longer template. Versions and variants of a licence are told apart by
    the words in which their notices differ. Returns ``doc_id``, ``licence``, ``dice``,
    ``first_word`` and ``words`` (the passage, counted in words). Null and empty texts have no
    notices; repeated rows are reported as often as they occur; other columns are ignored.
    """
    scanner = LicenceScanner(templates, least)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(scanner(batch.column("text")))
            if found:
                row, licence, dice, first, words = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(licence), pa.array(dice),
                     pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                    names=["doc_id", "licence", "dice", "first_word", "words"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licence string, dice double, first_word long, words long")


def licence_notices(spark, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_corpus(spark, root, "documents"))
