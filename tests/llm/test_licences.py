"""Notices in made-up texts."""

from __future__ import annotations

from aidledger.llm.licences import TEMPLATES, scan_licences
from tests.llm.conftest import prose


def test_finds_notices_and_nothing_else(spark, odd_documents):
    rows = [(i, f"{prose(i, 50)}\n{text}\n{prose(i + 50, 50)}") for i, text in enumerate(TEMPLATES.values())]
    rows += [(1000, "Released  under the MIT license!"), (1001, "under the licence of the public version"),
             (1002, TEMPLATES["BSD"].replace("binary", "object")), (1003, (TEMPLATES["MIT"] + ". ") * 2)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(i, name) for i, name in enumerate(TEMPLATES)] + [(1000, "MIT"), (1002, "BSD"), (1003, "MIT"), (1003, "MIT")]
    assert sorted((r.doc_id, r.licence) for r in found) == expected
    first = next(r for r in found if r.doc_id == 0)
    assert (first.first_word, first.words, first.dice) == (50, 7, 1.0)
    assert scan_licences(odd_documents).count() == 0


def test_tells_versions_and_variants_apart(spark):
    work = "This work is licensed under "
    texts = {"CC-BY-SA-4.0": work + "a Creative Commons Attribution-ShareAlike 4.0 International License",
             "GPL-2.0": work + "the GNU General Public License, version 2", "ISC": "Released under the ISC License",
             "LGPL-2.1": work + "the GNU Lesser General Public License, version 2.1",
             "": work + "the GNU General Public License, version 9"}
    found = scan_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, name in enumerate(texts) if name]


def test_finds_short_forms_and_openings_of_licence_texts(spark):
    texts = {
        "MIT identifier": "# SPDX-License-Identifier: MIT\nimport os",
        "GPL-2.0-or-later": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "GPL-3.0 title": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
        "LGPL-3.0 title": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007",
        "Apache-2.0 title": "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/",
        "CC0-1.0": "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.",
        "": "SPDX-License-Identifier: see below"}
    found = scan_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, name in enumerate(texts) if name]
