"""License notices: exact, edited and absent ones."""

from __future__ import annotations

import random
import textwrap

import pytest

from fathom.llm.licenses import TEMPLATES, Scanner, find_licenses

SCHEMA = "doc_id long, text string, license string"
FILLER = "Some text about ships and weather that says nothing of terms.\n"


def test_finds_exact_and_edited_notices(spark):
    edited = TEMPLATES["MIT (full)"].replace("free of charge, ", "").replace("publish, ", "publish, show, ")
    rows = [
        (1, FILLER * 3 + TEMPLATES["Apache-2.0"]), (2, edited), (3, FILLER + "We renew your driving license today."),
        (4, None), (5, ""), (6, FILLER * 20_000 + "All rights reserved.\n" + FILLER), (7, FILLER),
        (8, "copyright"), (9, TEMPLATES["MIT"]), (9, TEMPLATES["MIT"]), (None, TEMPLATES["CC-BY-NC-4.0"]),
    ]
    df = spark.createDataFrame([(*r, "own column") for r in rows], SCHEMA)
    got = find_licenses(df).collect()
    found = {}
    for r in got:
        found.setdefault(r["doc_id"], []).append(r["license"])
    assert found == {1: ["Apache-2.0"], 2: ["MIT (full)"], 6: ["all rights reserved"], 9: ["MIT", "MIT"],
                     None: ["CC-BY-NC-4.0"]}
    told = next(r for r in got if r["doc_id"] == 2)
    assert told["differences"] == ["-free", "-of", "-charge", "+show"] and told["wording"] < 1
    assert next(r for r in got if r["doc_id"] == 1)["line"] == 3
    assert find_licenses(df.limit(0)).count() == 0


def test_every_template_is_found_as_itself(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEMPLATES.values())], "doc_id long, text string")
    best = {}
    for r in find_licenses(df).filter("wording = 1").collect():
        best.setdefault(r["doc_id"], set()).add(r["license"])
    assert all(name in best[i] for i, name in enumerate(TEMPLATES))


@pytest.mark.parametrize("width", [40, 78])
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_finds_long_notices_in_wrapped_lines(spark, width, mark):
    names = ["MIT (full)", "Apache-2.0 (header)", "GPL-3.0 (header)"]
    wrap = textwrap.TextWrapper(width, initial_indent=mark, subsequent_indent=mark, break_long_words=False,
                                break_on_hyphens=False)
    rows = [(i, FILLER * 3 + wrap.fill(TEMPLATES[n]) + "\n" + FILLER) for i, n in enumerate(names)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["license"], r["wording"]) for r in got) == [
        (i, 3, n, 1.0) for i, n in enumerate(names)]


def test_finds_every_notice_of_a_text(spark):
    text = "\n".join([TEMPLATES["MIT (full)"], FILLER + TEMPLATES["MIT"], TEMPLATES["MIT (full)"]])
    got = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r["line"], r["license"]) for r in got] == [(0, "MIT (full)"), (2, "MIT"), (3, "MIT (full)")]


def test_finds_the_apache_header_as_files_carry_it(spark):
    text = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
    got = find_licenses(spark.createDataFrame([(1, FILLER + text)], "doc_id long, text string")).collect()
    assert [(r["line"], r["license"], r["wording"]) for r in got] == [(1, "Apache-2.0 (header)", 1.0)]


def test_finds_a_notice_after_many_copyright_lines(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)).title() for _ in range(160)]  # made up
    lines = [f"Copyright (c) {draw.randrange(1980, 2026)} {a} {b}" for a, b in zip(names[::2], names[1::2])]
    rows = [(n, "\n".join([*lines[:n], textwrap.fill(TEMPLATES["GPL-3.0 (header)"], 78)])) for n in (0, 20, 40, 80)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in got) == [(n, n, "GPL-3.0 (header)") for n, _ in rows]


def test_tells_licenses_and_versions_apart(spark):
    gpl, apache = TEMPLATES["GPL-3.0 (header)"], TEMPLATES["Apache-2.0 (header)"]
    bsd = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """\
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    warranty = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    expected = {
        gpl.replace("version 3", "version 2"): ["GPL-2.0 (header)"],
        gpl.replace("GNU General", "GNU Affero General"): ["AGPL-3.0 (header)"],
        gpl.replace("version 3", "version 7"): [],
        apache.replace("2.0", "1.1"): [],
        bsd + warranty: ["BSD-2-Clause (full)"],
        bsd + names + warranty: ["BSD-3-Clause (full)"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
            ["CC-BY-SA-4.0 (long)"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0 (tag)", "MIT (tag)"],
        "Distributed under the GNU GPL v3.0.": ["GPL-3.0 (GPL 3)"],
    }
    df = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {i: [] for i in range(len(expected))}
    for r in find_licenses(df).collect():
        found[r["doc_id"]].append(r["license"])
    assert [sorted(f) for f in found.values()] == list(expected.values())


class Constant:
    """Stands in for a compressor that finds nothing."""

    def compress(self, data):
        return b"0" * 50


@pytest.mark.parametrize("name", ["all rights reserved", "MIT", "Apache-2.0"])
def test_candidates_come_from_compression(name):
    text = f"some words before it\n{TEMPLATES[name]}\nand some after it"
    scanner = Scanner(TEMPLATES)
    assert [found[1] for found in scanner.scan(text)] == [name]
    scanner.given[name] = scanner.plain  # as if the template didn't help
    assert name not in [found[1] for found in scanner.scan(text)]
    scanner.plain, scanner.given = Constant(), dict.fromkeys(scanner.given, Constant())
    assert list(scanner.scan(text)) == []


def test_the_template_that_saves_most_wins():
    scanner = Scanner({"short": "licensed under the river license", "long": "licensed under the river license version 2"})
    assert [f[1] for f in scanner.scan("this is licensed under the river license version 2 and more")] == ["long"]
    assert [f[1] for f in scanner.scan("this is licensed under the river license and more")] == ["short"]
