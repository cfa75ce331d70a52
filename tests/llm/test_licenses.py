"""Licence notices in made-up texts against a plain shingle count."""

import random
import re

from roadrisk.llm.licenses import TEMPLATES, license_notices


def words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def shingles(text: str) -> set:
    w = words(text)
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)}


def test_finds_notices_anywhere_in_a_text(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    docs = []
    for i in range(240):
        text = TEMPLATES[i % len(TEMPLATES)][1]
        if i % 3 == 1:
            text = text.upper().replace(" ", " \n* ")
        if i % 3 == 2:
            text = " ".join(text.split()[:len(text.split()) * 2 // 3])
        docs.append((i, f"{filler(rng.randint(0, 400))} {text} {filler(rng.randint(0, 400))}", "share"))
    docs += [(900, None, None), (901, "", None), (902, "MIT", None), (None, TEMPLATES[0][1], None), (0, docs[0][1], None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, share string")
    # whole texts carry their own licence and no similar one; shortened ones what is still there
    expected = {(i, TEMPLATES[i % len(TEMPLATES)][0]) for i in range(240) if i % 3 < 2} | {(None, TEMPLATES[0][0])}
    expected |= {(i, name) for i, text, _ in docs[2:240:3] for name, t in TEMPLATES
                 if len(shingles(t) & shingles(text)) >= 0.8 * len(shingles(t))}
    assert {(r.doc_id, r.license_id) for r in license_notices(frame).collect()} == expected
    assert license_notices(frame.limit(0)).count() == 0


def test_tells_similar_licences_apart(spark):
    bsd = {name: text for name, text in TEMPLATES if name.startswith("BSD")}
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = [("licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
             ("licensed under the GNU General Public License, version 1", set()),
             (gnu.format("General Public License", "3"), {"GPL-3.0-or-later"}),
             (gnu.format("General Public License", "2"), {"GPL-2.0-or-later"}),
             (gnu.format("Lesser General Public License", "2.1"), {"LGPL-2.1-or-later"}),
             (gnu.format("Affero General Public License", "3"), {"AGPL-3.0-or-later"}),
             (bsd["BSD-2-Clause"], {"BSD-2-Clause"}), (bsd["BSD-3-Clause"], {"BSD-3-Clause"}),
             (" ".join(bsd.values()), set(bsd)), ("Licensed under CC BY-NC-SA 4.0.", {"CC-BY-NC-SA-4.0"})]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = [set() for _ in cases]
    for r in license_notices(frame).collect():
        found[r.doc_id].add(r.license_id)
    assert found == [names for _, names in cases]
