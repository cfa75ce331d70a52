"""Licence notices and texts in documents, by MinHash over overlapping windows and exact containment.

Texts are compared as words without case and punctuation, in shingles of five.
Each template is sought in windows twice its size that overlap by half, so a whole
copy always lies inside one window and makes up at least a third of what the window
and the template hold together. ``HASHES`` bands of one minimum each then retrieve
the template with probability above 0.999. A retrieved window is verified by
counting the template's shingles in it; ``MIN_SHARE`` of them must be there.

Many licences differ in a word or two, such as the version, "Lesser" or "Affero". So
more than half of the shingles that set a template apart from each similar one must be
there too. Where a template is part of a longer one, it counts only if the document
has more copies of it than of the longer one.

Null and empty texts hold no licence. A document that names a licence several times
has one row for it, as have repeated rows of one ``doc_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textblocks import TextBlock, mix64, text_blocks, words_of

SHINGLE, HASHES, MIN_SHARE = 5, 20, 0.8

_GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3")]
_GNU_DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007",
              "AGPL-3.0": "19 November 2007"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")

#: Notices and texts by SPDX identifier; long texts by the passage they open with.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
                "that creates, contributes to the creation of, or owns Covered Software."),
    *((name, f"licensed under the GNU {title}, version {version}") for name, title, version in _GNU),
    *((name, f"GNU {title} Version {version}, {_GNU_DATES[name]}") for name, title, version in _GNU),
    *((f"{name}-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                           f"GNU {title} as published by the Free Software Foundation, either version {version} of the "
                           "License, or (at your option) any later version.")
      for name, title, version in _GNU),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
]

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[65:91] = _PLAIN[97:123] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)
_SALTS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64))


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of the shingle at every word that has enough words after it."""
    words = words_of(TextBlock(block.first_row, _PLAIN[block.data], block.offsets))
    n = max(len(words.hash) - SHINGLE + 1, 0)
    value = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        value = mix64(value * np.uint64(31) + words.hash[k:k + n])
    whole = words.row[:n] == words.row[SHINGLE - 1:SHINGLE - 1 + n]
    return value[whole], words.row[:n][whole]


@dataclass
class Template:
    """A licence text: its distinct shingles, the smallest of each hash, and the window it is sought in.

    ``apart`` holds the shingles that each similar text lacks, ``longer`` those that longer texts have besides all of these.
    """

    license_id: str
    shingles: np.ndarray
    minima: np.ndarray
    window: int
    apart: list[np.ndarray] = field(default_factory=list)
    longer: list[np.ndarray] = field(default_factory=list)


def _templates(texts: list[tuple[str, str]]) -> list[Template]:
    made = []
    for license_id, text in texts:
        for block in text_blocks(pa.array([text])):
            shingles = _shingles(block)[0]
            if len(shingles):
                distinct = np.unique(shingles)
                minima = np.array([mix64(distinct ^ s).min() for s in _SALTS])
                made.append(Template(license_id, distinct, minima, 1 << int(np.ceil(np.log2(2 * len(shingles))))))
    for t in made:
        for other in made:
            own = np.setdiff1d(t.shingles, other.shingles)
            if other.license_id != t.license_id and len(own) <= len(t.shingles) / 2:
                if len(own):
                    t.apart.append(own)
                elif len(other.shingles) > len(t.shingles):
                    t.longer.append(np.setdiff1d(other.shingles, t.shingles))
    return made


def _copies(sought: np.ndarray, shingles: np.ndarray) -> float:
    """How often a text with the shingles ``sought`` stands among ``shingles``."""
    found = np.sort(shingles[np.isin(shingles, sought)])
    return float(np.median(np.searchsorted(found, sought, side="right") - np.searchsorted(found, sought)))


def _hits(block: TextBlock, templates: list[Template]):
    """(row, licence, share) of templates that a window of the block contains."""
    shingles, row = _shingles(block)
    if not len(shingles):
        return
    sizes = sorted({t.window for t in templates})
    retrieved: dict[int, set[int]] = {k: set() for k in range(len(templates))}
    low_bits = np.uint64(0xFFFF)
    for salt_at, salt in enumerate(_SALTS):
        hashed, width = mix64(shingles ^ salt), 1
        for size in sizes:
            step = size // 2
            # minima of half windows, then of each half with the next
            pad = -len(hashed) % (step // width or 1)
            halves = np.append(hashed, np.full(pad, ~np.uint64(0))).reshape(-1, step // width or 1).min(axis=1)
            hashed, width = halves, step
            windows = np.minimum(halves, np.append(halves[1:], ~np.uint64(0)))
            sought = {k: t.minima[salt_at] for k, t in enumerate(templates) if t.window == size}
            # few windows share their low bits with a template, and only those are compared with each
            possible = np.zeros(1 << 16, bool)
            possible[[int(m & low_bits) for m in sought.values()]] = True
            at = np.flatnonzero(possible[windows & low_bits])
            for k, least in sought.items():
                retrieved[k].update(at[windows[at] == least].tolist())
    for k, t in enumerate(templates):
        for w in sorted(retrieved[k]):
            part = slice(w * t.window // 2, w * t.window // 2 + t.window)
            for r in np.unique(row[part]):
                here = shingles[part][row[part] == r]
                share = np.isin(t.shingles, here).mean()
                if share < MIN_SHARE or any(np.isin(own, here).mean() <= 0.5 for own in t.apart):
                    continue
                whole = shingles[slice(*np.searchsorted(row, [r, r + 1]))] if t.longer else here
                if all(_copies(t.shingles, whole) > _copies(rest, whole) for rest in t.longer):
                    yield int(r), t.license_id, float(share)


def license_notices(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each document and licence it carries: ``doc_id, license_id, share`` of the template found."""
    templates = _templates(texts or TEMPLATES)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for block in text_blocks(batch.column("text")):
                rows = [(ids[block.first_row + r], *rest) for r, *rest in _hits(block, templates)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.string(), pa.float64()))], ["doc_id", "license_id", "share"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, license_id string, share double")
            .groupBy("doc_id", "license_id").agg(F.max("share").alias("share")))
