"""Licence notices in documents, aligned with templates.

Patience alignment: words that occur once in the text and once in the template are anchors; the
longest sequence of anchors in the same order in both is fixed, and the gaps between them are
aligned the same way. The share of template words that find their place is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm import words as w

#: Texts of common licence notices, without names and years.
TEMPLATES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software.""",
    "MIT-short": "Released under the MIT License.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "Apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version. This program is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details.""",
    "GPL-3.0-short": "This work is licensed under the GNU General Public License, version 3.",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the
Eclipse Public License 2.0 which is available at""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0": """has waived all copyright and related or neighboring rights to this work""",
    "CC0-1.0-short": "CC0 1.0",
}
TEMPLATES["BSD-3-Clause"] = TEMPLATES["BSD"] + """ Neither the name of the copyright holder nor the names
of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

# The GNU licences share one notice, but for their name and version.
for _id, _kind, _version in [("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                             ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    for _form in ("", "-short"):
        TEMPLATES[_id + _form] = (TEMPLATES["GPL-3.0" + _form].replace("General", _kind + "General")
                                  .replace("version 3", f"version {_version}"))

#: Names by which short notices call a licence, after "under the".
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU GPL v2", "GPLv2 License", "GPL-2.0 License"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU GPL v3", "GPLv3 License", "GPL-3.0 License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "LGPL-2.1 License"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "LGPLv3 License", "LGPL-3.0 License"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "AGPLv3 License", "AGPL-3.0 License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
}
for _id, _names in NAMES.items():
    TEMPLATES[f"{_id}-tag"] = f"SPDX-License-Identifier: {_id}"
    for _i, _name in enumerate(_names):
        TEMPLATES[f"{_id}-name" + (f"-{_i + 1}" if _i else "")] = f"under the {_name}"

# Creative Commons: every licence in every version, by its full name and by its abbreviation.
for _id, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                   "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                   "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported",
                             "4.0": "International"}.items():
        _full = f"Creative Commons {_name} {_version}"
        TEMPLATES |= {
            f"CC-{_id}-{_version}": f"This work is licensed under a {_full} {_scope} License.",
            f"CC-{_id}-{_version}-name": _full,
            f"CC-{_id}-{_version}-short": f"Licensed under CC {_id} {_version}.",
            f"CC-{_id}-{_version}-tag": f"CC {_id} {_version}",
        }
SEED_WORDS = 3


def _longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest rising subsequence."""
    piles, tops, before = [], [], []
    for i, value in enumerate(values):
        at = bisect_left(piles, value)
        before.append(tops[at - 1] if at else -1)
        piles[at:at + 1], tops[at:at + 1] = [value], [i]
    found, i = [], tops[-1] if tops else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Aligned places (in text, in template), rising in both."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once, place = Counter(text[a:a_end]), {}
        for i in range(b, b_end):
            place[template[i]] = -1 if template[i] in place else i
        anchors = [(i, place[text[i]]) for i in range(a, a_end)
                   if once[text[i]] == 1 and place.get(text[i], -1) >= 0]
        anchors = [anchors[i] for i in _longest_rising([y for _, y in anchors])]
        found += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(edges, edges[1:])]
    return sorted(found)


def word_hashes(texts: w.Texts) -> tuple[w.Words, np.ndarray]:
    words = w.find_words(texts, w.ALPHANUMERIC)
    return words, w.hash_words(texts.data, words, w.FOLDED_VALUES)


def notices(text: np.ndarray, places: np.ndarray, offsets: np.ndarray, template: np.ndarray,
            least: float) -> list[tuple[int, int, float]]:
    """Places (start, end, coverage) where the template stands.

    ``places`` are where the text shares seeds with it, in order, and ``offsets`` where these lie
    in the template. Seeds of one copy agree about where it starts, so copies that follow each
    other closely are aligned one by one. Seeds that no copy holds then are looked at again with
    all text around them, for notices with much text in between; those further apart than the
    template is long belong to different notices.
    """
    found, size, words = [], len(template), template.tolist()

    def search(low: int, high: int) -> int:
        """Add the notice in text[low:high], if any, and return its end."""
        aligned = align(text[low:high].tolist(), words)
        if not aligned or len(aligned) < least * size:
            return high
        start, end = low + aligned[0][0], low + aligned[-1][0] + 1
        # An outer word may have found its place in the next copy: take the shortest stretch.
        tight = False
        while not tight:
            tight = True
            for a, b in ((start + 1, end), (start, end - 1)):
                shorter = align(text[a:b].tolist(), words)
                if len(shorter) >= len(aligned):
                    aligned, tight = shorter, False
                    start, end = a + aligned[0][0], a + aligned[-1][0] + 1
                    break
        found.append((start, end, len(aligned) / size))
        return end

    starts = np.sort(places - offsets)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(starts, starts[first] + size // 2, "right"))
        start = int(starts[(first + last) // 2])
        search(max(0, start - size // 4), max(0, start + size + size // 4))
        first = last
    begins = np.array(sorted(a for a, _, _ in found), np.int64)
    ends = np.array(sorted(b for _, b, _ in found), np.int64)
    before = np.searchsorted(ends, places, "right")
    free = np.searchsorted(begins, places, "right") == before
    places, before = places[free], before[free]
    cuts = np.flatnonzero((np.diff(places) > size) | (np.diff(before) > 0)) + 1
    for group, n in zip(np.split(places, cuts), np.split(before, cuts)):
        if len(group):
            low = max(int(ends[n[0] - 1]) if n[0] else 0, int(group[0]) - size)
            high = min(int(begins[n[0]]) if n[0] < len(begins) else len(text),
                       int(group[-1]) + SEED_WORDS + size)
            while low < high:
                low = search(low, high)
    return found


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None,
                  coverage: float = 0.9) -> DataFrame:
    """One row per notice: doc_id, license, coverage, start_word and end_word.

    Words are runs of letters, digits and characters beyond ASCII, whatever their ASCII case. A
    notice counts if ``coverage`` of the template's words are there in order and three of them
    stand together somewhere. Where notices overlap, the one with most aligned words is returned,
    and of equals the one with the larger share. Null and empty texts have none; repeated rows have
    theirs each.
    """
    names, seeds, offsets, hashes = [], [], [], []
    for name, text in (templates or TEMPLATES).items():
        data = np.frombuffer(text.encode(), np.uint8)
        _, own = word_hashes(w.Texts(data, np.array([0, len(data)])))
        names.append(name)
        hashes.append(own)
        keys, first = np.unique(w.windows(np.zeros(len(own), np.int64), own, SEED_WORDS)[1],
                                return_index=True)
        seeds.append(keys)
        offsets.append(first)
    every = np.unique(np.concatenate(seeds))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in w.blocks(batches):
            words, own = word_hashes(texts)
            first, keys = w.windows(words.row, own, SEED_WORDS)
            shared = np.isin(keys, every)
            first, keys = first[shared], keys[shared]
            rows, found = [], []
            for row in np.unique(words.row[first]).tolist():
                start, end = np.searchsorted(words.row, [row, row + 1])
                mine = words.row[first] == row
                at, own_keys = first[mine] - start, keys[mine]
                hits = [(-round(share * len(hashes[i])), -share, b - a, a, b, names[i])
                        for i in range(len(names))
                        if (hit := np.isin(own_keys, seeds[i])).any()
                        for a, b, share in notices(
                            own[start:end], at[hit], offsets[i][np.searchsorted(seeds[i], own_keys[hit])],
                            hashes[i], coverage)]
                taken: list[tuple[int, int]] = []
                for _, share, _, a, b, name in sorted(hits):
                    if all(b <= x or a >= y for x, y in taken):
                        taken.append((a, b))
                        rows.append(row)
                        found.append((name, -share, a, b))
            columns = list(zip(*found)) or [[], [], [], []]
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                ["doc_id", "license", "coverage", "start_word", "end_word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, license string, coverage double, start_word bigint, end_word bigint")
