"""License notices in texts, found by MinHash over overlapping windows and confirmed by containment.

Templates and texts are taken as five-word shingles, without case and ending
punctuation. A template of n shingles is looked for in windows of two
neighbouring blocks of at least n shingles, so every occurrence lies whole in
one window. A window retrieves a template if they agree on any of the
minima under 32 permutations, each a band of its own. Where four fifths of a
template are there, the two share at least 0.19 of their shingles, and all 32
bands miss with a chance of about one in a thousand; a notice copied whole is
missed with less than one in ten thousand. What is retrieved is then checked exactly.

Notices of related licenses differ in a few words, so one place can match
several templates. It is reported as the one of which most is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import find_words, mixed, row_slices, run_hashes

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80
PERMUTATIONS = 32

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_ANY_LATER = "(at your option) any later version."
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: License and a notice that grants it, as authors write it in their files.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    *(
        (license, f"This work is licensed under the GNU {name}, version {version}.")
        for license, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    ),
    ("GPL-1.0", f"{_GNU.format('General Public License')}; either version 1, or {_ANY_LATER}"),
    ("GPL-2.0", f"{_GNU.format('General Public License')}; either version 2 of the License, or {_ANY_LATER}"),
    ("GPL-2.0", f"{_GNU.format('General Public License version 2')}."),
    ("GPL-2.0", f"{_GNU.replace('the GNU', 'version 2 of the GNU').format('General Public License')}."),
    ("GPL-3.0", f"{_GNU.replace('the GNU', 'version 3 of the GNU').format('General Public License')}."),
    ("LGPL-2.0", f"{_GNU.format('Library General Public License')}; either version 2 of the License, or {_ANY_LATER}"),
    ("LGPL-2.1", f"{_GNU.format('Lesser General Public License')}; either version 2.1 of the License, or {_ANY_LATER}"),
    ("LGPL-3.0", f"{_GNU.format('Lesser General Public License')}, either version 3 of the License, or {_ANY_LATER}"),
    ("AGPL-3.0", f"{_GNU.format('Affero General Public License')}, either version 3 of the License, or {_ANY_LATER}"),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code in ("BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((f"CC-{code}-3.0", f"Licensed under CC {code} 3.0.") for code in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International License") for code, name in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-3.0", f"Creative Commons {name} 3.0 Unported License") for code, name in _CREATIVE_COMMONS.items()),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "is marked with CC0 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "Licensed under the Eclipse Public License 2.0."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0 which"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0 which"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES',
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles that lie in one text, in order, and the bounds of each text in them."""
    words = find_words(texts, fold_case=True, skip_marks=True)
    sizes = np.maximum(words.counts() - SHINGLE_WORDS + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(bounds[-1]) + np.repeat(words.text_starts[:-1] - bounds[:-1], sizes)
    return run_hashes(words.hashes, SHINGLE_WORDS)[at], bounds


def _windows(hashes: np.ndarray, bounds: np.ndarray, templates: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """text, template, and bounds in hashes of every window that retrieves a template."""
    factors = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    low_bits = np.uint64(0xFFFF)
    by_block: dict[int, list[int]] = {}
    for t, own in enumerate(templates):
        by_block.setdefault(1 << int(np.ceil(np.log2(len(own)))), []).append(t)
    texts = np.arange(len(bounds) - 1)
    for block, wanted in by_block.items():
        blocks = -(-np.diff(bounds) // block)
        owner = np.repeat(texts, blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        heads = bounds[owner] + nth * block
        retrieved: dict[int, set[int]] = {t: set() for t in wanted}
        joined = np.append(owner[1:] == owner[:-1], False)
        for factor in factors if len(heads) else ():
            lows = np.minimum.reduceat(hashes * factor, heads)
            lows[joined] = np.minimum(lows[joined], lows[1:][joined[:-1]])
            minima = np.array([(templates[t] * factor).min() for t in wanted])
            # Few windows share their last bits with a template, so only those are held against each.
            known = np.zeros(1 << 16, dtype=bool)
            known[minima & low_bits] = True
            near = np.flatnonzero(known[lows & low_bits])
            for t, low in zip(wanted, minima, strict=True) if len(near) else ():
                retrieved[t].update(near[lows[near] == low].tolist())
        for t in wanted:
            for window in sorted(retrieved[t]):
                head, text = int(heads[window]), int(owner[window])
                yield text, t, head, min(head + 2 * block, int(bounds[text + 1]))


def _places(at: np.ndarray, found: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The positions of each occurrence of a template of `size` shingles, of which `found` stand at `at`, in order.

    An occurrence is the stretch, a quarter longer than the template at most, that holds most of it. If no such stretch
    holds enough but all together do, words were put in between, and all are one occurrence.
    """
    if 100 * len(np.unique(found)) < CONTAINED_PERCENT * size:
        return
    if len(np.unique(found)) == len(found):
        yield at
        return
    best = (0, 0, 0, 0)
    for start, end in enumerate(np.searchsorted(at, at + size + size // 4, side="right").tolist()):
        _, firsts = np.unique(found[start:end], return_index=True)
        last = start + int(firsts.max())
        best = max(best, (len(firsts), int(at[start] - at[last]), -start, last))
    count, _, start, last = best
    if 100 * count < CONTAINED_PERCENT * size:
        yield at
        return
    yield from _places(at[:-start], found[:-start], size) if start else ()
    yield at[-start : last + 1]
    yield from _places(at[last + 1 :], found[last + 1 :], size)


def _best_matches(matches: list[tuple[int, int, str, float, set[int]]]) -> list[tuple[int, int, str, float, set[int]]]:
    """The matches (first, last, license, containment, positions) of a text without those whose words match another license better."""
    kept: list = []
    group: list = []
    end = -1
    for match in [*sorted(matches, key=lambda m: m[:4]), None]:
        if match is None or match[0] > end:
            best: list = []
            for one in sorted(group, key=lambda m: (-m[3], -len(m[4]))):
                if not any(one[2] != b[2] and 2 * len(one[4] & b[4]) >= min(len(one[4]), len(b[4])) for b in best):
                    best.append(one)
            kept += best
            group = []
        if match:
            group.append(match)
            end = max(end, match[1])
    return kept


def _notices(hashes: np.ndarray, bounds: np.ndarray, templates: list[np.ndarray], names: list[str]) -> Iterator[list]:
    """text, license, first and last shingle in the text, and containment of every notice."""
    by_text: dict[int, list] = {}
    for text, t, head, end in _windows(hashes, bounds, templates):
        inside = hashes[head:end]
        hits = np.flatnonzero(np.isin(inside, templates[t]))
        for place in _places(hits, inside[hits], len(templates[t])):
            share = len(np.unique(inside[place])) / len(templates[t])
            at = place + head - int(bounds[text])
            by_text.setdefault(text, []).append((int(at[0]), int(at[-1]), names[t], share, set(at.tolist())))
    for text, matches in sorted(by_text.items()):
        merged: list[list] = []
        for name, first, last, share in sorted((m[2], m[0], m[1], m[3]) for m in _best_matches(matches)):
            if merged and merged[-1][1] == name and first < merged[-1][3] + SHINGLE_WORDS:
                merged[-1][3:] = [max(last, merged[-1][3]), max(share, merged[-1][4])]
            else:
                merged.append([text, name, first, last, share])
        yield from merged


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """doc_id, license, first_word, last_word (from 0), containment: a row per notice found in a text.

    Matches of one license that overlap are one notice, with the best containment. Words that match several licenses count
    for the one with the highest containment. Null texts and texts of fewer than five
    words have none. Each row is searched by itself, so repeated rows repeat their notices. Templates need five words or more.
    """
    shingled, template_bounds = _shingles(pa.array([text for _, text in templates]))
    patterns = [np.unique(shingled[a:b]) for a, b in zip(template_bounds[:-1], template_bounds[1:], strict=True)]

    names = [name for name, _ in templates]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                found = [[*n[:3], n[3] + SHINGLE_WORDS - 1, n[4]] for n in _notices(*_shingles(rows.column("text")), patterns, names)]
                owners, *rest = zip(*found, strict=True) if found else ((), (), (), (), ())
                columns = [rows.column("doc_id").take(pa.array(owners, type=pa.int64()))]
                columns += [pa.array(x, type=t) for x, t in zip(rest, (pa.string(), pa.int64(), pa.int64(), pa.float64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "first_word", "last_word", "containment"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, license string, first_word long, last_word long, containment double")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The license notices in the texts of the table."""
    return license_notices(spark.read.parquet(f"{source}/documents.parquet"))
