"""Find license notices in documents, also when they were edited.

Templates are known notices.  Their word triples are hashed and winnowed: of
each few in a row, the smallest hash is kept.  An inverted index leads from these
fingerprints to places in the templates.  Each document's triples are looked
up, a hit proposes where the notice would begin, and a banded alignment of the
template's words with the document's there reports how much of it is present
and where.  Numbers must all be present, so that one version of a license is never
taken for another.  Where several notices fit, the one that explains most words
is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reportkit.llm.words import Words, read_words, window_hashes
from reportkit.session import read_table

# Notices as their publishers word them.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:""",
    "MIT-reference": "Released under the MIT License.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    "Apache-2.0-reference": "Licensed under the Apache License, Version 2.0.",
    "Apache-1.1-reference": "Licensed under the Apache License, Version 1.1.",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This library is free software: you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "GPL-3.0-reference": "GNU General Public License, version 3",
    "GPL-2.0-reference": "GNU General Public License, version 2",
    "LGPL-3.0-reference": "GNU Lesser General Public License, version 3",
    "LGPL-2.1-reference": "GNU Lesser General Public License, version 2.1",
    "AGPL-3.0-reference": "GNU Affero General Public License, version 3",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    "MPL-2.0-reference": "Mozilla Public License, version 2.0",
    "MPL-1.1-reference": "Mozilla Public License, version 1.1",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0""",
    "EPL-1.0": """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v1.0""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "CC-BY-NC-4.0-reference": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0-reference": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0-reference": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0-reference": "Licensed under CC BY-ND 4.0.",
    "CC-BY-3.0-reference": "Licensed under CC BY 3.0.",
    "CC-BY-SA-3.0-reference": "Licensed under CC BY-SA 3.0.",
    "reserved": "All rights reserved.",
}
GRAM_WORDS = 3
WINNOW = 2                # neighbouring triples of which one is kept
BAND = 4                  # words that may be added or missing along the way
MIN_COVERAGE = 0.85
MARKS = np.isin(np.arange(256), list(b".,;:!?()[]\"'"))


def _plain_hashes(words: Words) -> np.ndarray:
    """Word hashes without case and without marks around a word."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        ends -= (ends - starts > 1) & MARKS[words.data[ends - 1]]
        starts += (ends - starts > 1) & MARKS[words.data[starts]]
    return Words(words.row, words.data, starts, ends, words.first, words.offsets).hashes(lower=True)


def align(template: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """Most template words found in ``text`` in order, and the words from the first to the
    last of them (begin, end).  Word ``i`` of the template is sought up to ``band`` places
    from place ``i + band`` of the text."""
    best = [(0, -1, -1)] * (2 * band + 2)     # (found, -begin, -end), by distance from the diagonal
    for i, word in enumerate(template):
        row = [(0, -1, -1)] * (2 * band + 2)
        for shift in range(2 * band + 1):
            at = i + shift
            options = [best[shift + 1]]       # this template word is missing
            if shift:
                options.append(row[shift - 1])        # the text has a word more
            if at < len(text) and text[at] == word:
                found, begin, _ = best[shift]
                options.append((found + 1, begin if found else -at - 1, -at - 1))
            row[shift] = max(options)
        best = row
    found, begin, end = max(best)
    return found, -begin - 1, -end


class TemplateIndex:
    """Fingerprints of all templates and the places they come from."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        self.words = [_plain_hashes(w) for t in templates.values() for w in read_words(pa.array([t]))]
        self.numbers = [own[[any(c.isdigit() for c in word) for word in text.split()]]
                        for own, text in zip(self.words, templates.values())]
        places = []
        for template, hashes in enumerate(self.words):
            grams = window_hashes(hashes, GRAM_WORDS)
            kept = {i + int(np.argmin(grams[i:i + WINNOW])) for i in range(max(1, len(grams) - WINNOW + 1))}
            places += [(int(grams[i]), template, i) for i in sorted(kept) if i < len(grams)]
        places.sort()
        self.grams = np.array([g for g, _, _ in places], np.uint64)
        self.places = [(t, i) for _, t, i in places]

    def find(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, template, words found, begin, end) for the best notice of every place."""
        best: dict[int, list[tuple[int, int, int, int, int]]] = {}
        for text, template, found, begin, end in self._alignments(words):
            best.setdefault(text, []).append((-found, len(self.words[template]), begin, end, template))
        for text, notices in best.items():
            taken: list[tuple[int, int]] = []
            for found, _, begin, end, template in sorted(notices):
                if all(end <= b or begin >= e for b, e in taken):
                    taken.append((begin, end))
                    yield text, template, -found, begin, end

    def _alignments(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Every template that is present at a place, with the same columns."""
        hashes = _plain_hashes(words)
        grams = window_hashes(hashes, GRAM_WORDS)
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, "right")
        tried: dict[tuple[int, int], int] = {}
        for at in np.flatnonzero(high > low):
            text = int(np.searchsorted(words.first, at, "right")) - 1
            for template, place in self.places[low[at]:high[at]]:
                begin = int(at) - place
                if begin <= tried.get((text, template), -len(hashes)) + BAND:
                    continue      # the same notice, seen from its next fingerprint
                own = self.words[template]
                first = max(begin - BAND, int(words.first[text]))
                pad = first - (begin - BAND)
                part = hashes[first:min(begin + len(own) + BAND, words.first[text + 1])]
                part = np.concatenate([np.zeros(pad, np.uint64), part])
                found, start, end = align(own, part, BAND)
                if found >= MIN_COVERAGE * len(own) and np.isin(self.numbers[template], part[start:end]).all():
                    tried[text, template] = begin
                    offset = first - pad - int(words.first[text])
                    yield text, template, found, start + offset, end + offset


def _scan(templates: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            ids = batch["doc_id"]
            for words in read_words(batch["text"]):
                found = list(index.find(words))
                if found:
                    texts, names, matched, begins, ends = zip(*found)
                    yield pa.record_batch(
                        [ids.take(pa.array([words.row + t for t in texts])),
                         pa.array([index.names[n] for n in names]),
                         pa.array([m / len(index.words[n]) for m, n in zip(matched, names)]),
                         pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                        ["doc_id", "license", "coverage", "first_word", "end_word"])
    return scan


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """License notices in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``templates`` maps names to notices of at least three words; every task
    holds their index.  Returns a row per notice found: ``doc_id``, ``license``,
    ``coverage`` (share of the notice's words present, in order) and its place,
    words ``first_word`` up to ``end_word``.  Case and marks around words do not
    count.  Texts without a notice, and missing ones, have no row.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(templates or NOTICES),
        f"doc_id {dict(docs.dtypes)['doc_id']}, license string, coverage double, first_word long, end_word long")


def run_find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
