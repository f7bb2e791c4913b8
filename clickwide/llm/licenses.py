"""Find licence texts and notices in documents and report how much of each one they hold.

The templates are whole licence texts and their standard file headers, from the folder
``license_texts``, and the short notices by which works name their licence. Of every few
successive word groups, the one with the smallest hash stands for them in an index of the
templates. Where a text shares such groups with a template, a banded alignment gives coverage
and span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwide.llm.alignment import align
from clickwide.llm.repeated_passages import smallest_after
from clickwide.llm.words import NOT_ALNUM, shingles, slices, split_words

#: Words in a group.
GROUP = 3
#: Successive groups of which one is indexed. A run of ``GROUP`` + ``WINNOWED`` - 1 equal words shares one.
WINNOWED = 4
#: Templates of so many words are looked for where a text shares ``DENSE`` indexed groups with
#: them within ``WINDOW`` words. Shorter ones have all groups indexed, and one is enough.
LONG, DENSE, WINDOW = 15, 2, 30
#: Words around shared groups that are aligned too.
MARGIN = 20

#: What works call a licence when they name it.
TITLES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["Creative Commons Zero 1.0 Universal license", "CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Zlib": ["zlib License"],
} | {
    f"CC-{code}-{version}": [f"Creative Commons {title} {version} {scope} License", f"CC {code} {version}"]
    for code, title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}
PHRASES = ("Licensed under", "Released under", "Distributed under", "This work is licensed under")


def standard_templates() -> list[tuple[str, str]]:
    """(name, wording) of all licence texts, headers and short notices."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    notices = []
    for name, titles in TITLES.items():
        for title in titles:
            article = "" if title.startswith("CC") else "a " if title.startswith("Creative") else "the "
            notices += [(name, f"{phrase} {article}{title}") for phrase in PHRASES]
    return [(path.stem, path.read_text(encoding="utf-8")) for path in files] + notices + [("all-rights-reserved", "All rights reserved")]


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Whether each group has the smallest hash of some ``WINNOWED`` successive ones."""
    chosen = np.full(len(hashes), len(hashes) < WINNOWED)
    if len(hashes) >= WINNOWED:
        chosen[smallest_after(hashes, WINNOWED)] = True
    return chosen


class TemplateIndex:
    """The word groups of all templates, findable in texts."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.names, wordings = zip(*templates)
        self.words = split_words(pa.array(wordings, pa.string()), breaks=NOT_ALNUM)
        self.length = np.diff(self.words.first)
        hashes, first = shingles(self.words, GROUP)
        template = np.repeat(np.arange(len(self.names)), np.diff(first))
        order = np.argsort(hashes, kind="stable")
        order = order[(winnowed(hashes) | (self.length[template] < LONG))[order]]
        self.hashes, self.template = hashes[order], template[order]
        self.place = (np.arange(len(hashes)) - first[:-1][template])[order]
        hashes = self.hashes
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[hashes & np.uint64((1 << 20) - 1)] = True

    def _shared_groups(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(row, template, places in the text, places in the template) where they may hold a passage."""
        hits = np.flatnonzero(self.marks[hashes & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[hits], side=side) for side in ("left", "right"))
        each = high - low
        at = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        place, template = np.repeat(hits, each), self.template[at]
        kept = winnowed(hashes)[place] | (self.length[template] < LONG)
        at, place, template = at[kept], place[kept], template[kept]
        row = np.searchsorted(first, place, side="right") - 1
        pair = row * len(self.names) + template
        order = np.lexsort((place, pair))
        pair, place, row, template, at = pair[order], place[order], row[order], template[order], at[order]
        # Each place once, however often the template repeats its words.
        new = np.append(True, (np.diff(pair) != 0) | (np.diff(place) != 0))[:len(pair)]
        own, where = pair[new], place[new]
        good = self.length[template[new]] < LONG
        together = np.flatnonzero((own[DENSE - 1:] == own[:1 - DENSE]) & (where[DENSE - 1:] - where[:1 - DENSE] <= WINDOW))
        for k in range(DENSE):
            good[together + k] = True
        kept = np.flatnonzero(good[np.cumsum(new) - 1])
        for own in np.split(kept, np.flatnonzero(np.diff(pair[kept])) + 1):
            if len(own):
                yield int(row[own[0]]), int(template[own[0]]), place[own] - first[row[own[0]]], self.place[at[own]]

    def _passages(self, template: int, text: np.ndarray, place: np.ndarray, own: np.ndarray,
                  min_coverage: float, min_words: int) -> Iterator[tuple[int, int, int]]:
        """(matching words, first word, last word + 1) of a template's passages in a text."""
        query, length = self.words.hashes[self.words.first[template]:self.words.first[template + 1]], int(self.length[template])
        order = np.argsort(place - own, kind="stable")
        cuts = np.flatnonzero(np.diff((place - own)[order]) > length // 8 + 1) + 1
        todo = [(place[part], own[part], 0, len(text)) for part in np.split(order, cuts)]
        while todo:
            there, here, low, high = todo.pop()
            if not len(there):
                continue
            # The band holds all shared groups, and room for words put in or left out.
            near, far = int((there - here).min()) - MARGIN, int((there - here).max()) + MARGIN
            begin, end = max(0, int(here.min()) - MARGIN), min(length, int(here.max()) + GROUP + MARGIN)
            low_end, high_end = max(low, begin + near), min(high, end + far)
            found = align(query[begin:end], text[low_end:high_end], band=(far - near + 1) // 2, cut=low_end - begin - near)
            if found.matches >= min_coverage * length or found.score >= min_words:
                a, b = low_end + found.start, low_end + found.end
                yield found.matches, a, b
                before, after = there + GROUP <= a, there >= b
                todo += [(there[before], here[before], low, a), (there[after], here[after], b, high)]

    def scan(self, texts: pa.Array, min_coverage: float, min_words: int) -> Iterator[tuple[int, str, float, int, int]]:
        """(row, template, coverage, first byte, last byte + 1) of every passage held; where
        several overlap, of the one with most words, or the template that it covers best."""
        words = split_words(texts, breaks=NOT_ALNUM)
        spans: dict[int, list[tuple]] = {}
        for row, template, place, own in self._shared_groups(*shingles(words, GROUP)):
            text = words.hashes[words.first[row]:words.first[row + 1]]
            for matches, a, b in self._passages(template, text, place, own, min_coverage, min_words):
                spans.setdefault(row, []).append((-matches, -matches / int(self.length[template]), template, a, b))
        for row, found in spans.items():
            kept: list[tuple[int, int]] = []
            for _, coverage, template, a, b in sorted(found):
                if all(b <= low or high <= a for low, high in kept):
                    kept.append((a, b))
                    yield (row, self.names[template], -coverage,
                           int(words.start[words.first[row] + a] - words.offsets[row]),
                           int(words.end[words.first[row] + b - 1] - words.offsets[row]))


def scan_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, min_coverage: float = 0.8,
                  min_words: int = 12) -> DataFrame:
    """Licence texts and notices in whole texts, by (name, wording) in ``templates``.

    Returns doc_id, license, coverage (share of the whole template's words found in order),
    and the span of bytes in the UTF-8 text, one row for each place that covers
    ``min_coverage`` of a template or holds a passage of ``min_words`` words of it, less
    for each edit. Case and punctuation don't count. Null and empty texts hold none;
    repeated rows are scanned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(templates or standard_templates()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(shared.value)
        for batch in slices(batches):
            found = list(index.scan(batch["text"], min_coverage, min_words))
            ids = batch["doc_id"].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": ids[row], "license": name, "coverage": share, "start_byte": a, "end_byte": b}
                 for row, name, share, a, b in found],
                schema=pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                                  ("start_byte", pa.int64()), ("end_byte", pa.int64())]))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double, start_byte long, end_byte long")
