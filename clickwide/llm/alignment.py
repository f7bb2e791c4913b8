"""Local alignment of two word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GAP = 1.0
MISMATCH = 0.5


class Alignment(NamedTuple):
    """The best local alignment: its score (1 for a match, less for edits), the words that
    match, and the span ``start:end`` it covers in the longer sequence."""

    score: float
    matches: int
    start: int
    end: int


def align(query: np.ndarray, text: np.ndarray, band: int | None = None, cut: int = 0) -> Alignment:
    """Smith-Waterman alignment of ``query`` with a part of ``text``.

    With ``band``, word i of the query may only stand for words i to i + 2 * ``band`` of
    the text, so the text should begin ``band`` words before the expected match. ``cut`` says
    how many of these words it lacks.
    """
    n = len(text)
    column = np.arange(n + 1)
    score, matches, start = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64), column.copy()
    best = Alignment(0.0, 0, 0, 0)
    for i, word in enumerate(query):
        same = text == word
        along = score[:-1] + np.where(same, 1.0, -MISMATCH)
        skip = score - GAP
        new, new_matches, new_start = skip, matches, start
        better = along >= skip[1:]
        new[1:] = np.where(better, along, skip[1:])
        new_matches = np.concatenate([matches[:1], np.where(better, matches[:-1] + same, matches[1:])])
        new_start = np.concatenate([start[:1], np.where(better, start[:-1], start[1:])])
        if band is not None:
            new = np.where((column > i - cut) & (column <= i + 1 + 2 * band - cut), new, 0.0)
        idle = new <= 0
        new, new_matches, new_start = np.where(idle, 0.0, new), np.where(idle, 0, new_matches), np.where(idle, column, new_start)
        lifted = new + GAP * column  # words of the text may be skipped at a cost each
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, column, 0))
        score, matches, start = top - GAP * column, new_matches[source], new_start[source]
        end = int(score.argmax())
        if score[end] > best.score:
            best = Alignment(float(score[end]), int(matches[end]), int(start[end]), end)
    return best
