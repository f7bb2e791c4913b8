"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a longest run of bytes other than space and the control characters 9 to 13.
The helpers here work on the UTF-8 bytes of a whole Arrow column, so that a task hashes
tens of megabytes a second without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once. The arrays made of them take some 50 times as much.
CHUNK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    steps = np.full(max(n, 1), _FACTOR, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(1 << 12)

#: Bytes that end a word: white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one function)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, in order.

    ``start`` and ``end`` are their byte positions in ``data``, where text ``i`` begins
    at ``offsets[i]``. ``sums`` has the running sums that word hashes are differences of.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def heads(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of every word (all of a shorter one)."""
        return mix(self.sums[np.minimum(self.start + n_bytes, self.end)] - self.sums[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, or UTF-8 bytes of any other one, and the offset of every text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = True, breaks: np.ndarray = SPACE) -> Words:
    """Split ``texts`` at the bytes in ``breaks`` and hash the words; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[begins] = inside[begins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[begins[1:] - 1] = inside[begins[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    place = np.arange(n, dtype=np.int64)
    if len(start):
        place[start[0]:] -= np.repeat(start, np.diff(np.append(start, n)))
    longest = int((end - start).max(initial=0))
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    terms = powers[np.minimum(place, len(powers) - 1)]
    terms *= data.astype(np.uint64) + np.uint64(1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, mix(sums[end] - sums[start]), sums)


def shingles(words: Words, n: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` successive words, and the offset of every text's first one.

    A text of fewer words has none, or with ``whole_if_short`` its whole word sequence as one.
    """
    first, h = words.first, words.hashes
    counts = np.diff(first)
    sizes = np.maximum(counts - n + 1, 0)
    out = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], sizes)
    with np.errstate(over="ignore"):
        joined = np.zeros(len(at), dtype=np.uint64)
        for k in range(n):
            joined = joined * np.uint64(_FACTOR) + h[at + k]
        joined = mix(joined + np.uint64(n))
        short = np.flatnonzero((counts > 0) & (counts < n)) if whole_if_short else []
        if len(short):
            own = []
            for i in short:
                total = np.uint64(0)
                for x in h[first[i]:first[i + 1]]:
                    total = total * np.uint64(_FACTOR) + x
                own.append(total + np.uint64(counts[i]))
            joined = np.insert(joined, out[short], mix(np.array(own, dtype=np.uint64)))
            sizes[short] = 1
            out = np.concatenate([[0], np.cumsum(sizes)])
    return joined, out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes``, or one row."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
