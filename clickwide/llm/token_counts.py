"""Token counts of whole documents by byte-pair merging, without producing any token.

For a vocabulary that lower-cases words and marks their ends, the count of a word is its
number of first symbols less the merges that apply to it.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.llm.vocabulary import read_vocabulary
from clickwide.llm.words import slices

#: Strings that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary's merges."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordCounter(dict):
    """Tokens of the strings between spaces, counted once each."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model, splits = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.words = regex.compile(splits["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.counted: dict[str, int] = {}

    def __missing__(self, part: str) -> int:
        # Lower-casing one character at a time knows no final sigma.
        plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
        counted, total = self.counted, 0
        for word in self.words(plain):
            if word not in counted:
                if len(counted) >= REMEMBERED:
                    counted.clear()
                counted[word] = self.count_word(word)
            total += counted[word]
        if len(part) <= 64:  # longer ones hardly come again
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = total
        return total

    def count_word(self, word: str) -> int:
        """Pop the lowest-rank pair, leftmost first, until none is left to merge."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        size, ranks = len(symbols), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        count = size
        while heap:
            _, at, pair = heapq.heappop(heap)
            other = after[at]
            if other >= size or symbols[at] != pair[0] or symbols[other] != pair[1]:
                continue  # one of the two was merged meanwhile
            symbols[at], symbols[other] = pair[0] + pair[1], None
            count -= 1
            after[at] = right = after[other]
            if right < size:
                before[right] = at
                if (new := (symbols[at], symbols[right])) in ranks:
                    heapq.heappush(heap, (ranks[new], at, new))
            if before[at] >= 0 and (new := (symbols[before[at]], symbols[at])) in ranks:
                heapq.heappush(heap, (ranks[new], before[at], new))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; the vocabulary's special strings count as one each."""
        if self.special and "<|" in text and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self.count_plain, self.special.split(text)))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        return sum(map(self.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text by the vocabulary file at ``path``.

    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), one row for each row of ``docs``. A null or empty text has none.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for batch in slices(batches):
            text = batch["text"].fill_null("")
            yield pa.record_batch([batch["doc_id"], pc.binary_length(text).cast(pa.int64()),
                                   pa.array(map(counter.count, text.to_pylist()), pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    counts = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
