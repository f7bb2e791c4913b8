"""Find benchmark passages in training texts, also edited or paraphrased ones.

Pairs of successive words, the seeds, join texts to test items. A passage of the wanted
score keeps so many of its item's seeds that one of the item's rarest is always among them,
so only these are looked up everywhere. Where a text shares enough seeds with an item, a
local alignment of the item's words says how much of it the text holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.llm.alignment import align
from clickwide.llm.words import NOT_ALNUM, Words, shingles, slices, split_words

#: Words in a seed.
SEED = 2
#: Bytes of test items looked for in one pass over the documents.
BLOCK_BYTES = 32 << 20
#: Shared seeds of texts and items held at a time, unless a single text has more.
MAX_HITS = 4 << 20


class SeedTable:
    """Seeds and where they stand in the items, findable by hash."""

    def __init__(self, hashes: np.ndarray, item: np.ndarray, place: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold seeds, and which seeds: from one index up to another."""
        maybe = np.flatnonzero(self.marks[hashes & np.uint64((1 << 20) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side=side) for side in ("left", "right"))
        held = low < high
        return maybe[held], low[held], high[held]


class Items:
    """A block of test items. ``rare`` has the seeds that lead to an item, ``common`` its others."""

    def __init__(self, items: list[tuple[int, str]], min_score: float):
        self.ids = [item for item, _ in items]
        self.words = split_words(pa.array([text for _, text in items], pa.string()), breaks=NOT_ALNUM)
        self.length = np.diff(self.words.first)
        self.needed = _seeds_kept(self.length, min_score)
        self.seeds, self.first = shingles(self.words, SEED)
        single = np.flatnonzero(self.length == 1)
        self.single = SeedTable(self.words.hashes[self.words.first[single]], single, np.zeros(len(single), dtype=np.int64))

    def rank(self, counts: dict[int, int]) -> None:
        """Tell rare seeds from common ones by how often the texts hold each."""
        item = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        place = np.arange(len(self.seeds)) - self.first[:-1][item]
        often = np.array([counts.get(h, 0) for h in self.seeds.astype(np.int64).tolist()], dtype=np.int64)
        order = np.lexsort((place, often, item))
        # All but ``needed - 1`` seeds: a passage can't keep its needed ones among the rest.
        rare = np.zeros(len(order), dtype=bool)
        rare[order] = place <= np.diff(self.first)[item] - self.needed[item]
        self.rare = SeedTable(self.seeds[rare], item[rare], place[rare])
        self.common = SeedTable(self.seeds[~rare], item[~rare], place[~rare])

    def item_words(self, i: int) -> np.ndarray:
        return self.words.hashes[self.words.first[i]:self.words.first[i + 1]]


def _seed_counts(docs: DataFrame, items: Items) -> dict[int, int]:
    """How often all texts of ``docs`` together hold each seed of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(np.unique(items.seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = SeedTable(shared.value, shared.value, shared.value)
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(seeds.find(shingles(split_words(batch["text"], breaks=NOT_ALNUM), SEED)[0])[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(shared.value[held].astype(np.int64)), pa.array(total[held])], names=["seed", "n"])

    rows = docs.select("text").mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(rows["seed"].tolist(), rows["n"].tolist()))


def _seeds_kept(length: np.ndarray, min_score: float) -> np.ndarray:
    """How many seeds of an item at least stand in every passage that scores ``min_score``.

    Words put in, left out or replaced part the matching words into runs, and each run has
    one seed less than words. An edit costs the score as much as that, a replaced word half
    as much; but replaced words are at most two thirds of the words the score can spare.
    """
    return np.maximum(1, np.ceil(length * (4 * min_score - 1) / 3 - 1 - 1e-9)).astype(np.int64)


def _matches(batch: pa.RecordBatch, items: Items, min_score: float) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item, score, first word, last word + 1) of every passage found in a batch."""
    words = split_words(batch["text"], breaks=NOT_ALNUM)
    seen = set()
    for at, low, high in zip(*(x.tolist() for x in items.single.find(words.hashes))):
        row = int(np.searchsorted(words.first, at, side="right")) - 1
        for i in items.single.item[low:high].tolist():
            if (row, i) not in seen:
                seen.add((row, i))
                place = at - int(words.first[row])
                yield row, i, 1.0, place, place + 1
    hashes, first = shingles(words, SEED)
    rare, common = items.rare.find(hashes), items.common.find(hashes)
    led = np.diff(np.searchsorted(rare[0], first)) > 0
    inside = led[np.searchsorted(first, common[0], side="right") - 1]
    common = tuple(x[inside] for x in common)
    rows = [np.searchsorted(hits, first) for hits, _, _ in (rare, common)]
    total = sum(np.append(0, np.cumsum(high - low))[at] for at, (_, low, high) in zip(rows, (rare, common)))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(total, total[row] + MAX_HITS, side="right")) - 1)
        own = [tuple(x[at[row]:at[end]] for x in found) for at, found in zip(rows, (rare, common))]
        yield from _row_matches(words, first, own[0], own[1], items, min_score)
        row = end


def _shared_seeds(table: SeedTable, first: np.ndarray, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """(row, item, start, place) of each seed in ``found``: where in the text its item would start."""
    hits, low, high = found
    each = high - low
    at = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
    row = np.repeat(np.searchsorted(first, hits, side="right") - 1, each)
    return row, table.item[at], np.repeat(hits, each) - first[row] - table.place[at], table.place[at]


def _row_matches(words: Words, first: np.ndarray, rare: tuple[np.ndarray, ...], common: tuple[np.ndarray, ...],
                 items: Items, min_score: float) -> Iterator[tuple[int, int, float, int, int]]:
    leading, others = _shared_seeds(items.rare, first, rare), _shared_seeds(items.common, first, common)
    known = np.isin(others[0] * len(items.ids) + others[1], leading[0] * len(items.ids) + leading[1])
    row, item, start, place = (np.concatenate([x, y[known]]) for x, y in zip(leading, others))
    needed = items.needed
    # More words than this put into a passage would cost it the score.
    slack = np.ceil(items.length * (1 - min_score)).astype(np.int64)
    pair = row * len(items.ids) + item
    _, group, shared = np.unique(pair, return_inverse=True, return_counts=True)
    enough = np.flatnonzero(shared[group] >= needed[item])
    order = enough[np.lexsort((start[enough], pair[enough]))]
    row, item, start, place, pair = row[order], item[order], start[order], place[order], pair[order]
    cuts = np.flatnonzero((np.diff(pair) != 0) | (np.diff(start) > slack[item[1:]])) + 1
    bounds = np.concatenate([[0], cuts, [len(order)]])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if a == b or b - a < needed[item[a]] or len(np.unique(place[a:b])) < needed[item[a]]:
            continue
        r, i = int(row[a]), int(item[a])
        text = words.hashes[words.first[r]:words.first[r + 1]]
        begin = max(0, int(start[a]) - int(slack[i]))
        found = align(items.item_words(i), text[begin:int(start[b - 1]) + int(items.length[i] + slack[i])])
        if found.score >= min_score * items.length[i] and found.score > best.get((r, i), (0.0,))[0]:
            best[r, i] = found.score, begin + found.start, begin + found.end
    for (r, i), (score, a, b) in best.items():
        yield r, i, score / int(items.length[i]), a, b


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of bounded size, one at a time on the Spark driver."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for k in range(blocks):
        yield [(row.item_id, row.text) for row in
               items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()]


def _prepared(docs: DataFrame, benchmark: DataFrame, min_score: float) -> Iterator:
    for block in _item_blocks(benchmark):
        items = Items(block, min_score)
        items.rank(_seed_counts(docs, items))
        yield docs.sparkSession.sparkContext.broadcast(items)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Passages of ``benchmark`` items (item_id, text) in whole texts of ``docs``.

    Returns doc_id, item_id, score (1 for a full copy, less for each edit), and the span of
    words it covers, for every document and item that score ``min_score`` or more. Case and
    punctuation don't count. Null and empty texts hold nothing. A passage must keep two
    successive words of its item, so items of one or two words are found as exact copies
    only. Repeated rows are judged one by one.
    """
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for shared in _prepared(docs, benchmark, min_score):
        def run(batches, shared=shared):
            for batch in slices(batches):
                found = list(_matches(batch, shared.value, min_score))
                ids = batch["doc_id"].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": ids[row], "item_id": shared.value.ids[item], "score": score, "first_word": a, "end_word": b}
                     for row, item, score, a, b in found],
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                                      ("first_word", pa.int64()), ("end_word", pa.int64())]))

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, min_words: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts hold no benchmark passage.

    Null and empty texts stay. An item of fewer than ``min_words`` words drops no document,
    as any text may hold such a word or phrase by itself.
    """
    whole = docs
    for shared in _prepared(whole, benchmark, min_score):
        def run(batches, shared=shared):
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, item, *_ in _matches(batch, shared.value, min_score)
                       if shared.value.length[item] >= min_words]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
