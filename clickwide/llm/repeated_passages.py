"""Cut out passages that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes that also starts anywhere else goes with all its copies. To meet,
copies need a common key: each such string is filed under the part of half its length, among
all parts inside it, that has the smallest hash, so equal strings are filed alike. Successive
strings of a text that share a key make up one stretch.

Most stretches are settled by counting: they stand alone, or all of their text has a copy. For
the others, at the ends of copied passages, the different stretches under a key are put into
suffix order, where the longest earlier and later match of every string stand next to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.llm.words import mix, slices, text_bytes
from clickwide.session import run_folder

CHUNK_BYTES = 4 << 20
#: Bytes of stretches in one suffix array.
ARRAY_BYTES = 1 << 20
#: Different stretches of one key beyond which their strings are counted by hash instead, over all tasks.
MANY = 2000
_FACTOR = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any strings inside ``data``, equal for equal strings wherever they stand."""

    def __init__(self, data: np.ndarray):
        factors = np.full(len(data) + 1, _FACTOR, dtype=np.uint64)
        factors[0] = 1
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * np.multiply.accumulate(factors)[:-1], out=self.sums[1:])
        factors[1:] = pow(_FACTOR, -1, 1 << 64)
        self.back = np.multiply.accumulate(factors)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def smallest_after(values: np.ndarray, width: int) -> np.ndarray:
    """Of each ``width`` successive values, the place of the smallest one, the first if several are."""
    place, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        less = values[step:] < values[:-step]
        values = np.minimum(values[step:], values[:-step])
        place = np.where(less, place[step:], place[:-step])
        size += step
    return place


def text_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The stretches of all texts: text, first string, number of strings, key, a hash of all
    bytes, and whether the key stands in the stretch more than once, as in ``xxxx``."""
    part = length // 2
    names = ("text", "first", "size", "key", "content", "again")
    if len(data) < length:
        return dict.fromkeys(names, np.zeros(0, dtype=np.int64))
    hashes = RollingHash(data)
    parts = hashes(slice(None, -part), slice(part, None))
    place = smallest_after(parts, length - part + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(text[:len(place)] == text[length - 1:][:len(place)])  # strings within one text
    own, at = text[inside], place[inside]
    key = parts[at]
    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (key[1:] != key[:-1]))[:len(inside)])
    first, size = inside[new], np.diff(np.append(new, len(inside)))
    content = mix(hashes(first, first + size - 1 + length) + size.astype(np.uint64))
    return dict(zip(names, (own[new], first - offsets[own[new]], size, key[new].astype(np.int64), content.astype(np.int64),
                            at[new] != at[new + size - 1])))


def suffix_levels(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Ranks of the strings of 8, 16, 32 ... and at last ``length`` bytes from each place on, in
    byte order; beyond the end of ``data`` follow zeros."""
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    size = min(8, length)
    words = np.ndarray((len(padded) - 7,), dtype=">u8", buffer=padded, strides=(1,))[:len(data)].astype(np.uint64)
    levels = {size: np.unique(words >> np.uint64(64 - 8 * size), return_inverse=True)[1].astype(np.int64)}
    while size < length:
        step = min(size, length - size)
        rank = levels[size]
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), dtype=np.int64))
        size += step
        levels[size] = np.unique(rank << 32 | after, return_inverse=True)[1].astype(np.int64)
    return levels


def common_bytes(levels: dict[int, np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes the strings from two places on share, in steps of eight below the longest level."""
    sizes = sorted(levels, reverse=True)
    n = len(levels[sizes[0]])
    whole = levels[sizes[0]][one] == levels[sizes[0]][other]
    shared = np.zeros(len(one), dtype=np.int64)
    for size in sizes[1:]:
        a, b = one + shared, other + shared
        equal = (a < n) & (b < n) & (levels[size][np.minimum(a, n - 1)] == levels[size][np.minimum(b, n - 1)])
        shared += np.where(equal, size, 0)
    return np.where(whole, sizes[0], np.minimum(shared, sizes[0] - 1))


def longest_previous_factors(places: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with one that starts earlier in the text.

    The suffixes come in order: ``places`` says where each starts, ``common[k]`` how much k
    shares with k - 1. The best earlier matches are the previous and the next suffix in this
    order with a smaller place. Both are found by jumps: a neighbour with a greater place has
    already passed over those that are greater still.
    """
    n = len(places)
    best = np.zeros(n, dtype=np.int64)
    for side in (1, -1):
        where = np.append(places[::side], -1)
        shared = np.append(common if side == 1 else np.append(common[1:], 0)[::-1], 0)
        to, least = np.append(np.arange(n) - 1, n), shared.copy()
        to[0:1] = n  # the place -1 after all others ends every search
        todo = np.flatnonzero(where[to] > where)
        while len(todo):
            over = to[todo]
            least[todo], to[todo] = np.minimum(least[todo], least[over]), to[over]
            todo = todo[where[to[todo]] > where[todo]]
        best = np.maximum(best, np.where(to[:n] == n, 0, least[:n])[::side])
    return best


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each of ``starts`` is also at another of them."""
    levels = suffix_levels(data, length)
    order = np.lexsort((starts, levels[length][starts]))
    places = starts[order]
    common = np.append(0, common_bytes(levels, places[1:], places[:-1]))
    found = np.zeros(len(starts), dtype=bool)
    # A string with an earlier copy, or, seen from the end of the text, with a later one.
    found[order] = np.maximum(longest_previous_factors(places, common), longest_previous_factors(len(data) - places, common)) >= length
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and sizes of the runs of true ``flags``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _stretch_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=CHUNK_BYTES):
            found = text_stretches(*text_bytes(batch["text"]), length)
            yield pa.record_batch([batch["row"].take(pa.array(found["text"])), pa.array(found["first"].astype(np.int32)),
                                   pa.array(found["size"].astype(np.int32)), pa.array(found["key"]), pa.array(found["content"]),
                                   pa.array(found["again"].astype(bool))], names=["row", "first", "size", "key", "content", "again"])

    return docs.select("row", "text").mapInArrow(run, "row long, first int, size int, key long, content long, again boolean")


def _stretch_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(key, content, alone, many, bytes) of the ``wanted`` stretches, each with the bytes of all its strings."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "size", "key", "content", "alone", "many")).alias("own"))
    joined = docs.select("row", "text").join(lists, "row").select(
        F.encode("text", "UTF-8").alias("data"), F.explode("own").alias("s"))
    return joined.select("s.key", "s.content", "s.alone", "s.many",
                         F.substring("data", F.col("s.first") + 1, F.col("s.size") + (length - 1)).alias("bytes"))


def _suffix_verdicts(stretches: DataFrame, length: int) -> DataFrame:
    """(key, content, from, n): runs of repeated strings in stretches that have no copy as a whole."""
    def judged(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(rows["bytes"])
        sizes = np.diff(offsets) - length + 1
        before = np.cumsum(sizes) - sizes
        starts = np.arange(sizes.sum()) + np.repeat(offsets[:-1] - before, sizes)
        alone = np.repeat(np.array(rows["alone"].to_pylist(), dtype=bool), sizes)
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        # A gap in the numbering of strings keeps runs of successive stretches apart.
        flags = np.zeros(len(starts) + len(sizes) + 1, dtype=bool)
        flags[np.arange(len(starts)) + stretch] = repeated_strings(data, starts, length) & alone
        first, n = _runs(flags)
        own = np.searchsorted(before + np.arange(len(sizes)), first, side="right") - 1
        at = pa.array(own)
        return pa.record_batch([rows["key"].combine_chunks().take(at), rows["content"].combine_chunks().take(at),
                                pa.array((first - before[own] - own).astype(np.int32)), pa.array(n.astype(np.int32))],
                               names=["key", "content", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, "bytes", ARRAY_BYTES // 4):
            held.append(batch)
            if sum(part["bytes"].nbytes for part in held) >= ARRAY_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                if whole:
                    yield judged(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield judged(pa.Table.from_batches(held))

    return (stretches.where("NOT many").drop("many").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, content long, start int, n int"))


def _counted_verdicts(stretches: DataFrame, length: int) -> DataFrame:
    """What ``_suffix_verdicts`` returns, for keys with too many stretches for one task: their
    strings are counted by hash, so that each task adds up before rows are dealt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", CHUNK_BYTES // 8):
            data, offsets = text_bytes(batch["bytes"])
            sizes = np.diff(offsets) - length + 1
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            starts = place + np.repeat(offsets[:-1], sizes)
            at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.record_batch([*(batch[name].take(at) for name in ("key", "content", "alone")), pa.array(place.astype(np.int32)),
                                   pa.array(RollingHash(data)(starts, starts + length).astype(np.int64))],
                                  names=["key", "content", "alone", "start", "string"])

    strings = stretches.where("many").drop("many").mapInArrow(
        run, "key long, content long, alone boolean, start int, string long")
    again = strings.groupBy("key", "string").count().where("count > 1").drop("count")
    return strings.where("alone").join(again, ["key", "string"]).select("key", "content", "start", F.lit(1).alias("n"))


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """(row, start, n): runs of ``n`` successive strings of ``length`` bytes that are repeated."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated_passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    rows = _stretch_rows(docs, length)
    keys = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again"), (F.min("content") != F.max("content")).alias("differ"))
    keys = keys.where("n > 1 OR again").select("key", F.expr("differ OR again").alias("differ"))
    shared = stored(rows.drop("again").join(keys, "key"), "shared")
    contents = shared.where("differ").groupBy("key", "content").agg(
        (F.count("*") == 1).alias("alone"), F.min(F.struct("row", "first", "size")).alias("one"))
    contents = stored(contents.select("key", "content", "alone", "one.*"), "contents")
    many = contents.groupBy("key").agg((F.count("*") > MANY).alias("many"))
    stretches = stored(_stretch_texts(docs, contents.join(many, "key"), length), "stretches")
    single = _suffix_verdicts(stretches, length).unionByName(_counted_verdicts(stretches, length))
    # Stretches without a copy occur once, so their own row is known.
    edges = contents.where("alone").join(single, ["key", "content"]).select("row", (F.col("first") + F.col("start")).alias("start"), "n")
    copied = shared.join(contents.where("NOT alone").select("key", "content", F.lit(True).alias("copied")), ["key", "content"], "left")
    return copied.where("NOT differ OR copied").select("row", F.col("first").alias("start"), F.col("size").alias("n")).unionByName(edges)


def cut_repeated_passages(docs: DataFrame, length: int = 200, digest: bool = False) -> DataFrame:
    """Whole texts without the passages that also stand elsewhere in ``docs``.

    Every byte goes that is covered by a string of ``length`` bytes (16 at least) which also
    starts at another place, in the same text or another one, overlaps included. Strings are
    judged on the texts as they come and never cross them. Returns doc_id, n_bytes, n_removed,
    n_spans (longest removed runs) and ``kept``, the remaining bytes joined, or with ``digest``
    their SHA-256. A null text is an empty one. Repeated rows are copies of each other, so
    nothing of ``length`` bytes or more is left of them.
    """
    # Rows that are equal share their number, and so their ranges. Those of equal rows are counted one by one.
    numbered = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(numbered, length).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=CHUNK_BYTES):
            out = []
            for text, starts, sizes in zip(*(batch[name].to_pylist() for name in ("text", "starts", "sizes"))):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if starts:
                    first = np.array(starts)
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + np.array(sizes) - 1 + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest() if digest else kept))
            columns = list(zip(*out)) or [()] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
                                   pa.array(columns[3], pa.string() if digest else pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return numbered.join(ranges, "row", "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        run, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if digest else 'binary'}")
