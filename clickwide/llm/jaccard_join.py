"""Group documents whose sets of word shingles are nearly the same, losing no link.

Texts with equal sets are one from the start. For the others, each set is dealt by hash
into so many parts that two similar sets must agree in one of them; a part is summed up by
the exclusive or of its shingles' hashes. Documents that agree in a part, and differ little
enough in the parts that follow it, are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.llm.components import connected_components
from clickwide.llm.words import mix, shingles, slices, split_words
from clickwide.session import checkpoint_root

#: Parts after the agreeing one whose differences are bounded too, at 8 bits each.
FOLLOWING = 16
#: Fewest shingles of a larger set that are looked up elsewhere before it is compared.
PROBES = 16


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    hashes, first = shingles(split_words(batch["text"]), words, whole_if_short=True)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(hashes[a:b])


def _level(n: int) -> int:
    """How many leading zero bits a shingle's hash has if it is a probe of a set of ``n``."""
    return max(0, (max(n, 1) // PROBES).bit_length() - 1)


@functools.cache
def _needed(probes: int, percent: int) -> int:
    """Probes that a similar set has too, but for a chance below one in a billion: each is
    one of the shared shingles with at least the similarity as its probability."""
    share, total, k = percent / 100, 0.0, 0
    while k < probes:
        total += comb(probes, k) * share ** k * (1 - share) ** (probes - k)
        if total > 1e-9:
            break
        k += 1
    return k


def set_summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, own, shown, needed): set size, a 128-bit digest of the
    set, its probes, the shingles that sets of a similar size might probe for, and how many
    of its probes another set must have to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for own in _sets(batch, words):
                place, n = mix(own ^ np.uint64(0xA5A5A5A5)), len(own)
                probes, shown = (own[place >> np.uint64(64 - k) == 0] if k else own
                                 for k in (_level(n), _level(n * percent // 100)))
                rows.append((n, int(own.sum(dtype=np.uint64).astype(np.int64)), int(mix(own).sum(dtype=np.uint64).astype(np.int64)),
                             probes.astype(np.int64), shown.astype(np.int64),
                             _needed(len(probes), percent) if _level(n) else -(-n * percent // 100)))
            n, low, high, probes, shown, needed = zip(*rows) if rows else ([],) * 6
            yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                                   pa.array(probes, pa.list_(pa.int64())), pa.array(shown, pa.list_(pa.int64())),
                                   pa.array(needed, pa.int64())],
                                  names=["doc_id", "n_shingles", "low", "high", "own", "shown", "needed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, own array<long>, shown array<long>, needed long")


def _worth_comparing(summaries: DataFrame) -> DataFrame:
    """Ids of sets that have the needed number of probes in common with other sets.

    A set of up to 31 shingles probes for all of them, a larger one for about 16 to 32.
    """
    shown = summaries.select("doc_id", F.explode("shown").alias("shingle"))
    shared = (shown.groupBy("shingle").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a <> b").select("shingle"))
    return (summaries.select("doc_id", "needed", F.explode("own").alias("shingle")).join(shared, "shingle", "left_semi")
            .groupBy("doc_id", "needed").agg(F.count("*").alias("found")).where("found >= needed").select("doc_id")
            .union(summaries.where("needed = 0").select("doc_id")))


def part_keys(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, following, parts) of every part of a set, for its size band and the one below.

    Sets in a band are within the similarity's factor in size, and two similar sets always
    share a band's keys. ``following`` holds 8 parity bits of each of the next parts, eight
    parts in a column; ``parts`` is their number in all.
    """
    share = percent / 100
    band = int(np.floor(np.log(len(own)) / -np.log(share) + 1e-9)) if len(own) > 1 else 0
    keys, following, counts = [], [], []
    for pair in (band - 1, band):
        largest = int(share ** -(pair + 2) + 1e-6)
        parts = 2 * largest * (100 - percent) // (100 + percent) + 1
        dealt = mix(own + np.uint64(1000 + pair))
        part = (dealt % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        begins = np.searchsorted(part[order], np.arange(parts))
        filled = np.diff(np.append(begins, len(own))) > 0
        sums, bits = np.zeros(parts, dtype=np.uint64), np.zeros(parts, dtype=np.uint64)
        again = mix(dealt)[order]
        sums[filled] = np.bitwise_xor.reduceat(again, begins[filled])
        bits[filled] = np.bitwise_xor.reduceat(np.uint64(1) << (again >> np.uint64(61)), begins[filled])
        after = np.zeros((parts, FOLLOWING // 8), dtype=np.uint64)
        for k in range(min(FOLLOWING, parts - 1)):
            after[:, k // 8] |= np.roll(bits, -1 - k) << np.uint64(8 * (k % 8))
        # Many sets have the same empty part. Beside one that counts, the next part differs by
        # one shingle at most, so it is added to the key, whole and without each of its shingles.
        sizes, empty = np.diff(np.append(begins, len(own))), np.flatnonzero(~filled)
        beside = (empty + 1) % parts
        taken = sizes[beside]
        left_out = again[np.repeat(begins[beside] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]
        start = np.concatenate([np.flatnonzero(filled), empty, np.repeat(empty, taken)])
        content = np.concatenate([sums[filled], mix(sums[beside] + np.uint64(1)),
                                  mix((np.repeat(sums[beside], taken) ^ left_out) + np.uint64(1))])
        keys.append(mix(content + mix(start.astype(np.uint64) + np.uint64((pair + 2) << 40))))
        following.append(after[start])
        counts.append(np.full(len(start), parts))
    return np.concatenate(keys), np.concatenate(following), np.concatenate(counts)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches):
            own = list(_sets(batch, words))
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, own), pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())],
                                  names=["doc_id", "n", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, shingles binary")


def _part_rows(sets: DataFrame, percent: int) -> DataFrame:
    """(key, doc_id, n, component, parts, next0, next1) of every part of every set."""
    def run(batches):
        for batch in slices(batches, "doc_id"):
            rows = [part_keys(np.frombuffer(own, dtype=np.uint64), percent) for own in batch["shingles"].to_pylist()]
            key, after, parts = (np.concatenate(x) for x in zip(*rows))
            sizes = [len(row[0]) for row in rows]
            yield pa.record_batch([pa.array(key.astype(np.int64)), *(pa.array(np.repeat(batch[c].to_numpy(), sizes)) for c in ("doc_id", "n", "component")),
                                   pa.array(parts), *(pa.array(x) for x in after.astype(np.int64).T.copy())],
                                  names=["key", "doc_id", "n", "component", "parts", "next0", "next1"])

    return sets.mapInArrow(run, "key long, doc_id long, n long, component long, parts long, next0 long, next1 long")


def _smallest_keys(sets: DataFrame, percent: int, number: int = 6) -> DataFrame:
    def run(batches):
        for batch in slices(batches, "doc_id"):
            rows = [np.sort(part_keys(np.frombuffer(own, dtype=np.uint64), percent)[0])[:number] for own in batch["shingles"].to_pylist()]
            yield pa.record_batch([pa.array(np.concatenate(rows).astype(np.int64)),
                                   pa.array(np.repeat(batch["doc_id"].to_numpy(), [len(row) for row in rows]))], names=["key", "doc_id"])

    return sets.mapInArrow(run, "key long, doc_id long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, compared in full."""
    def run(batches):
        for batch in slices(batches, "a"):
            keep = []
            for x, y in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more, and group what links connect.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    A-Z count as a-z. A text of fewer words is one shingle; one without words, or null, has
    none and links with nothing. Rows without a doc_id are left out, and rows that share
    one are taken for copies of each other.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    summaries = set_summaries(docs, words, percent).checkpoint()
    digest = ["n_shingles", "low", "high"]
    firsts = summaries.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first"))
    different = (summaries.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]))
    compared = _worth_comparing(different).checkpoint()
    sets = _shingle_sets(docs.join(compared, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]).checkpoint()

    # Copies with small changes mostly share one of their smallest keys: linking each to the
    # first that has it joins large groups without looking at all their pairs.
    heads = _smallest_keys(sets, percent).distinct()
    first = heads.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last")
    stars = heads.join(first, "key").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = _links(stars, sets, percent).checkpoint()
    groups = connected_components(links)

    # All other pairs that can be similar: in different groups so far, but agreeing in a part.
    grouped = sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n", "shingles", F.coalesce("component", "doc_id").alias("component"))
    parts = _part_rows(grouped, percent)
    x, y = parts.alias("x"), parts.alias("y")
    # Similar sets differ in so many shingles at most. In a ring of parts there is a start
    # from which no stretch of parts has more than its share of them.
    most = F.floor((F.col("x.n") + F.col("y.n")) * (100 - percent) / (100 + percent))
    differ = [F.col(f"x.next{k}").bitwiseXOR(F.col(f"y.next{k}")) for k in range(FOLLOWING // 8)]
    near = F.lit(True)
    for k in (1, 2, 4, 8, 12, 16):
        found = F.bit_count(differ[0].bitwiseAND(F.lit((1 << 8 * k) - 1 if k < 8 else -1)))
        if k > 8:
            found = found + F.bit_count(differ[1].bitwiseAND(F.lit((1 << 8 * (k - 8)) - 1 if k < 16 else -1)))
        near = near & (found * F.col("x.parts") <= F.least(F.lit(k + 1), "x.parts") * most)
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & near)
    others = _links(pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), sets, percent)
    groups = connected_components(links.union(others))

    first_groups = firsts.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        *digest, F.coalesce("component", "first").alias("component"))
    return summaries.join(first_groups, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose group has an earlier document.

    Of each group the smallest doc_id stays. Texts without words stay, and so do rows
    without a doc_id.
    """
    groups = similar_groups(docs, words, percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
