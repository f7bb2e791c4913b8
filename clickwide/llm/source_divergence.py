"""Compare how the sources of each language use words.

Every source's term frequencies are set against those of each other source, and against those
of the whole language: the first shows which sources are unlike the rest, the second which
terms make a source stand out (boilerplate, machine text, a narrow subject).

Terms are counted in tasks, packed by length: those of up to 8 or 16 bytes become one or two
64-bit words, which are sorted by radix and counted as runs; longer ones are sorted as bytes,
one bucket for each length. Spark adds the counts up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwide.llm.words import slices, text_bytes
from clickwide.session import run_folder

#: Bytes of text whose terms are sorted at once, unless a single text is longer.
CHUNK_BYTES = 8 << 20
#: What frequencies are shares of.
SCALE = 1_000_000_000
_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | (_BYTES >= 0x41) & (_BYTES <= 0x5A) | (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Keeps the first k bytes of a word read with the first byte highest.
_KEEP = np.array([(1 << 64) - (1 << (64 - 8 * k)) for k in range(9)], dtype=np.uint64)


def term_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all ``texts``, and each term's text, first byte and end.

    A term is a longest run of ASCII letters and characters beyond ASCII. Eight spare bytes follow.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    inside = _LETTER[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    start, end = edges[::2], edges[1::2]
    return np.append(_LOWER[data], np.zeros(16, np.uint8)), np.searchsorted(offsets, start, side="right") - 1, start, end


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit ``words``, the first one highest: sixteen bits at a
    time from the lowest, as numpy's stable sort of 16-bit numbers is a radix sort."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(terms in sorted order, whether each differs from the one before it), by length of term."""
    size = end - start
    at = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))  # the eight bytes from each place on
    for shortest, longest in ((1, 8), (9, 16)):
        own = np.flatnonzero((size >= shortest) & (size <= longest))
        if len(own):
            words = [at[start[own] + k].astype(np.uint64) & _KEEP[np.minimum(size[own] - k, 8)] for k in range(0, longest, 8)]
            order = radix_order(words)
            new = np.ones(len(own), dtype=bool)
            new[1:] = np.any([word[order][1:] != word[order][:-1] for word in words], axis=0)
            yield own[order], new
    long = np.flatnonzero(size > 16)
    for length in np.unique(size[long]):
        own = long[size[long] == length]
        terms = data[start[own][:, None] + np.arange(length)].view(f"S{length}").ravel()
        order = np.argsort(terms, kind="stable")
        new = np.ones(len(own), dtype=bool)
        new[1:] = terms[order][1:] != terms[order][:-1]
        yield own[order], new


def _substrings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(end - start))
    joined = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined)).cast(pa.string())


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(groups, terms, occurrences, texts with the term) for each term and group of texts that
    has it. ``group`` has a number for each text, in rising order."""
    data, text, start, end = term_bounds(texts)
    for order, new in _buckets(data, start, end):
        own = text[order]
        new_text, new_group = new.copy(), new.copy()
        new_text[1:] |= own[1:] != own[:-1]
        new_group[1:] |= group[own][1:] != group[own][:-1]
        first = np.flatnonzero(new_group)
        yield (group[own[first]], _substrings(data, start[order[first]], end[order[first]]),
               np.diff(np.append(first, len(order))), np.add.reduceat(new_text.astype(np.int64), first))


def source_term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source, and rows that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=CHUNK_BYTES):
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            lang, source = (table[name].combine_chunks() for name in ("lang", "source"))
            changes = [np.asarray(pc.not_equal(column[1:], column[:-1])) for column in (lang, source)]
            group = np.append(0, np.cumsum(changes[0] | changes[1]))
            first = np.searchsorted(group, np.arange(group[-1] + 1))
            for own, terms, n, rows in count_terms(table["text"].combine_chunks(), group):
                at = pa.array(first[own])
                yield pa.record_batch([lang.take(at), source.take(at), terms, pa.array(n), pa.array(rows)],
                                      names=["lang", "source", "term", "n", "docs"])

    named = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    return (named.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exactly."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + 1)) DIV ({total} + terms)")


def exact_shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``share`` of a table of counts (term, source): by long division, so that no step exceeds 64 bits."""
    by = totals + terms
    whole, rest = np.divmod(counts + 1, by)
    for _ in range(3):  # three digits of SCALE at a time
        digits, rest = np.divmod(rest * 1000, by)
        whole = whole * 1000 + digits
    return whole + 1


def _source_distances(terms: DataFrame) -> DataFrame:
    """(lang, i, j, value): how far sources i and j of a language are apart over all its terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in set(langs):
                own = batch.filter(pa.array(langs == lang))
                totals = np.array(own["totals"][0].as_py(), dtype=np.int64)
                counts = pc.list_flatten(own["counts"]).to_numpy().reshape(own.num_rows, len(totals))
                p = exact_shares(counts, totals, own["terms"][0].as_py())
                distance = np.array([((p[:, [i]] - p) ** 2 // p).sum(axis=0) for i in range(len(totals))])
                sums[lang] = sums.get(lang, 0) + distance
        for lang, distance in sums.items():
            i, j = np.indices(distance.shape)
            yield pa.record_batch([pa.array([lang] * distance.size, pa.string()), pa.array(i.ravel().astype(np.int32)),
                                   pa.array(j.ravel().astype(np.int32)), pa.array(distance.ravel())], names=["lang", "i", "j", "value"])

    return (terms.select("lang", "terms", "totals", "counts").mapInArrow(run, "lang string, i int, j int, value long")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How unlike each other the sources of every language are, and by which terms.

    Only terms in ``min_docs`` rows of a language or more count. A term's share p in a source is
    1 + floor(10^9 * (count + 1) / (all counts + terms)), and sources or languages are set against
    each other by floor((p - q)^2 / q). Returns lang, source, part, item, value, rank: in part
    'pair' the item is each other source of the language and the value the sum over all terms;
    in part 'term' it is each of the ``top`` terms that the source has more of than its
    language. Null texts, languages and sources are read as ''. A source without terms still has
    its pairs, with value 0 if no term of its language counts. Repeated rows count one by one.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source_divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """``df`` from a table of known size: Spark broadcasts it in joins only if it is small."""
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    held = stored(source_term_counts(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= min_docs), "terms")
    groups = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    own = held.select("lang", F.explode("held").alias("h")).groupBy("lang", F.col("h.source").alias("source")).agg(F.sum("h.n").alias("own"))
    langs = held.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    sources = stored(groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["own", "terms", "total"]), "sources")

    in_source = held.select("lang", F.col("term").alias("item"), F.col("n").alias("all"), F.explode("held").alias("h")).select(
        "lang", F.col("h.source").alias("source"), "item", "all", F.col("h.n").alias("n"))
    terms = (in_source.join(sources, ["lang", "source"])
             .withColumn("p", share("n", "own")).withColumn("q", share("`all`", "total")).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) DIV q").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    lists = stored(sources.groupBy("lang").agg(F.first("terms").alias("terms"), F.sort_array(F.collect_list(F.struct("source", "own"))).alias("s"))
                   .select("lang", "terms", F.col("s.source").alias("sources"), F.col("s.own").alias("totals")), "lists")
    counts = F.transform("sources", lambda s: F.coalesce(F.try_element_at(F.map_from_entries("held"), s), F.lit(0)))
    distances = _source_distances(held.join(lists, "lang").select("lang", "terms", "totals", counts.alias("counts")))
    one, other = (lists.select("lang", F.posexplode("sources").alias(k, name)) for k, name in (("i", "source"), ("j", "item")))
    pairs = (one.join(other, "lang").where("i <> j").join(distances, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
