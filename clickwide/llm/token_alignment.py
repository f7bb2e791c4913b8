"""Align the tokens that two tokenizers cut the same texts into.

Both tokenizers cover the bytes of a text from beginning to end. Wherever a token of each
ends at the same byte, the two are linked, and the texts fall into groups of tokens that
cover the same bytes. How often two tokens are linked in the whole corpus says which token of
one vocabulary stands for a token of the other.

Tasks work on Arrow columns: token lists are flattened with the number of their text, running
sums of token sizes give the bytes where tokens end, and a hash join on (text, end) links them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwide.llm.vocabulary import read_vocabulary
from clickwide.llm.words import slices, text_bytes
from clickwide.session import run_folder

#: Bytes of text whose tokens are aligned at once, unless a single text is longer.
CHUNK_BYTES = 2 << 20
#: Documents whose links are looked up at once.
ROWS = 1000
_SEPARATORS = (",", "|", ";")
_SPACE_IN_SPACE = re.compile(r" (?:\s|\Z)").search


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, those from U+0100 on for the other bytes in order."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level vocabulary of the tokenizers library; reads a space before each text."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        characters = _byte_characters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        size = max(self.tokenizer.get_vocab_size(), max(vocabulary.values()) + 1)
        self.tokens = [b""] * size
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)]


class PieceTokenizer:
    """A sentencepiece vocabulary, which puts a space before each text itself."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=definition)
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
                       for i in range(self.tokenizer.get_piece_size()) for piece in [self.tokenizer.id_to_piece(i)]]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class TokenColumn:
    """The tokens of a column of texts, one after the other."""

    def __init__(self, ids: list[list[int]], tokens: pa.LargeBinaryArray, sizes: np.ndarray):
        lists = pa.array(ids, pa.list_(pa.int32()))
        self.counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ids, self.text = pc.list_flatten(lists), pc.list_parent_indices(lists)
        running = pc.cumulative_sum(pa.array(sizes[self.ids.to_numpy()])).to_numpy()
        self.bounds = np.append(0, running)[np.append(0, np.cumsum(self.counts))]
        self.ends = running - self.bounds[:-1][self.text.to_numpy()]
        self.tokens = tokens

    def covers(self, texts: list[str]) -> list[bool]:
        """Whether the tokens of each text make up a space and the text."""
        joined = self.tokens.take(self.ids).buffers()[2]
        view = memoryview(joined).cast("B") if joined is not None else b""  # bytes as unsigned numbers
        return [view[a:b] == b" " + text.encode() for a, b, text in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), texts)]

    def keyed(self, name: str) -> pa.Table:
        return pa.table({"text": self.text, "end": pa.array(self.ends), name: pa.array(np.arange(len(self.ids)))})


class TokenAligner:
    """Aligns texts by the strings between their spaces, each different one once.

    Byte-level vocabularies cut a text before a space that something other than white space
    follows, so these strings, each with the space before it, are encoded alone. A text with a
    space before other white space, at its beginning or end is encoded as a whole, and so is
    every text if the second vocabulary has tokens that hold several words.
    """

    def __init__(self, first: ByteLevelTokenizer, second: PieceTokenizer):
        self.sides = [(side, pa.array(side.tokens, pa.large_binary()), np.array([len(t) for t in side.tokens], dtype=np.int64))
                      for side in (first, second)]
        self.width = len(second.tokens)
        self.by_word = not any(b" " in token.lstrip(b" ") for token in second.tokens)
        ids = range(max(len(first.tokens), self.width))
        self.written = pa.array([f"{i}{mark}" for i in ids for mark in _SEPARATORS], pa.large_string())

    def _parts(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """All different strings of ``texts``, and which of them make up each text."""
        parts = [[] if not text else [text] if not self.by_word or text[0] == " " or _SPACE_IN_SPACE(text) else text.split(" ")
                 for text in texts]
        lists = pa.array(parts, pa.list_(pa.string()))
        coded = pc.dictionary_encode(pc.list_flatten(lists))
        return (coded.dictionary.to_pylist(), coded.indices.to_numpy(),
                np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, list[memoryview]]:
        """Per text: tokens of both sides and links; all links as numbers (first id * width +
        second id); and per text its groups as written text. Texts that a side changes have none."""
        parts, at, bounds = self._parts([text or "" for text in texts])
        whole, counts, links, groups = self._align_parts(parts)
        damaged = np.append(0, np.cumsum(~whole[at]))[bounds]
        sizes = np.where(np.diff(damaged) == 0, np.diff(bounds), 0)
        at = at[np.repeat(sizes > 0, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(sizes))
        totals = [np.append(0, np.cumsum(n[at]))[bounds] for n in counts]
        written = groups.take(pa.array(at))
        _, offsets, data = written.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[bounds].tolist()
        view = memoryview(data) if data is not None else memoryview(b"")
        return ([np.diff(total) for total in totals], pc.list_flatten(links.take(pa.array(at))).to_numpy(),
                [view[low:max(low, high - 1)] for low, high in zip(offsets[:-1], offsets[1:])])

    def _align_parts(self, parts: list[str]) -> tuple[np.ndarray, list[np.ndarray], pa.ListArray, pa.LargeStringArray]:
        """Per part: whether both sides cover it, numbers of tokens and links, links, and groups
        (with a mark at the end)."""
        ids = [side.encode(parts) for side, _, _ in self.sides]
        columns = [TokenColumn(found, *side[1:]) for found, side in zip(ids, self.sides)]
        whole = np.logical_and(*(column.covers(parts) for column in columns))
        if not whole.all():
            columns = [TokenColumn([tokens if ok else [] for tokens, ok in zip(found, whole)], *side[1:])
                       for found, side in zip(ids, self.sides)]
        a, b = columns
        links = a.keyed("a").join(b.keyed("b"), keys=["text", "end"], join_type="inner", use_threads=False)
        at_a, at_b = np.sort(links["a"].to_numpy()), np.sort(links["b"].to_numpy())  # both run along the parts
        ids_a, ids_b = a.ids.to_numpy(), b.ids.to_numpy()
        n_links = np.bincount(a.text.to_numpy()[at_a], minlength=len(parts))
        pairs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)).astype(np.int32)),
                                         pa.array(ids_a[at_a].astype(np.int64) * self.width + ids_b[at_b]))
        return whole, [a.counts, b.counts, n_links], pairs, self._written_groups(ids_a, ids_b, at_a, at_b, a.counts + b.counts)

    def _written_groups(self, ids_a, ids_b, at_a, at_b, counts) -> pa.LargeStringArray:
        """``a1,a2|b1;a3|b2,b3;`` for every part: each token with the mark after it, in its place."""
        index = np.zeros(len(ids_a) + len(ids_b), dtype=np.int64)
        i, j = np.arange(len(ids_a)), np.arange(len(ids_b))
        group_a, group_b = np.searchsorted(at_a, i), np.searchsorted(at_b, j)
        index[i + np.append(0, at_b + 1)[group_a]] = ids_a.astype(np.int64) * 3 + (i == at_a[group_a])
        index[j + at_a[group_b] + 1] = ids_b.astype(np.int64) * 3 + 2 * (j == at_b[group_b])
        _, offsets, data = self.written.take(pa.array(index)).buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[np.append(0, np.cumsum(counts))]
        return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(bounds), data)


def _aligned(docs: DataFrame, first: bytes, second: bytes, number: np.dtype, digest: bool) -> DataFrame:
    """One row per document with its links, and its groups as text or as a digest of it.

    The links of a row are the bytes of their numbers: Spark hands these on as they are, while
    arrays would be taken apart in the memory of every task that reads them.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def written(groups: memoryview) -> str:
        if not digest:
            return bytes(groups).decode()
        return hashlib.sha256(groups).hexdigest() if len(groups) else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(ByteLevelTokenizer(shared.value[0]), PieceTokenizer(shared.value[1]))
        for batch in slices(batches, max_bytes=CHUNK_BYTES):
            counts, pairs, groups = aligner.align(batch["text"].to_pylist())
            offsets = (np.append(0, np.cumsum(counts[2])) * number.itemsize).astype(np.int32)
            links = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(pairs.astype(number))])
            yield pa.record_batch(
                [batch["doc_id"], *(pa.array(n.astype(np.int64)) for n in counts), links, pa.array([written(g) for g in groups], pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "links", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, links binary, groups string")


def _some_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, ROWS) for batch in batches for k in range(0, batch.num_rows, ROWS))


def link_counts(aligned: DataFrame, number: np.dtype) -> DataFrame:
    """(link, n): how often each two tokens are linked in all rows of ``aligned``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some_rows(batches):
            link, n = np.unique(text_bytes(batch["links"])[0].view(number), return_counts=True)
            yield pa.record_batch([pa.array(link.astype(np.int64)), pa.array(n.astype(np.int64))], names=["link", "n"])

    return aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, first_path: str, second_path: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text by a byte-level vocabulary (a ``.json`` file of the
    tokenizers library) and by a sentencepiece model.

    Returns doc_id, n_a and n_b (tokens), n_groups and n_links, n_best (links that are among the
    most frequent of their second token in the corpus), count_sum (of how often each link's two
    tokens are linked in the corpus), and ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that text. Null and empty texts, and texts that one of the
    tokenizers changes, have no tokens: zeros and an empty string. Repeated rows count one by
    one; other columns are ignored.

    Two tokens can only be linked if one ends with the bytes of the other, so the vocabularies
    bound the number of different links, whatever the corpus: a token of n bytes has at most n
    such partners that are shorter. Their counts go to every task.
    """
    spark = docs.sparkSession
    path = os.path.join(run_folder(spark, "token_alignment"), "aligned")
    first, second = read_vocabulary(first_path), read_vocabulary(second_path)
    width = len(PieceTokenizer(second).tokens)
    number = np.dtype(np.uint32 if len(ByteLevelTokenizer(first).tokens) * width <= 1 << 32 else np.int64)
    _aligned(docs, first, second, number, digest).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = link_counts(aligned, number).toArrow()
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(link)
    link, n = link[order], n[order]
    most = np.zeros(width, dtype=np.int64)
    np.maximum.at(most, link % width, n)
    shared = spark.sparkContext.broadcast((link, n, n == most[link % width]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in _some_rows(batches):
            bounds = np.append(0, np.cumsum(batch["n_groups"].to_numpy()))
            at = np.searchsorted(link, text_bytes(batch["links"])[0].view(number).astype(np.int64))
            sums = [np.append(0, np.cumsum(values[at], dtype=np.int64)) for values in (best, n)]
            yield pa.record_batch(
                [batch["doc_id"], batch["n_a"], batch["n_b"], batch["n_groups"], batch["n_groups"],
                 *(pa.array(total[bounds[1:]] - total[bounds[:-1]]) for total in sums), batch["groups"]],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups string")
