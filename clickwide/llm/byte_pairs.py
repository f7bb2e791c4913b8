"""Byte-level byte-pair encoding and decoding of whole documents, exact and in linear time.

A text is cut by the vocabulary's split pattern and each piece is encoded alone. Inside a
piece the encoder takes the longest vocabulary entry at each position and steps back where
two neighbours could not stand side by side after merging. Whether a pair of tokens can be
neighbours depends on those two alone, so that answer is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickwide.llm.vocabulary import read_vocabulary
from clickwide.llm.words import slices

#: How the rank files' vocabularies cut a text.
SPLIT_PATTERN = (r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++"
                 r"|\s+(?!\S)|\s+")
#: Strings and token pairs that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def last_merges(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """The two tokens that merge into each token, by rank.

    A single byte has itself twice. A token that merging never reaches has no entry.
    """
    merges = {}
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        if len(token) == 1:
            merges[rank] = (rank, rank)
            continue
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(itertools.pairwise(parts)))
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class PairMemory(dict):
    """Whether two tokens can be neighbours in an encoded text, worked out once each."""

    def __init__(self, merges: dict[int, tuple[int, int]]):
        self.merges = merges
        self.joined = {pair: rank for rank, pair in merges.items() if pair[0] != rank}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = stable = self._stable(*pair)
        return stable

    def _stable(self, left: int, right: int) -> bool:
        """Undo merges on both sides of the border, latest first: the border holds if no
        pair across it would have merged before the merge undone last."""
        before = len(self.merges) + len(self.joined) + (1 << 31)
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            parts = self.merges
            if left > right and parts[left][0] != left:
                before, left = left, parts[left][1]
            elif parts[right][0] != right:
                before, right = right + 1, parts[right][0]
            elif parts[left][0] != left:
                before, left = left, parts[left][1]
            else:
                return True


class PieceEncoder(dict):
    """The tokens of single pieces of a text, worked out once each."""

    def __init__(self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]]):
        self.ranks = ranks
        self.stable = PairMemory(merges)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        reached = {token: rank for token, rank in ranks.items() if rank in merges}
        for token, rank in reached.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.shorter = {rank: next(((reached[token[:n]], n) for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in reached), None) for token, rank in reached.items()}

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece)
        if len(piece) <= 64:  # longer ones hardly come again
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, piece: str) -> list[int]:
        """The tokens that merging leaves of ``piece``; one that is a token stays whole."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest = {end - match[1]: match for end, match in self.automaton.iter(data.decode("latin-1"))}
        stable, shorter = self.stable, self.shorter
        ids: list[int] = []
        starts: list[tuple[int, int]] = []  # of each token, where it starts and its length
        dead = set()  # positions whose rest cannot follow any valid beginning
        at, before, match = 0, -1, longest[-1]  # keyed by start - 1; later matches are longer
        while True:
            rank, size = match
            if (before < 0 or stable[before, rank]) and at + size not in dead:
                ids.append(rank)
                starts.append((at, size))
                at, before = at + size, rank
                if at == len(data):
                    return ids
                match = longest[at - 1]
                continue
            match = shorter[rank]
            while match is None:  # step back and try a shorter token there
                dead.add(at)
                at = starts.pop()[0]
                match = shorter[ids.pop()]
                before = ids[-1] if ids else -1


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder(dict):
    """Token ids of the strings between spaces, as little-endian 32-bit integers.

    The split pattern always cuts before a space that something other than white space
    follows. So texts without double spaces can be encoded string by string, and each
    string (with its leading space) is worked out once.
    """

    def __init__(self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]]):
        self.pieces = PieceEncoder(ranks, merges)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, part: str) -> bytes:
        pieces = self.pieces
        packed = pack_ids([i for piece in self.split(part) for i in pieces[piece]])
        if len(part) <= 64:  # longer ones hardly come again
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return b"".join(map(self.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + part] for part in rest])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _encoded(batches: Iterable[pa.RecordBatch], vocabulary) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes]]]:
    """For each batch, the packed ids of every text and the bytes they decode to."""
    encoder = TextEncoder(*vocabulary.value)
    for batch in slices(batches):
        ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
        yield batch, ids, [encoder.decode(x) for x in ids]


def _shared_vocabulary(docs: DataFrame, path: str):
    ranks = parse_ranks(read_vocabulary(path))
    return docs.sparkSession.sparkContext.broadcast((ranks, last_merges(ranks)))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text with the rank file at ``path``.

    Returns doc_id, ``ids array<int>`` and ``decoded``, the text decoded again from the
    ids. A null or empty text has no ids. Repeated rows are encoded one by one; other
    columns of ``docs`` are ignored.
    """
    vocabulary = _shared_vocabulary(docs, path)

    def run(batches):
        for batch, ids, decoded in _encoded(batches, vocabulary):
            yield pa.record_batch([batch["doc_id"], pa.array([np.frombuffer(x, dtype="<i4") for x in ids], pa.list_(pa.int32())),
                                   pa.array([x.decode() for x in decoded], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode like ``encode_documents``, but return sizes and SHA-256 digests:
    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers)
    and decoded_sha256 (of the decoded bytes)."""
    vocabulary = _shared_vocabulary(docs, path)

    def run(batches):
        for batch, ids, decoded in _encoded(batches, vocabulary):
            yield pa.record_batch([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                                   pa.array([hashlib.sha256(x).hexdigest() for x in decoded])],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
