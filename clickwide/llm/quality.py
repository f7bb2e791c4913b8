"""Text quality by support vectors over naive Bayes features.

A text is the set of its byte n-grams and of how often, in powers of two, it repeats a
word at once. Each n-gram weighs as much as the log of how much
likelier it is in good texts than in bad ones, and a linear hinge-loss model is fitted on
these weights by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickwide.llm.labelled import best_cut, calibration, labelled_texts, logistic
from clickwide.llm.words import slices, split_words, text_bytes

BUCKETS = 1 << 18
ORDERS = (2, 3, 4)
#: Buckets that say that a word came again at once 1, 2, 4 ... times or more.
REPEATS = np.arange(32, dtype=np.int32)
#: Labelled documents that the model is fitted on at most.
MAX_LABELLED = 6000


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct buckets of its byte n-grams."""
    data, offsets = text_bytes(texts)
    codes = np.zeros((len(ORDERS), len(data)), dtype=np.int32)
    value = data.astype(np.uint32)
    for n in range(2, max(ORDERS) + 1):
        value = value[:-1] << np.uint32(8) | data[n - 1:] if len(value) else value
        if n in ORDERS:
            hashed = (value + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(14)
            hashed = np.maximum(hashed, np.uint32(len(REPEATS)))
            codes[ORDERS.index(n), :len(value)] = hashed
    words = split_words(texts)
    again = np.concatenate([[0], np.cumsum(words.hashes[1:] == words.hashes[:-1]), [0]])
    last_word = np.maximum(words.first[1:] - 1, words.first[:-1])
    repeats = np.where(np.diff(words.first) > 1, again[last_word] - again[np.minimum(words.first[:-1], len(again) - 1)], 0)
    last = np.zeros(BUCKETS, dtype=np.int32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = np.concatenate([*(codes[k, a:max(a, b - n + 1)] for k, n in enumerate(ORDERS)),
                              REPEATS[:int(repeats[i]).bit_length()]])
        place = np.arange(len(own), dtype=np.int32)
        last[own] = place
        yield own[last[own] == place]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, ngrams: np.ndarray) -> float:
        return float(self.weights[ngrams].sum() / np.sqrt(max(1, len(ngrams))) + self.bias)

    def score(self, ngrams: np.ndarray) -> float:
        """0 to 1; higher is better text."""
        return float(logistic(np.array(self.slope * self.raw(ngrams) + self.shift)))


def log_count_ratios(texts: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, BUCKETS), smoothing)
    for own, label in zip(texts, y):
        counts[label, own] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit_support_vectors(texts: list[np.ndarray], y: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Dual coordinate descent on the L2-regularised hinge loss; both classes weigh the same.

    The features of a text take twice the memory of its n-grams, so they are worked out when
    it is its turn and never kept for all texts.
    """
    ratios = log_count_ratios(texts, y)

    def features(own: np.ndarray) -> np.ndarray:
        return ratios[own] / np.sqrt(max(1, len(own)))

    signs = np.where(y == 1, 1.0, -1.0)
    caps = cost * len(y) / 2 / np.maximum(1, np.bincount(y, minlength=2))[y]
    norms = np.array([values @ values + 1 for values in map(features, texts)])
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            own, values = texts[i], features(texts[i])
            slack = 1 - signs[i] * (weights[own] @ values + bias)
            step = min(caps[i], max(0.0, alpha[i] + slack / norms[i])) - alpha[i]
            if step:
                alpha[i] += step
                weights[own] += step * signs[i] * values
                bias += step * signs[i]
    return QualityModel((weights * ratios).astype(np.float32), bias)


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, cut_score: float = 0.3,
                max_labelled: int = MAX_LABELLED, keep_weight: float = 5.0) -> QualityModel | None:
    """Fit on labelled documents, a quarter of them kept back to set the scores' scale.

    Texts are best told apart at ``cut_score``, where refusing a good one counts
    ``keep_weight`` times. Without labels of both kinds there is no model.
    """
    def run(batches):
        for batch in slices(batches):
            yield pa.record_batch([pa.array([x.tobytes() for x in ngram_sets(batch["text"])], pa.binary()), batch["label"]],
                                  names=["ngrams", "label"])

    sample = (labelled_texts(docs, labels, "quality", learn_from, max_labelled)
              .mapInArrow(run, "ngrams binary, label int").toArrow())
    y = np.array(sample["label"].to_pylist(), dtype=np.int64)
    if len(set(y.tolist())) < 2:
        return None
    data, offsets = text_bytes(sample["ngrams"])
    del sample
    texts = np.split(data.view(np.int32), offsets[1:-1] // 4)  # views: the n-grams are in memory once
    order = np.array(sorted(range(len(texts)), key=lambda i: (texts[i].sum(), len(texts[i]), y[i])), dtype=np.int64)
    texts, y = [texts[i] for i in order], y[order]
    held = np.arange(len(y)) % 4 == 0
    if len(set(y[held].tolist())) < 2 or len(set(y[~held].tolist())) < 2:
        held = np.ones(len(y), dtype=bool)
        model = fit_support_vectors(texts, y)
    else:
        model = fit_support_vectors([texts[i] for i in np.flatnonzero(~held)], y[~held])
    raw = np.array([model.raw(texts[i]) for i in np.flatnonzero(held)])
    model.slope, model.shift = calibration(raw, y[held], best_cut(raw, y[held], keep_weight), cut_score)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from its whole text alone.

    A null text scores as an empty one. Without a model every text scores 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in slices(batches):
            scores = [model.score(own) for own in ngram_sets(batch["text"])] if model else [1.0] * batch.num_rows
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel | None, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose whole text scores ``min_score`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in slices(batches):
            yield batch.filter(pa.array([model is None or model.score(own) >= min_score
                                         for own in ngram_sets(batch["text"])], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
