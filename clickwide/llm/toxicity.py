"""Toxicity by a small convolutional text classifier.

Each word is the sum of hashed embeddings of itself and of its beginnings, filters of
several widths run over the words, and the strongest answers of each filter decide.

Every labelled document is learned from, where it is stored: a first network is trained on one
part of them, then each part trains a copy of it, and the mean of what they changed is the next.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwide.llm.labelled import best_cut, calibration, join_labels, labels_to_learn, logistic
from clickwide.llm.words import NOT_ALNUM, slices, split_words

BUCKETS = 1 << 15
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 12
#: Bytes of a word's beginnings that have an embedding of their own.
HEADS = (4, 6, 8)
#: Answers of each filter that count, strongest first.
STRONGEST = 2
#: Labelled documents in each of the parts that train a copy of the network.
PART_DOCUMENTS = 9000
#: Times that every part is learned from after the first network.
ROUNDS = 3
#: Groups of parameters that are averaged apart from each other.
SECTIONS = 64


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, one column for itself and for each beginning, and
    the place of every text's first word."""
    words = split_words(pc.utf8_lower(texts), lower=False, breaks=NOT_ALNUM)
    codes = [words.hashes, *(words.heads(n) + np.uint64(n) for n in HEADS)]
    return np.stack([(c >> np.uint64(20)).astype(np.uint32) & np.uint32(BUCKETS - 1) for c in codes], axis=1).astype(np.int32), words.first


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # by width: (width, SIZE, FILTERS)
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answers of every filter over one text, and at which words."""
        x = self.embeddings[codes[:, 0]]
        for k in range(1, codes.shape[1]):
            x = x + self.embeddings[codes[:, k]]
        values = np.zeros((STRONGEST, len(WIDTHS) * FILTERS), dtype=np.float32)
        places = np.full(values.shape, -1)
        for k, width in enumerate(WIDTHS):
            n = len(x) - width + 1
            if n < 1:
                continue
            out = x[:n] @ self.filters[k][0]
            for j in range(1, width):
                out += x[j:j + n] @ self.filters[k][j]
            own, columns = slice(k * FILTERS, (k + 1) * FILTERS), np.arange(FILTERS)
            for r in range(min(STRONGEST, n)):
                at = out.argmax(axis=0)
                values[r, own], places[r, own] = np.maximum(out[at, columns], 0), at
                out[at, columns] = -np.inf
        return values, places

    def raw(self, codes: np.ndarray) -> float:
        return float((self.pooled(codes)[0] * self.weights).sum() + self.bias)

    def score(self, codes: np.ndarray) -> float:
        """0 to 1; higher is likelier toxic."""
        return float(logistic(np.array(self.slope * self.raw(codes) + self.shift)))


class Trainer:
    """Adaptive gradient descent on the logistic loss. Each document weighs its class's ``shares``.

    ``state`` holds everything learned: one row of ``SIZE`` parameters each, and beside them the
    sums of their squared gradients. The model's arrays are views of it.
    """

    def __init__(self, shares: np.ndarray, state: np.ndarray | None = None, rate: float = 0.1):
        filters = [(w, SIZE, FILTERS) for w in WIDTHS]
        shapes = [(BUCKETS, SIZE), *filters, (STRONGEST, len(WIDTHS) * FILTERS), (1, SIZE)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        new = state is None
        self.state = np.full((2, ends[-1] // SIZE, SIZE), 1e-3, dtype=np.float32) if new else state.copy()
        values, self.squares = ([part.reshape(shape) for part, shape in zip(np.split(half.reshape(-1), ends[:-1]), shapes)]
                                for half in self.state)
        if new:
            rng = np.random.default_rng(0)
            for array, scale in zip(values, (0.1, *(0.3 for _ in WIDTHS), 0.3, 0.0)):
                array[...] = rng.normal(0, scale, array.shape)
        self.bias, self.shares, self.rate = values[-1], shares, rate
        self.model = ToxicityModel(values[0], values[1:-2], values[-2], float(self.bias[0, 0]))

    def _step(self, array: np.ndarray, squared: np.ndarray, at, gradient: np.ndarray) -> None:
        squared[at] += gradient * gradient
        array[at] -= self.rate * gradient / np.sqrt(squared[at])

    def learn(self, codes: np.ndarray, label: int) -> None:
        """One step on one document."""
        model = self.model
        values, places = model.pooled(codes)
        error = float((logistic(np.array((values * model.weights).sum() + model.bias)) - label) * self.shares[label])
        if abs(error) < 1e-3:
            return
        back = np.float32(error) * model.weights * (values > 0)
        rows, downs = [], []
        for k, width in enumerate(WIDTHS):
            r, f = np.nonzero(back[:, k * FILTERS:(k + 1) * FILTERS])
            if not len(r):
                continue
            g = back[r, k * FILTERS + f]
            own = codes[places[r, k * FILTERS + f][:, None] + np.arange(width)]  # answer, word, code
            x = model.embeddings[own].sum(axis=2)
            downs.append((g[:, None, None] * model.filters[k][:, :, f].transpose(2, 0, 1)).reshape(-1, SIZE))
            rows.append(own.reshape(-1, own.shape[2]))
            slope = np.zeros((FILTERS, width, SIZE), dtype=np.float32)
            np.add.at(slope, f, g[:, None, None] * x)
            self._step(model.filters[k], self.squares[1 + k], ..., slope.transpose(1, 2, 0))
        self._step(model.weights, self.squares[-2], ..., np.float32(error) * values)
        self.bias[0, 0] -= 0.01 * error
        model.bias = float(self.bias[0, 0])
        if rows:
            codes, at = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(codes), SIZE), dtype=np.float32)
            np.add.at(total, at.reshape(-1), np.repeat(np.concatenate(downs), 1 + len(HEADS), axis=0))
            self._step(model.embeddings, self.squares[0], codes, total)


def first_network(texts: list[np.ndarray], y: np.ndarray, shares: np.ndarray, steps: int = 30_000) -> np.ndarray:
    """The state of a network trained several times over on the same documents."""
    trainer, rng = Trainer(shares), np.random.default_rng(0)
    for _ in range(min(12, max(4, steps // max(1, len(y))))):
        for i in rng.permutation(len(y)):
            trainer.learn(texts[i], int(y[i]))
    return trainer.state


def next_network(labelled: DataFrame, state: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The state after every partition of (text, label) has trained a copy of the network once.

    A row of parameters moves by the mean of the changes that the copies made to it; copies
    that never met its words have no say. The means are formed in Spark, a section at a time.
    """
    shared, shape = labelled.sparkSession.sparkContext.broadcast(state), state.shape

    def run(batches):
        trainer, rng = Trainer(shares, shared.value), np.random.default_rng(0)
        for batch in slices(batches):
            codes, first = word_codes(batch["text"])
            y = batch["label"].to_pylist()
            for i in rng.permutation(len(y)):
                trainer.learn(codes[first[i]:first[i + 1]], y[i])
        change = trainer.state - shared.value
        moved = np.flatnonzero(change.any(axis=(0, 2)))
        for section in range(SECTIONS):
            own = moved[moved % SECTIONS == section]
            if len(own):
                yield pa.record_batch([pa.array([section], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                       pa.array([own.tobytes()], pa.binary()), pa.array([change[:, own].tobytes()], pa.binary())],
                                      names=["section", "part", "moved", "change"])

    def mean(table: pa.Table) -> pa.Table:
        total, copies = np.zeros(shape), np.zeros(shape[1])
        for row in table.sort_by("part").to_pylist():
            own = np.frombuffer(row["moved"], dtype=np.int64)
            total[:, own] += np.frombuffer(row["change"], dtype=np.float32).reshape(2, len(own), SIZE)
            copies[own] += 1
        own = np.flatnonzero(copies)
        change = (total[:, own] / copies[own][:, None]).astype(np.float32)
        return pa.table({"moved": pa.array([own.tobytes()], pa.binary()), "change": pa.array([change.tobytes()], pa.binary())})

    changes = (labelled.select("text", "label").mapInArrow(run, "section int, part int, moved binary, change binary")
               .groupBy("section").applyInArrow(mean, "moved binary, change binary").collect())
    state = state.copy()
    for row in changes:
        own = np.frombuffer(row["moved"], dtype=np.int64)
        state[:, own] += np.frombuffer(row["change"], dtype=np.float32).reshape(2, len(own), SIZE)
    return state


def raw_score_counts(labelled: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Raw scores to three decimals, with their labels, languages and numbers of documents."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            codes, first = word_codes(batch["text"])
            raw = [round(shared.value.raw(codes[a:b]), 3) for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch([pa.array(raw, pa.float64()), batch["label"], batch["lang"]], names=["raw", "label", "lang"])

    found = (labelled.select("text", "label", F.coalesce("lang", F.lit("")).alias("lang"))
             .mapInArrow(run, "raw double, label int, lang string")
             .groupBy("raw", "label", "lang").count().orderBy("raw", "label", "lang").toArrow())
    return tuple(found[c].to_numpy() for c in ("raw", "label", "lang", "count"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, cut_score: float = 0.7,
                 part_documents: int = PART_DOCUMENTS) -> ToxicityModel | None:
    """Learn from every labelled document. A quarter of them is kept back, to set the scores'
    scale and a threshold for each language. Without labels of both kinds there is no model."""
    chosen = labels_to_learn(labels, "toxic", learn_from)
    rows = chosen.count()
    parts = max(1, -(-rows // part_documents))
    labelled = (join_labels(docs.select("doc_id", "text", "lang"), chosen, rows)
                .select("text", "lang", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held"))
                .repartition(parts).persist(StorageLevel.DISK_ONLY))
    try:
        counts = np.zeros((2, 2), dtype=np.int64)
        for row in labelled.groupBy("held", "label").count().collect():
            counts[int(row["held"]), row["label"]] = row["count"]
        if not counts.sum(axis=0).all():
            return None
        if counts.all():
            training, held = labelled.where(~F.col("held")), labelled.where("held")
            counts = counts[0]
        else:
            training, held, counts = labelled, labelled, counts.sum(axis=0)
        shares = counts.sum() / 2 / counts

        def encode(batches):
            for batch in slices(batches):
                codes, first = word_codes(batch["text"])
                yield pa.record_batch([pa.array([codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                                       batch["label"]], names=["codes", "label"])

        part = (training.where(F.spark_partition_id() == 0).select("text", "label")
                .mapInArrow(encode, "codes binary, label int").toArrow().to_pylist())
        part.sort(key=lambda row: (row["codes"], row["label"]))
        state = first_network([np.frombuffer(row["codes"], dtype=np.int32).reshape(-1, 1 + len(HEADS)) for row in part],
                              np.array([row["label"] for row in part]), shares)
        for _ in range(ROUNDS if parts > 1 else 0):
            state = next_network(training, state, shares)
        model = Trainer(shares, state).model
        raw, truth, langs, rows = raw_score_counts(held, model)
    finally:
        labelled.unpersist()
    model.slope, model.shift = calibration(raw, truth, best_cut(raw, truth, rows=rows), cut_score, rows)
    scores = logistic(model.slope * raw + model.shift)
    for lang in sorted(set(langs)):
        own = langs == lang
        if min(np.bincount(truth[own], rows[own], minlength=2)) >= 10:
            model.thresholds[lang] = best_cut(scores[own], truth[own], rows=rows[own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, lang_threshold, flagged) for every row of ``docs``.

    The score comes from the whole text alone. ``flagged`` compares it with the threshold
    of the row's ``lang``; one without enough labels, or a null, has ``threshold``. A null
    text scores as an empty one. Without a model every text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in slices(batches):
            codes, first = word_codes(batch["text"])
            scores = [model.score(codes[a:b]) if model else 0.0 for a, b in zip(first[:-1], first[1:])]
            limits = [model.thresholds.get(lang or "", threshold) if model else threshold for lang in batch["lang"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(limits, pa.float64()),
                                   pa.array([s >= t for s, t in zip(scores, limits)], pa.bool_())],
                                  names=["doc_id", "score", "lang_threshold", "flagged"])

    return docs.select("doc_id", "text", "lang").mapInArrow(
        run, "doc_id long, score double, lang_threshold double, flagged boolean")
