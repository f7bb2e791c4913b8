"""Labelled samples for classifiers, and scores set against them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwide.operators.lookup import BROADCAST_MAX_BYTES, estimated_row_bytes


def fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labels_to_learn(labels: DataFrame, label: str, learn_from: Column) -> DataFrame:
    """(doc_id, label) of every document with a label of 0 or 1 that may be learned from, once each."""
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn_from)
            .dropDuplicates(["doc_id"]))


def join_labels(docs: DataFrame, chosen: DataFrame, rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``docs`` with their labels, where ``chosen`` has ``rows`` of them.

    Labels go to the texts while they are estimated at ``max_bytes`` or less, so that no text is
    shuffled to find out whether it has one. More of them are joined by sort-merge.
    """
    few = rows * estimated_row_bytes(chosen.schema) <= max_bytes
    return docs.join(F.broadcast(chosen) if few else chosen, "doc_id")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, max_rows: int,
                   *others: str) -> DataFrame:
    """Whole texts of at most ``max_rows`` documents, as (text, label) and ``others`` of their columns.

    ``learn_from`` says by doc_id which rows may be learned from. When there are more, the
    sample is the same random one at every run. Its ids are few, so they are broadcast.
    """
    chosen = labels_to_learn(labels, label, learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text", *others).join(F.broadcast(chosen), "doc_id").select("text", "label", *others)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_cut(raw: np.ndarray, y: np.ndarray, false_weight: float = 1.0, rows: np.ndarray | None = None) -> float:
    """The raw score between two neighbours that misjudges fewest rows; a 1 taken for a 0
    counts ``false_weight`` times. ``rows`` says how many rows each score stands for."""
    order = np.argsort(raw, kind="stable")
    rows = np.ones(len(raw)) if rows is None else rows[order]
    raw, y = raw[order], y[order]
    errors = np.concatenate([[0], np.cumsum(np.where(y == 1, false_weight, -1.0) * rows)])
    good = np.append(np.diff(raw) > 0, True)
    good = np.concatenate([[True], good])
    at = np.flatnonzero(good & (errors <= errors[good].min() + 1e-9))
    k = int(at[len(at) // 2])
    low = raw[k - 1] if k else raw[0] - 1.0
    return float((low + (raw[k] if k < len(raw) else raw[-1] + 1.0)) / 2)


def calibration(raw: np.ndarray, y: np.ndarray, cut: float, at: float,
                rows: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and shift that turn a raw score into logits, with ``cut`` at probability ``at``."""
    slope = 1.0
    base = np.log(at / (1 - at))
    x = raw - cut
    for _ in range(200):
        p = logistic(slope * x + base)
        slope = max(0.05, slope + np.average((y - p) * x, weights=rows)
                    / max(1e-3, np.average(p * (1 - p) * x * x, weights=rows) + 1e-2))
        slope = min(slope, 50.0)
    return slope, base - slope * cut
