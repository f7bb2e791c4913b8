"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, data folder) and works on everything the stage before it
kept. ``run`` applies them in order and stores what each one returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwide.llm import byte_pairs, contamination, jaccard_join, line_dedup, quality
from clickwide.llm.labelled import fold
from clickwide.llm.vocabulary import vocabulary_path
from clickwide.session import run_folder
from clickwide.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones takes for bad text."""
    labelled = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.keep_good_texts(docs, quality.fit_quality(labelled, labels, fold(5) != 0))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that an earlier document or line has, and documents left empty by it."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return byte_pairs.encode_documents(docs, vocabulary_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus of ``documents`` in ``data_dir``: doc_id, ids, decoded.

    Each stage's result is a Parquet table in a new folder below the shared one that
    ``spark.checkpoint.dir`` names, so a later stage never repeats an earlier one.
    """
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage={k}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
