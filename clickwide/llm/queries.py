"""The text operators over the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwide.llm import (byte_pairs, contamination, jaccard_join, licenses, line_dedup, quality, quality_rules,
                           repeated_passages, source_divergence, token_alignment, token_counts, toxicity, urls)
from clickwide.llm.labelled import fold
from clickwide.llm.vocabulary import vocabulary_path
from clickwide.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and their decoded text, as digests."""
    return byte_pairs.encoding_digests(_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; two thirds of the labels are learned from."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, fold(3) != 1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "lang_threshold", "flagged")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; four fifths of the labels are learned from."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels, fold(5) != 0)
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, with coverage and span."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, also edited ones."""
    return contamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document in a lower-cased word vocabulary, and whether it is too long."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths or more."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), words=3, percent=90)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that an earlier line repeats, exactly or up to a few edits."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlike each other the sources of every language are, and by which terms."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    return repeated_passages.cut_repeated_passages(_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with its groups as a digest."""
    found = token_alignment.align_tokenizers(_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"),
                                             vocabulary_path("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
