"""Keyed dimension tables on plain Parquet: one-off loads, and upserts into hash buckets.

A one-off load writes a new folder, so readers of an earlier one are not disturbed. A table that
small batches keep current is partitioned by a hash of its key, and a batch replaces only the
partitions that hold its keys, with Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left Parquet files at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there."""
    return spark.read.schema(schema).parquet(path) if is_written(spark, path) else spark.createDataFrame([], schema)


def load_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the table as written."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(key: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the partitions by ``bucket`` that ``rows`` has rows of; others keep their files."""
    (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def upsert(current: DataFrame, changes: DataFrame, key: str | list[str],
           deleted_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``current`` whose key is neither changed nor deleted, plus ``changes``.

    Keys absent from ``changes`` are kept as they are (a bulk put never removes rows).
    """
    keys = [key] if isinstance(key, str) else list(key)
    touched = changes.select(*keys)
    if deleted_keys is not None:
        touched = touched.unionByName(deleted_keys.select(*keys))
    kept = current.join(touched, keys, "left_anti")
    return kept.unionByName(changes.select(*current.columns))
