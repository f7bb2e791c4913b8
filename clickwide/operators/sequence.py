"""Previous / next row per key in a numeric order, without holding a key's rows in one task.

Rows are cut into buckets of ``bucket_width`` order values. Inside a (key, bucket) a window
finds the neighbour; the first (or last) row of a bucket takes the last (or first) row of
the key's nearest non-empty bucket, found from one aggregate row per (key, bucket). A key
holding a third of all rows is spread over its buckets, and the per-key window only orders
bucket rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BUCKET_WIDTH = 1_000_000


def with_neighbour(df: DataFrame, key: str, order: str, cols: list[str], direction: str = "prev",
                   name: str = "_nb", bucket_width: int = DEFAULT_BUCKET_WIDTH, ties: int = 0) -> DataFrame:
    """Add struct column ``name`` holding (``order``, ``cols``) of the previous or next row of
    the same ``key``; NULL for the first (or last) row. ``order`` must be unique within a key,
    or else together with the first ``ties`` of ``cols``, which then order equal rows."""
    if direction not in ("prev", "next"):
        raise ValueError("direction is 'prev' or 'next'")
    payload = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols])
    rows = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    inner_w = Window.partitionBy(key, "_b").orderBy(order, *cols[:ties])
    shift = F.lag if direction == "prev" else F.lead
    rows = rows.withColumn("_inner", shift(payload).over(inner_w))
    edge = F.max(payload) if direction == "prev" else F.min(payload)
    edges = rows.groupBy(key, "_b").agg(edge.alias("_edge"))
    bucket_w = Window.partitionBy(key).orderBy("_b")
    edges = edges.select(F.col(key).alias("_k"), F.col("_b").alias("_kb"), shift("_edge").over(bucket_w).alias("_outer"))
    joined = rows.join(edges, (F.col(key).eqNullSafe(F.col("_k"))) & (F.col("_b") == F.col("_kb")))
    return joined.withColumn(name, F.coalesce("_inner", "_outer")).drop("_b", "_inner", "_k", "_kb", "_outer")


def with_running_max(df: DataFrame, key: str, order: str, value: str, name: str = "_running",
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows of the same ``key`` whose ``order`` is
    at most this row's (ties included), computed per bucket plus a prefix over bucket maxima."""
    rows = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    upto = Window.partitionBy(key, "_b").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_inner", F.max(value).over(upto))
    per_bucket = rows.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(F.col(key).alias("_k"), F.col("_b").alias("_kb"), F.max("_bmax").over(before).alias("_prior"))
    joined = rows.join(prior, (F.col(key).eqNullSafe(F.col("_k"))) & (F.col("_b") == F.col("_kb")))
    return (joined.withColumn(name, F.greatest("_inner", "_prior"))
            .drop("_b", "_inner", "_k", "_kb", "_prior"))
