"""Gap-based sessions without sorting a whole user's history in one task.

Events of one key that fall into the same time bucket of width ``gap`` are less than
``gap`` apart, so they always share a session. Events are therefore first aggregated per
(key, bucket), with map-side combining, to (first, last, count); only these bucket rows,
at most one per ``gap`` of elapsed time per key, are ordered per key to decide where a gap
of ``gap`` or more starts a new session. A key holding a third of all events costs no more
than any other key with the same time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def gap_sessions(events: DataFrame, key: str, time_ms: str, gap_ms: int = 1_800_000) -> DataFrame:
    """One row per session: key, session_start, session_end (first and last time), events."""
    rows = events.where(F.col(key).isNotNull() & F.col(time_ms).isNotNull())
    buckets = rows.groupBy(key, F.floor(F.col(time_ms) / F.lit(gap_ms)).alias("_bucket")).agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_bucket")
    starts = buckets.withColumn(
        "_new", F.coalesce((F.col("_first") - F.lag("_last").over(w)) >= F.lit(gap_ms), F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("events")).drop("_session")
