"""Member change log: current state, the user dimension at any instant, and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.functions.text import strip_white_space
from clickwide.functions.time import utc_date
from clickwide.operators.changelog import (current_state, distinct_changes, latest_changes, member_id,
                                           member_id_any, user_dimension)
from clickwide.operators.sequence import with_neighbour
from clickwide.schemas import PROFILE_COLUMNS
from clickwide.session import run_folder
from clickwide.sinks.keyed_table import load_table
from clickwide.sources.tables import read_table

# Instants used by the audit queries, epoch milliseconds (UTC).
AS_OF_MS = 1709856000000          # 2024-03-08 00:00:00
DIFF_FROM_MS = 1709683200000      # 2024-03-06 00:00:00
DIFF_TO_MS = 1709856000000        # 2024-03-08 00:00:00

STRING_PROFILE_FIELDS = ["phone", "province", "city", "job"]
QUALITY_FIELDS = ["phone", "status", "create_time", "gender", "birthday", "province", "city", "job", "source_type"]


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_changes")


def changelog_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every live member id, with the seq and op of its last change."""
    return current_state(changes(spark, data_dir))


def user_dimension_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension after the whole change log, computed in one batch."""
    return user_dimension(changes(spark, data_dir))


def user_dimension_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """The user dimension as it stood at ``as_of_ms``: only changes committed by then count."""
    return user_dimension(changes(spark, data_dir), as_of_ms)


def user_dimension_diff(spark: SparkSession, data_dir: str, from_ms: int = DIFF_FROM_MS,
                        to_ms: int = DIFF_TO_MS) -> DataFrame:
    """Usernames added, removed or changed in the user dimension between two instants."""
    log = changes(spark, data_dir)
    fields = PROFILE_COLUMNS
    old = user_dimension(log, from_ms).select("username", *[F.col(c).alias(f"o_{c}") for c in fields])
    new = user_dimension(log, to_ms).select("username", *[F.col(c).alias(f"n_{c}") for c in fields])
    old = old.withColumn("_in_old", F.lit(True))
    new = new.withColumn("_in_new", F.lit(True))
    both = old.join(new, "username", "full")
    differs = F.lit(False)
    for c in fields:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
              .when(differs, "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("username", "change", F.col("o_id").alias("old_id"), F.col("n_id").alias("new_id")))


def username_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames held by two or more live ids, and which id the user dimension keeps."""
    state = current_state(changes(spark, data_dir)).where(F.col("username").isNotNull())
    holders = state.groupBy("username").agg(
        F.count(F.lit(1)).alias("_holders"), F.max(F.struct("last_seq", "id")).alias("_best"))
    shared = holders.where(F.col("_holders") >= 2)
    joined = state.select("username", "id", "last_seq").join(shared, "username")
    return joined.select("username", "id", "last_seq",
                         ((F.col("last_seq") == F.col("_best.last_seq")) & (F.col("id") == F.col("_best.id")))
                         .alias("wins"))


def member_change_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered changes and changes that contradict the member's previous state."""
    log = distinct_changes(changes(spark, data_dir)).withColumn("id", member_id())
    seqd = (with_neighbour(log, "id", "seq", ["op", "after"], "prev", "_prev")
            .withColumn("_prev_op", F.col("_prev.op")).withColumn("_prev_after", F.col("_prev.after"))
            .withColumn("_has_prev", F.col("_prev").isNotNull()))
    upd = F.col("op").isin("u", "d")
    ins = F.col("op").isin("r", "c")
    prev_live = F.col("_has_prev") & (F.col("_prev_op") != "d")
    problems = F.array(
        F.when(F.col("deliveries") > 1, F.lit("replayed")),
        F.when(upd & ~prev_live, F.lit("no_prior_row")),
        F.when(upd & prev_live & ~F.col("before").eqNullSafe(F.col("_prev_after")), F.lit("before_mismatch")),
        F.when(ins & prev_live, F.lit("insert_over_live")),
        F.when(F.col("after").isNotNull() & F.col("after.username").isNull(), F.lit("null_username")),
    )
    return (seqd.select("seq", "id", "op", F.explode(problems).alias("problem"), "deliveries")
            .where(F.col("problem").isNotNull()))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every member profile version (a type-2 history)."""
    log = distinct_changes(changes(spark, data_dir)).withColumn("id", member_id())
    nxt = with_neighbour(log, "id", "seq", ["ts_ms"], "next", "_next").withColumn("valid_to_ms", F.col("_next.ts_ms"))
    versions = nxt.where(F.col("op").isin("r", "c", "u"))
    return versions.select(
        "seq", "id", *[F.col(f"after.{c}").alias(c) for c in ["username"] + PROFILE_COLUMNS[1:]],
        F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms",
        F.col("valid_to_ms").isNull().alias("is_current"))


def username_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every username ever used, the member who used it last, and that member's current name."""
    log = changes(spark, data_dir)
    used = log.where(F.col("after.username").isNotNull()).select(
        F.col("after.username").alias("username"), "seq", F.col("after.id").alias("id"))
    last_user = used.groupBy("username").agg(F.max(F.struct("seq", "id")).alias("_last"))
    state = current_state(log).select(F.col("id").alias("_sid"), F.col("username").alias("current_username"))
    out = last_user.select("username", F.col("_last.id").alias("id")).join(
        state, F.col("id") == F.col("_sid"), "left")
    return out.select("username", "id", "current_username",
                      (F.col("current_username").isNull() | (F.col("current_username") != F.col("username")))
                      .alias("renamed"))


def member_change_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member changes per UTC day and operation, redeliveries shown apart."""
    log = changes(spark, data_dir).withColumn("dt", utc_date("ts_ms")).withColumn("_mid", member_id_any())
    out = log.groupBy("dt", "op").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("changes"),
        F.countDistinct("_mid").alias("members"))
    return out.withColumn("redeliveries", F.col("rows") - F.col("changes"))


def compact_changelog(log: DataFrame) -> DataFrame:
    """The last change of every member id, tombstones kept, all five log columns unchanged."""
    return latest_changes(log, member_id_any()).select("seq", "op", "ts_ms", "before", "after")


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the last change per member id and write it as a table."""
    return load_table(compact_changelog(changes(spark, data_dir)), os.path.join(run_folder(spark, "changelog_compaction"), "changes"))


def member_profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and padded profile fields in the current user dimension, per field."""
    users = user_dimension(changes(spark, data_dir))
    aggs = [F.count(F.lit(1)).alias("members")]
    for c in QUALITY_FIELDS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"))
        if c in STRING_PROFILE_FIELDS:
            stripped = strip_white_space(F.col(c))
            aggs.append(F.count(F.when(F.col(c).isNotNull() & (stripped == ""), 1)).alias(f"{c}__blanks"))
            aggs.append(F.count(F.when(F.col(c).isNotNull() & (stripped != F.col(c)), 1)).alias(f"{c}__padded"))
    totals = users.agg(*aggs)
    rows = []
    for c in QUALITY_FIELDS:
        blanks = F.col(f"{c}__blanks") if c in STRING_PROFILE_FIELDS else F.lit(0).cast("bigint")
        padded = F.col(f"{c}__padded") if c in STRING_PROFILE_FIELDS else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("field"), F.col("members"), F.col(f"{c}__nulls").alias("nulls"),
                             blanks.alias("blanks"), padded.alias("padded")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
