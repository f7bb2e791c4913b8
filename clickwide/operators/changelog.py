"""Fold a captured change log into current rows.

Each change carries ``seq``, its position in the log, which is comparable across the table
and strictly increasing for any one member id; rows repeated with one ``seq`` are copies.
Folding keeps the change with the highest ``seq`` per id, tombstones included, so an older
change replayed after a newer one changes nothing and any split of the log into batches
gives the same state. The fold is one aggregation with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickwide.operators.ranking import first_per_key
from clickwide.schemas import MEMBER_COLUMNS, PROFILE_COLUMNS


def member_id() -> Column:
    """The member a change belongs to: the after image's id, or the before image's for a delete."""
    return F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))


def member_id_any() -> Column:
    """The after image's id, or the before image's when there is no after image."""
    return F.coalesce(F.col("after.id"), F.col("before.id"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``deliveries`` = how many times it was delivered."""
    return changes.groupBy("seq").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.any_value("op").alias("op"), F.any_value("ts_ms").alias("ts_ms"),
        F.any_value("before").alias("before"), F.any_value("after").alias("after"))


def latest_changes(changes: DataFrame, id_col: Column | None = None) -> DataFrame:
    """The change with the highest ``seq`` for every member id (column ``mid``), deletes kept."""
    keyed = changes.withColumn("mid", member_id() if id_col is None else id_col).where(F.col("mid").isNotNull())
    return first_per_key(keyed, ["mid"], ["seq"], payload=["op", "ts_ms", "before", "after"], largest=True)


def current_state(changes: DataFrame) -> DataFrame:
    """Current row of every live member id: its latest after image plus last_seq and last_op."""
    latest = latest_changes(changes).where(F.col("op") != "d")
    return latest.select(*[F.col(f"after.{c}").alias(c) for c in MEMBER_COLUMNS],
                         F.col("seq").alias("last_seq"), F.col("op").alias("last_op"))


def user_rows(state: DataFrame) -> DataFrame:
    """Re-key live member rows by username: per exact username the row with the highest
    (last_seq, id); NULL usernames are left out."""
    named = state.where(F.col("username").isNotNull())
    best = first_per_key(named, ["username"], ["last_seq", "id"], payload=PROFILE_COLUMNS[1:], largest=True)
    return best.select("username", *PROFILE_COLUMNS)


def user_dimension(changes: DataFrame, as_of_ms: int | Column | None = None) -> DataFrame:
    """The user dimension (username plus the ten profile fields) from a change log,
    optionally only from the changes committed at or before ``as_of_ms``."""
    if as_of_ms is not None:
        changes = changes.where(F.col("ts_ms") <= as_of_ms)
    return user_rows(current_state(changes))


def to_keyed_users(users: DataFrame) -> DataFrame:
    """(username, ten fields) as the keyed table layout (username, f struct)."""
    return users.select("username", F.struct(*PROFILE_COLUMNS).alias("f"))


def from_keyed_users(keyed: DataFrame) -> DataFrame:
    return keyed.select("username", *[F.col(f"f.{c}").alias(c) for c in PROFILE_COLUMNS])
