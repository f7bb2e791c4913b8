"""Corrections of warehouse rows that were stored before all they need was known."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.functions.time import ts_to_epoch_ms, utc_date
from clickwide.operators.asof import found_on_retry, username_segments
from clickwide.operators.changelog import user_dimension
from clickwide.operators.lookup import USER_COLUMNS, bounded_broadcast, user_lookup
from clickwide.plans.traffic import RETRIES, RETRY_DELAY_MS
from clickwide.session import run_folder
from clickwide.sinks.warehouse import create_day_table, publish_days
from clickwide.sources.tables import read_table


def events_with_retried_users(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Keyed events with their day ``dt`` and the user that the delayed lookups find while the
    dimension fills; NULL user columns where none does."""
    events = events.withColumns({"dt": utc_date("eventTime"), "_received": ts_to_epoch_ms("ingest_ts")})
    keys = events.select("username", F.col("_received").alias("received")).distinct()
    found = found_on_retry(keys, bounded_broadcast(username_segments(changes)), "received", RETRIES, RETRY_DELAY_MS)
    found = found.select(F.col("username").alias("_name"), "received", *[F.col(c).alias(out) for c, out in USER_COLUMNS.items()])
    return events.join(found, (F.col("username") == F.col("_name")) & (F.col("_received") == F.col("received")), "left").drop(
        "_name", "_received", "received")


def repair_late_users(spark: SparkSession, table: str, root: str, users: DataFrame) -> DataFrame:
    """Fill in the users of stored events that had none and whose username ``users`` holds by now.

    Only days with such events are written again, and readers are not disturbed. Returns the
    repaired rows. All other rows stay as they are, so a second repair finds nothing to do.
    """
    stored = spark.table(table)
    lacking = F.col("user_id").isNull()
    known = bounded_broadcast(user_lookup(users))
    repaired = (stored.where(lacking).drop(*USER_COLUMNS.values()).join(known, F.col("username") == F.col("_uk"))
                .select(*stored.columns).checkpoint())
    days = [day for (day,) in repaired.select("dt").distinct().collect()]
    if days:
        names = bounded_broadcast(repaired.select(F.col("username").alias("_name")).distinct())
        touched = F.col("dt").isin([day for day in days if day is not None])
        others = stored.where(touched | F.col("dt").isNull() if None in days else touched).join(
            names, lacking & (F.col("username") == F.col("_name")), "left_anti")
        publish_days(others.unionByName(repaired), table, root)
    return repaired


def late_user_warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into a warehouse table while members are still registering, then fill in the
    users that the lookup retries missed; return the repaired rows."""
    root, table = run_folder(spark, "late_user_warehouse_repair"), f"warehouse_{uuid.uuid4().hex}"
    changes = read_table(spark, data_dir, "member_changes")
    rows = events_with_retried_users(read_table(spark, data_dir, "keyed_events"), changes)
    create_day_table(spark, table, root, rows.schema)
    publish_days(rows, table, root)
    return repair_late_users(spark, table, root, user_dimension(changes)).select(
        "kafka_partition", "kafka_offset", "dt", "username", *USER_COLUMNS.values())
