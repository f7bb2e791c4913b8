"""Whom and what events are owed to: the ad behind a payment, the member behind a guest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.functions.time import MS_PER_HOUR
from clickwide.operators.sequence import with_running_max
from clickwide.plans.members import username_resolution
from clickwide.sources.tables import read_table


def credit_payments(events: DataFrame) -> DataFrame:
    """Each payment with the last ad click of the same username at or before it.

    Clicks and payments are put in one order of time, and the latest click is carried forward.
    An account is cut into hours for it, so one that sends a large share of all events is
    spread over many tasks, and no payment meets all earlier clicks.
    """
    click = F.struct("eventTime", "kafka_partition", "kafka_offset", "release_channel")
    both = (events.where(F.col("eventId").isin("pay", "adClick") & F.col("username").isNotNull() & F.col("eventTime").isNotNull())
            .select("kafka_partition", "kafka_offset", "username", "eventTime", "eventId",
                    F.when(F.col("eventId") == "adClick", click).alias("click")))
    carried = with_running_max(both, "username", "eventTime", "click", "last", MS_PER_HOUR)
    return carried.where("eventId = 'pay'").select(
        "kafka_partition", "kafka_offset", "username", F.col("eventTime").alias("pay_time"),
        F.col("last.kafka_partition").alias("click_partition"), F.col("last.kafka_offset").alias("click_offset"),
        F.col("last.eventTime").alias("click_time"), F.col("last.release_channel").alias("click_channel"))


def payment_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the last ad that its user clicked before it."""
    return credit_payments(read_table(spark, data_dir, "keyed_events"))


def attribute_guests(events: DataFrame, names: DataFrame) -> DataFrame:
    """Each event with the member behind its username.

    ``names`` maps every username that members ever had (username, id, current_username,
    renamed). Any other name is a guest's. It belongs to a member if the sessions it occurs in
    hold names of that member only; then all its events do.
    """
    names = names.where("id IS NOT NULL").select("username", F.col("id").alias("member_id"), "current_username",
                                                 F.when(F.col("renamed"), "old_name").otherwise("member").alias("source"))
    # One row for each name in a session, so that busy accounts weigh no more than others.
    seen = events.where("username IS NOT NULL AND session_id IS NOT NULL").select("session_id", "username").distinct().join(
        names, "username", "left")
    members = seen.where("member_id IS NOT NULL").groupBy("session_id").agg(F.min("member_id").alias("low"), F.max("member_id").alias("high"))
    guests = (seen.where("member_id IS NULL").select("session_id", "username").join(members, "session_id")
              .groupBy("username").agg(F.min("low").alias("member_id"), F.max("high").alias("high")).where("member_id = high").drop("high"))
    current = names.where("current_username IS NOT NULL").groupBy("member_id").agg(F.min("current_username").alias("current_username"))
    guests = guests.join(current, "member_id", "left").select("username", "member_id", "current_username", F.lit("guest").alias("source"))
    return events.select("kafka_partition", "kafka_offset", "username").join(names.unionByName(guests), "username", "left").select(
        "kafka_partition", "kafka_offset", "username", "member_id", "current_username", "source")


def guest_to_member_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the member behind it, also if sent as a guest or under an old username."""
    return attribute_guests(read_table(spark, data_dir, "keyed_events"), username_resolution(spark, data_dir))
