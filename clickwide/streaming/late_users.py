"""Find the users of click events that arrive before their member record does.

Events and member changes are read as two streams. An event whose user is known is released with
the batch that brings it; one whose user is not known yet waits, while the others go on, until the
record arrives or the longest wait is over.

Neither stream has to keep up with the other. Member changes are kept with their commit times, so
each event is looked up at its own time of receipt. A change that arrives after events it
concerns settles those events again. It can only concern events received from the longest wait
before its commit on, so older days are not read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from clickwide.functions.time import utc_date
from clickwide.operators.asof import first_holder, username_segments
from clickwide.operators.changelog import member_id
from clickwide.schemas import MEMBER_CHANGES
from clickwide.session import checkpoint_root
from clickwide.sinks.keyed_table import read_or_empty
from clickwide.streaming.common import apply_trigger

MESSAGE = ["kafka_partition", "kafka_offset"]
_EVENT = StructType([StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType()),
                     StructField("username", StringType()), StructField("received", LongType())])
_BATCH = StructField("batch", LongType())
_LOG = StructType([*MEMBER_CHANGES.fields, _BATCH])
_SETTLED = StructType([*_EVENT.fields, StructField("user_id", LongType()), StructField("waited_ms", LongType()),
                       StructField("dt", DateType()), _BATCH])


class LateUserJoin:
    def __init__(self, spark: SparkSession, root: str, max_wait_ms: int):
        checkpoint_root(spark)
        self.spark, self.root, self.max_wait_ms = spark, root, max_wait_ms
        self.log_path, self.settled_path = os.path.join(root, "member_changes"), os.path.join(root, "events")

    def _write(self, rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
        """Store the rows of a batch; a batch that is run again replaces its own rows."""
        (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, "batch").parquet(path))

    def _concerned(self, log: DataFrame, batch_id: int) -> DataFrame | None:
        """Events of earlier batches that the member changes of this one may concern."""
        new = log.where(F.col("batch") == batch_id)
        earliest = new.agg(F.min("ts_ms")).first()[0]
        if earliest is None:
            return None
        since = F.lit(earliest - self.max_wait_ms)
        members = new.select(member_id().alias("mid")).distinct()
        names = (log.withColumn("mid", member_id()).join(members, "mid", "left_semi")
                 .select(F.col("after.username").alias("username")).distinct())
        earlier = read_or_empty(self.spark, self.settled_path, _SETTLED).where(F.col("batch") < batch_id)
        return (earlier.where((F.col("dt") >= utc_date(since)) & (F.col("received") >= since))
                .join(names, "username", "left_semi").select(*_EVENT.names))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.where("change IS NOT NULL").select("change.*"), self.log_path, batch_id)
        log = read_or_empty(self.spark, self.log_path, _LOG).where(F.col("batch") <= batch_id)
        events = batch.where("event IS NOT NULL").select("event.*")
        concerned = self._concerned(log, batch_id)
        if concerned is not None:
            events = events.unionByName(concerned)
        events = events.checkpoint()
        # Only members that ever had one of these names matter.
        names = events.select("username").distinct()
        keyed = log.withColumn("mid", member_id())
        members = keyed.join(names, F.col("after.username") == names["username"], "left_semi").select("mid").distinct()
        segments = username_segments(keyed.join(members, "mid", "left_semi").select(*MEMBER_CHANGES.names))
        settled = first_holder(events, segments, "received", self.max_wait_ms)
        self._write(settled.withColumn("dt", utc_date("received")), self.settled_path, batch_id, "dt")

    def released(self, now_ms: int | None = None) -> DataFrame:
        """The events that need not wait any longer at ``now_ms`` (else: now), as last settled:
        those with a user, and without one those whose longest wait is over."""
        now = F.unix_millis(F.current_timestamp()) if now_ms is None else F.lit(now_ms)
        rows = read_or_empty(self.spark, self.settled_path, _SETTLED)
        last = rows.groupBy(*MESSAGE).agg(F.max(F.struct("batch", "username", "received", "user_id", "waited_ms")).alias("r"))
        over = F.coalesce(F.col("r.received") + F.lit(self.max_wait_ms) < now, F.lit(True))
        return last.where(F.col("r.user_id").isNotNull() | F.col("r.username").isNull() | over).select(
            *MESSAGE, "r.username", "r.user_id", "r.waited_ms")

    def start(self, events: DataFrame, changes: DataFrame, trigger: str | None = "5 seconds"):
        """Start on a stream of keyed click events and one of member changes."""
        event = F.struct(*MESSAGE, "username", F.unix_millis("ingest_ts").alias("received"))
        both = events.select(event.alias("event")).unionByName(
            changes.select(F.struct(*MEMBER_CHANGES.names).alias("change")), allowMissingColumns=True)
        writer = both.writeStream.option("checkpointLocation", os.path.join(self.root, "_checkpoint")).foreachBatch(self.process)
        return apply_trigger(writer, trigger).start()
