"""Keep the keyed user dimension current from the member change stream.

The latest change of every member id, tombstones included, is kept in a table partitioned by a
hash of the id; the user dimension (username, f) in one partitioned by a hash of the username.
A micro-batch replaces only the partitions that its members and their names are in. Folding
keeps the highest seq per id, so the result does not depend on how the log is split into
batches or ordered within one, and a batch run again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from clickwide.operators.changelog import current_state, latest_changes, to_keyed_users, user_rows
from clickwide.schemas import MEMBER_CHANGES, USER_DIM
from clickwide.session import checkpoint_root
from clickwide.sinks.keyed_table import bucket_of, is_written, read_or_empty, replace_buckets
from clickwide.streaming.common import apply_trigger, stream_files

CHANGE_COLUMNS = ["seq", "op", "ts_ms", "before", "after"]
_BUCKET = StructField("bucket", IntegerType())
_STATE = StructType([StructField("mid", LongType()), *MEMBER_CHANGES.fields, _BUCKET])
_STAGED = StructType([*_STATE.fields, StructField("changed", BooleanType()), StructField("old_name", StringType())])


class UserDimensionSync:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        checkpoint_root(spark)
        self.spark, self.buckets = spark, buckets
        self.state_path, self.users_path = os.path.join(root, "member_state"), os.path.join(root, "user_dim")
        self.staged_path = os.path.join(root, "_staged")

    def _state(self, buckets: list[int] | None = None) -> DataFrame:
        state = read_or_empty(self.spark, self.state_path, _STATE)
        return state if buckets is None else state.where(F.col("bucket").isin(buckets))

    @staticmethod
    def _buckets(rows: DataFrame) -> list[int]:
        return [row.bucket for row in rows.select("bucket").distinct().collect()]

    def _latest(self, changes: DataFrame) -> DataFrame:
        return latest_changes(changes.select(*CHANGE_COLUMNS)).withColumn("bucket", bucket_of("mid", self.buckets))

    def _stage(self, batch: DataFrame, path: str) -> None:
        """Store what the partitions of a batch's members will hold, and the names its members
        had. If the next step breaks off, nothing that it was replacing is lost."""
        new = self._latest(batch)
        state = self._state(self._buckets(new))
        old = state.select("mid", F.col("seq").alias("old_seq"), F.col("after.username").alias("old_name"))
        merged = self._latest(state.select(*CHANGE_COLUMNS).unionByName(batch.select(*CHANGE_COLUMNS)))
        (merged.join(old, "mid", "left").withColumn("changed", ~F.col("seq").eqNullSafe(F.col("old_seq")))
         .select(*_STAGED.names).write.mode("overwrite").parquet(path))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.staged_path, f"batch={batch_id}")
        if not is_written(self.spark, path):
            self._stage(batch, path)
        staged = self.spark.read.schema(_STAGED).parquet(path)
        touched = self._buckets(staged)
        if not touched:
            return
        # A checkpoint, as the partitions read here are replaced.
        state = self._latest(self._state(touched).select(*CHANGE_COLUMNS).unionByName(staged.select(*CHANGE_COLUMNS))).checkpoint()
        replace_buckets(state, self.state_path)
        names = (staged.where("changed").select(F.explode(F.array("old_name", "after.username")).alias("username"))
                 .where("username IS NOT NULL").select(bucket_of("username", self.buckets).alias("bucket")))
        renamed = self._buckets(names)
        if renamed:
            users = (to_keyed_users(user_rows(current_state(self._state().where(F.col("after.username").isNotNull()))))
                     .withColumn("bucket", bucket_of("username", self.buckets)).where(F.col("bucket").isin(renamed)))
            # A row without a name stands for each partition, so that one left without users is replaced too.
            emptied = self.spark.createDataFrame([(None, None, bucket) for bucket in renamed], StructType([*USER_DIM.fields, _BUCKET]))
            replace_buckets(users.unionByName(emptied), self.users_path)

    def current(self) -> DataFrame:
        """The user dimension as last written (username, f)."""
        return (read_or_empty(self.spark, self.users_path, StructType([*USER_DIM.fields, _BUCKET]))
                .where("username IS NOT NULL").drop("bucket"))


def start_user_dimension_sync(spark: SparkSession, changes_path: str, root: str, trigger: str | None = "5 seconds",
                              max_files_per_trigger: int | None = None):
    """Start the sync stream; returns (StreamingQuery, UserDimensionSync)."""
    sync = UserDimensionSync(spark, root)
    source = stream_files(spark, changes_path, MEMBER_CHANGES, max_files_per_trigger)
    writer = source.writeStream.option("checkpointLocation", os.path.join(root, "_checkpoint")).foreachBatch(sync.apply)
    return apply_trigger(writer, trigger).start(), sync
