"""Keep the user dimension current one whole source transaction at a time.

A transaction's changes may arrive over several micro-batches. They are held back until all of
them are there and then take effect together. Every batch writes the user table anew into a
folder of its own; only then the view that readers use is switched to it, so a reader sees
either all of a transaction or nothing. Batch k starts from what batch k - 1 left, so one that
is run again after a failure gives the same.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.operators.changelog import current_state, latest_changes, to_keyed_users, user_rows
from clickwide.schemas import MEMBER_CHANGES, MEMBER_TX_CHANGES, USER_DIM
from clickwide.sinks.keyed_table import read_or_empty
from clickwide.streaming.common import apply_trigger


def split_transactions(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes that count, changes held back). A change without a transaction always counts, the
    others once as many different ones have arrived as their transaction made."""
    single = changes.where("tx_id IS NULL")
    several = changes.where("tx_id IS NOT NULL").dropDuplicates(["seq"])
    whole = several.groupBy("tx_id").agg((F.count("*") >= F.max("tx_changes")).alias("whole")).where("whole").select("tx_id")
    return single.unionByName(several.join(whole, "tx_id", "left_semi")), several.join(whole, "tx_id", "left_anti")


class TransactionSync:
    def __init__(self, spark: SparkSession, root: str, view: str | None = None):
        self.spark, self.root = spark, root
        self.view = view or f"user_dimension_{uuid.uuid4().hex}"

    def _folder(self, table: str, batch_id: int) -> str:
        return os.path.join(self.root, table, f"batch={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        held = read_or_empty(self.spark, self._folder("held", batch_id - 1), MEMBER_TX_CHANGES)
        state = read_or_empty(self.spark, self._folder("state", batch_id - 1), MEMBER_CHANGES)
        counting, waiting = split_transactions(held.unionByName(batch.select(*MEMBER_TX_CHANGES.names)))
        waiting.select(*MEMBER_TX_CHANGES.names).write.mode("overwrite").parquet(self._folder("held", batch_id))
        latest = latest_changes(state.unionByName(counting.select(*MEMBER_CHANGES.names))).select(*MEMBER_CHANGES.names)
        latest.write.mode("overwrite").parquet(self._folder("state", batch_id))
        latest = self.spark.read.schema(MEMBER_CHANGES).parquet(self._folder("state", batch_id))
        to_keyed_users(user_rows(current_state(latest))).write.mode("overwrite").parquet(self._folder("users", batch_id))
        self.publish(batch_id)

    def publish(self, batch_id: int) -> None:
        """Switch readers of the view to the user table of a finished batch."""
        self.spark.read.schema(USER_DIM).parquet(self._folder("users", batch_id)).createOrReplaceGlobalTempView(self.view)

    def current(self) -> DataFrame:
        """The user dimension (username, f) that readers see now."""
        return self.spark.table(f"global_temp.{self.view}")

    def start(self, changes: DataFrame, trigger: str | None = "5 seconds"):
        writer = changes.writeStream.option("checkpointLocation", os.path.join(self.root, "_checkpoint")).foreachBatch(self.process)
        return apply_trigger(writer, trigger).start()
