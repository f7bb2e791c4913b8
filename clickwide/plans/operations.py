"""Reports on how the warehouse's own jobs run: delays of the enrichment stream, table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickwide.sources.tables import read_table

MESSAGE = ["kafka_partition", "kafka_offset"]


def enrichment_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run of a micro-batch: its messages, their delay from receipt to commit, and
    the user lookups that a retry settled."""
    runs = read_table(spark, data_dir, "enrichment_batches").where("committed_ts IS NOT NULL").select("batch_id", "run", "committed_ts")
    received = read_table(spark, data_dir, "event_json").select(*MESSAGE, F.unix_millis("kafka_ts").alias("received"))
    # Summed per run before the commit times are joined, so a run with many messages is one row by then.
    per_run = (read_table(spark, data_dir, "enrichment_lookups").join(received, MESSAGE, "left").groupBy("batch_id", "run").agg(
        F.count("*").alias("messages"), F.min("received").alias("first"), F.avg("received").alias("mean"), F.max("received").alias("last"),
        F.count_if(F.col("found") & (F.col("retries") >= 1)).alias("settled_by_retry")))
    committed = F.unix_millis("committed_ts")
    return runs.join(per_run, ["batch_id", "run"], "left").select(
        "batch_id", "run", "committed_ts", F.coalesce("messages", F.lit(0)).alias("messages"),
        (committed - F.col("last")).alias("min_delay_ms"), (committed - F.col("mean")).alias("avg_delay_ms"),
        (committed - F.col("first")).alias("max_delay_ms"), F.coalesce("settled_by_retry", F.lit(0)).alias("settled_by_retry"))


def dimension_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the keyed tables with its rows and keys, and the keys it added to or
    removed from the committed version before it."""
    versions = read_table(spark, data_dir, "dimension_versions").withColumn("committed", F.col("committed_ts").isNotNull())
    before = Window.partitionBy("table_name").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.select("table_name", "version", "load_tag", "committed",
                               F.max(F.when(F.col("committed"), F.col("version"))).over(before).alias("previous"))
    # Versions are few, whatever the tables hold, so they are broadcast.
    stored = read_table(spark, data_dir, "dimension_version_keys").groupBy("table_name", "version", "row_key").agg(F.count("*").alias("n"))
    # Each version's keys count for itself, and against the versions that follow it.
    own = versions.select("table_name", "version", F.col("version").alias("of"), F.lit(1).alias("now"), F.lit(0).alias("then"))
    earlier = versions.where("previous IS NOT NULL").select("table_name", F.col("previous").alias("version"), F.col("version").alias("of"),
                                                            F.lit(0).alias("now"), F.lit(1).alias("then"))
    per_key = (stored.join(F.broadcast(own.unionByName(earlier)), ["table_name", "version"]).groupBy("table_name", "of", "row_key")
               .agg(F.sum(F.col("n") * F.col("now")).alias("n"), F.max("now").alias("now"), F.max("then").alias("then")))
    counts = per_key.groupBy("table_name", F.col("of").alias("version")).agg(
        F.sum("n").alias("rows"), F.sum("now").alias("keys"), F.count_if((F.col("now") == 1) & (F.col("then") == 0)).alias("keys_added"),
        F.count_if((F.col("now") == 0) & (F.col("then") == 1)).alias("keys_removed"))
    names = ["rows", "keys", "keys_added", "keys_removed"]
    return versions.drop("previous").join(counts, ["table_name", "version"], "left").select(
        "table_name", "version", "load_tag", "committed", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names))
