"""Event enrichment: the wide row per click event, its JSON messages and warehouse rows."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwide.functions.text import map_to_json, utf8_bytes
from clickwide.functions.time import MS_PER_DAY, utc_date, zoned_date
from clickwide.operators.changelog import user_dimension
from clickwide.operators.lookup import enrich
from clickwide.operators.ranking import first_per_key
from clickwide.plans.geo import current_geo_dimension
from clickwide.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_WIDTHS, WIDE
from clickwide.session import run_folder
from clickwide.sinks.keyed_table import load_table
from clickwide.sinks.warehouse import (create_day_table, publish_day, read_json_messages, read_warehouse,
                                       write_json_batch, write_warehouse_batch)
from clickwide.sources.event_topic import decode_events, decoded_rows, parse_messages, quarantined_rows
from clickwide.sources.tables import read_table

# Options that make the JSON text of a wide row parse back to the same row.
WIDE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}
BACKFILL_DAY = "2024-03-06"


# ---- dimensions ----------------------------------------------------------------------

def page_dimension(catalog: DataFrame) -> DataFrame:
    """One (url_prefix, pt, sv) per exact url_prefix; a prefix listed more than once takes
    one of its rows whole, preferring one with a page type (the smallest)."""
    flat = catalog.select("url_prefix", F.col("f.pt").alias("pt"), F.col("f.sv").alias("sv"),
                          F.col("f.pt").isNull().alias("_no_pt"))
    return first_per_key(flat, ["url_prefix"], ["_no_pt", "pt", "sv"], payload=[]).select("url_prefix", "pt", "sv")


ALL_LOOKUPS = ("users", "geo", "pages")


def current_dimensions(spark: SparkSession, data_dir: str, lookups=ALL_LOOKUPS):
    """(users, geo, pages) as the lookups see them after loading every input; a dimension
    not named in ``lookups`` is None."""
    users = user_dimension(read_table(spark, data_dir, "member_changes")) if "users" in lookups else None
    geo = current_geo_dimension(spark, data_dir) if "geo" in lookups else None
    pages = page_dimension(read_table(spark, data_dir, "page_catalog")) if "pages" in lookups else None
    return users, geo, pages


def enriched_events(spark: SparkSession, data_dir: str, keep_markers: bool = False,
                    lookups=ALL_LOOKUPS) -> DataFrame:
    """Wide rows of every event; reports that read only some lookup columns name those lookups."""
    users, geo, pages = current_dimensions(spark, data_dir, lookups)
    return enrich(read_table(spark, data_dir, "mall_events"), users, geo, pages, keep_markers)


# ---- wide row serialisation ----------------------------------------------------------

def wide_to_json(wide: DataFrame) -> DataFrame:
    """One keyless JSON message (``value``) per wide row, every field present, NULL as null."""
    return wide.select(F.to_json(F.struct(*[F.col(f.name) for f in WIDE.fields]), WIDE_JSON_OPTIONS).alias("value"))


def json_to_wide(messages: DataFrame) -> DataFrame:
    """Decode wide JSON messages with the 24-column schema; a missing field is NULL."""
    return messages.select(F.from_json("value", WIDE, WIDE_JSON_OPTIONS).alias("w")).select("w.*")


def warehouse_rows(wide: DataFrame, tz: str = "UTC") -> DataFrame:
    """Warehouse layout: area columns first, the event day ``dt`` in ``tz``, properties as
    compact JSON text with NULL values dropped and keys sorted. Strings are never cut."""
    cols = {c: F.col(c) for c in WAREHOUSE_COLUMNS}
    cols["dt"] = zoned_date("event_time", tz)
    cols["properties"] = map_to_json("properties")
    return wide.select(*[cols[c].alias(c) for c in WAREHOUSE_COLUMNS])


def width_report(warehouse: DataFrame) -> DataFrame:
    """Per declared string column: rows over the declared byte width and the largest width."""
    aggs = []
    for c, width in WAREHOUSE_WIDTHS.items():
        n = utf8_bytes(F.col(c))
        aggs += [F.count(F.when(n > width, 1)).alias(f"{c}__over"), F.max(n).alias(f"{c}__max")]
    totals = warehouse.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                     F.col(f"{c}__over").alias("over_rows"), F.col(f"{c}__max").cast("int").alias("max_bytes"))
            for c, w in WAREHOUSE_WIDTHS.items()]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---- queries -------------------------------------------------------------------------

def event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click event widened with user profile, GPS area and page attributes."""
    return enriched_events(spark, data_dir)


def page_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page catalog into the keyed page table, one row per url_prefix."""
    dim = page_dimension(read_table(spark, data_dir, "page_catalog"))
    table = load_table(dim.select("url_prefix", F.struct("pt", "sv").alias("f")), os.path.join(run_folder(spark, "page_dimension_load"), "pages"))
    return table.select("url_prefix", F.col("f.pt").alias("pt"), F.col("f.sv").alias("sv"))


def wide_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every wide row as one JSON message to a folder of text files; return the messages."""
    root = os.path.join(run_folder(spark, "wide_json_export"), "messages")
    write_json_batch(wide_to_json(enriched_events(spark, data_dir)), root, "export")
    return read_json_messages(spark, root)


def wide_json_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide rows as JSON messages, then read them all back from the first one."""
    root = os.path.join(run_folder(spark, "wide_json_readback"), "messages")
    write_json_batch(wide_to_json(enriched_events(spark, data_dir)), root, "export")
    return json_to_wide(read_json_messages(spark, root))


def warehouse_load(spark: SparkSession, data_dir: str, tz: str = "UTC", report_widths: bool = False) -> DataFrame:
    """Load the wide rows into the dt-partitioned warehouse table; return the table.

    With ``report_widths`` the rows wider than the declared column widths are also counted
    per column into a ``width_report`` table beside the warehouse.
    """
    run = run_folder(spark, "warehouse_load")
    root = os.path.join(run, "warehouse")
    rows = warehouse_rows(enriched_events(spark, data_dir), tz)
    write_warehouse_batch(rows, root, "warehouse_load-0")
    table = read_warehouse(spark, root, rows.schema)
    if report_widths:
        width_report(table).write.parquet(os.path.join(run, "width_report"))
    return table


def warehouse_day_backfill(spark: SparkSession, data_dir: str, day: str = BACKFILL_DAY, table: str | None = None,
                           root: str | None = None) -> DataFrame:
    """Re-enrich one UTC event day against today's dimensions and replace that day in a table of
    finished days; return the day as published. Queries that are reading the table are not disturbed.

    ``table`` is the name of the table and ``root`` the folder of its days; by default both are new.
    """
    root = root or os.path.join(run_folder(spark, "warehouse_day_backfill"), "warehouse")
    table = table or f"warehouse_{uuid.uuid4().hex}"
    start = F.unix_millis(F.to_timestamp(F.lit(f"{day}T00:00:00Z")))
    events = read_table(spark, data_dir, "mall_events").where(
        (F.col("eventTime") >= start) & (F.col("eventTime") < start + F.lit(MS_PER_DAY)))
    users, geo, pages = current_dimensions(spark, data_dir)
    rows = warehouse_rows(enrich(events, users, geo, pages))
    create_day_table(spark, table, root, rows.schema)
    publish_day(rows, table, root, day)
    return spark.table(table).where(F.col("dt") == F.lit(day).cast("date")).select(*WAREHOUSE_COLUMNS)


def warehouse_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many warehouse rows exceed each declared string width, and the widest value."""
    return width_report(warehouse_rows(enriched_events(spark, data_dir)))


def sink_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events read, wide rows, JSON messages and warehouse rows written."""
    run = run_folder(spark, "sink_reconciliation_daily")
    events = read_table(spark, data_dir, "mall_events")
    wide = enriched_events(spark, data_dir).persist()
    json_root, wh_root = os.path.join(run, "messages"), os.path.join(run, "warehouse")
    write_json_batch(wide_to_json(wide), json_root, "export")
    rows = warehouse_rows(wide)
    write_warehouse_batch(rows, wh_root, "reconcile-0")
    messages = json_to_wide(read_json_messages(spark, json_root))
    per_day = [
        events.groupBy(utc_date("eventTime").alias("dt")).agg(F.count(F.lit(1)).alias("events")),
        wide.groupBy(utc_date("event_time").alias("dt")).agg(F.count(F.lit(1)).alias("wide_rows")),
        messages.groupBy(utc_date("event_time").alias("dt")).agg(F.count(F.lit(1)).alias("json_messages")),
        read_warehouse(spark, wh_root, rows.schema).groupBy("dt").agg(F.count(F.lit(1)).alias("warehouse_rows")),
    ]
    out = per_day[0]
    for other in per_day[1:]:
        out = out.join(other, out["dt"].eqNullSafe(other["dt"]), "full").select(
            F.coalesce(out["dt"], other["dt"]).alias("dt"), *[c for c in out.columns if c != "dt"],
            *[c for c in other.columns if c != "dt"])
    return out.select("dt", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                              for c in ("events", "wide_rows", "json_messages", "warehouse_rows")])


def decode_topic(spark: SparkSession, raw: DataFrame, quarantine_path: str, strict: bool = False) -> DataFrame:
    """Decode raw messages; undecodable ones (partition, offset, value, reason) are written to
    the quarantine table at ``quarantine_path``. Strict mode fails on the first bad message."""
    parsed = parse_messages(raw)
    quarantined_rows(parsed).write.mode("append").parquet(quarantine_path)
    decoded, _ = decode_events(raw, strict=True) if strict else (decoded_rows(parsed), None)
    return decoded


def event_json_decode(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed event rows of every decodable raw message; bad messages go to a quarantine table."""
    quarantine = os.path.join(run_folder(spark, "event_json_decode"), "quarantine")
    return decode_topic(spark, read_table(spark, data_dir, "event_json"), quarantine, strict)


def json_decode_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw messages that cannot be decoded, where they sit and why."""
    _, bad = decode_events(read_table(spark, data_dir, "event_json"))
    return bad.select("kafka_partition", "kafka_offset", "kafka_ts", "reason",
                      utf8_bytes("value").alias("value_bytes"))


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset and receive-time ranges, undecodable messages."""
    parsed = parse_messages(read_table(spark, data_dir, "event_json"))
    return parsed.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"), F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"), F.count(F.when(F.col("_status") != "ok", 1)).alias("bad_messages"))


def page_catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries that can never match, or that make the page lookup ambiguous."""
    catalog = read_table(spark, data_dir, "page_catalog")
    per = catalog.groupBy("url_prefix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(F.col("f").isNull().alias("n"), F.col("f.pt").alias("pt"),
                                 F.col("f.sv").alias("sv"))).alias("_variants"),
        F.max((F.col("f").isNull() | F.col("f.pt").isNull() | F.col("f.sv").isNull()).cast("int")).alias("_missing"))
    problems = F.array(
        F.when(F.col("rows") > 1, F.lit("duplicate_key")),
        F.when(F.col("_variants") > 1, F.lit("conflicting_values")),
        F.when(~F.col("url_prefix").endswith("/"), F.lit("no_trailing_slash")),
        F.when(F.col("_missing") == 1, F.lit("missing_attributes")))
    return (per.select("url_prefix", F.explode(problems).alias("problem"), "rows")
            .where(F.col("problem").isNotNull()))


def topic_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values sent two or more times: first copy, number of copies, time spread."""
    raw = read_table(spark, data_dir, "event_json").where(F.col("value").isNotNull())
    per = raw.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("_first"),
        (F.max(F.unix_millis("kafka_ts")) - F.min(F.unix_millis("kafka_ts"))).alias("spread_ms"))
    return per.where(F.col("copies") >= 2).select(
        F.col("_first.kafka_partition").alias("first_partition"), F.col("_first.kafka_offset").alias("first_offset"),
        "copies", "spread_ms")
