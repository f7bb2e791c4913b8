"""Left lookups of click events in keyed dimensions.

Every dimension is unique on its key, so a left join keeps exactly one row per event.
A dimension whose measured size is within a byte cap is broadcast, so the events are
never shuffled for it; a larger one is joined by sort-merge, where AQE splits the
partitions of hot keys (a single account can send a tenth of the events) across tasks.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from clickwide.functions.geo import geo_rowkey
from clickwide.functions.text import url_prefix
from clickwide.schemas import WIDE, WIDE_COLUMNS
from clickwide.session import checkpoint_root

# Largest estimated size of a dimension that is broadcast to every task.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = {T.LongType: 8, T.DoubleType: 8, T.IntegerType: 4, T.DateType: 4, T.BooleanType: 1,
                T.TimestampType: 8, T.TimestampNTZType: 8, T.ShortType: 2, T.ByteType: 1, T.FloatType: 4}


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough in-memory width of one row: fixed-width types as stored, 32 bytes per string."""
    total = 16
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StructType):
            total += estimated_row_bytes(t)
        else:
            total += _FIXED_WIDTH.get(type(t), 32)
    return total


_PINNED: list[DataFrame] = []


def release_pinned() -> None:
    """Unpersist every dimension pinned by ``bounded_broadcast`` so far (for example at the
    end of a micro-batch, once its results are written)."""
    while _PINNED:
        _PINNED.pop().unpersist()


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Pin a dimension and broadcast it only if its measured size is within ``max_bytes``.

    The dimension is computed once (kept in memory and disk) and counted; when the count
    times the estimated row width fits, joins against it need no shuffle of the facts.
    Beyond that the dimension is returned as it is and Spark joins it by sort-merge, with
    AQE splitting the partitions of hot keys. The pinned copy stays cached until
    ``release_pinned`` is called.
    """
    pinned = dim.persist(StorageLevel.MEMORY_AND_DISK)
    _PINNED.append(pinned)
    rows = pinned.count()
    if rows * estimated_row_bytes(dim.schema) <= max_bytes:
        return F.broadcast(pinned)
    return pinned


USER_COLUMNS = {
    "id": "user_id", "phone": "register_phone", "status": "user_status", "create_time": "register_time",
    "gender": "register_gender", "birthday": "register_birthday", "province": "register_province",
    "city": "register_city", "job": "register_job", "source_type": "register_source_type",
}
GEO_COLUMNS = {"province": "gps_province", "city": "gps_city", "region": "gps_region"}
PAGE_COLUMNS = {"pt": "page_type", "sv": "page_service"}


def user_lookup(users: DataFrame) -> DataFrame:
    """(username, ten profile fields) as lookup columns keyed by ``_uk``, with a hit marker."""
    return users.select(F.col("username").alias("_uk"), F.lit(True).alias("_uhit"),
                        *[F.col(src).alias(dst) for src, dst in USER_COLUMNS.items()])


def geo_lookup(geo: DataFrame) -> DataFrame:
    return geo.select(F.col("geohash").alias("_gk"), F.lit(True).alias("_ghit"),
                      *[F.col(src).alias(dst) for src, dst in GEO_COLUMNS.items()])


def page_lookup(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("url_prefix").alias("_pk"), F.lit(True).alias("_phit"),
                        *[F.col(src).alias(dst) for src, dst in PAGE_COLUMNS.items()])


def prepare_events(events: DataFrame) -> DataFrame:
    """Events with the wide names for the passed-through columns plus the geo and page keys."""
    return events.select(
        "username", "session_id", F.col("eventId").alias("event_id"), F.col("eventTime").alias("event_time"),
        "lat", "lng", "release_channel", "device_type", "properties",
        geo_rowkey("lat", "lng").alias("_ev_gk"), url_prefix(F.col("properties")["url"]).alias("_ev_pk"))


def join_users(prepared: DataFrame, users: DataFrame) -> DataFrame:
    u = bounded_broadcast(user_lookup(users))
    return prepared.join(u, prepared["username"] == u["_uk"], "left").drop("_uk")


def join_geo_and_pages(with_users: DataFrame, geo: DataFrame | None, pages: DataFrame | None) -> DataFrame:
    out = with_users
    if geo is not None:
        g = bounded_broadcast(geo_lookup(geo))
        out = out.join(g, out["_ev_gk"] == g["_gk"], "left").drop("_gk")
    if pages is not None:
        p = bounded_broadcast(page_lookup(pages))
        out = out.join(p, out["_ev_pk"] == p["_pk"], "left").drop("_pk")
    return out


_LOOKUP_OUTPUTS = {
    "users": ["_uhit"] + list(USER_COLUMNS.values()),
    "geo": ["_ghit"] + list(GEO_COLUMNS.values()),
    "pages": ["_phit"] + list(PAGE_COLUMNS.values()),
}


def to_wide(joined: DataFrame, keep_markers: bool = False) -> DataFrame:
    """The wide columns in wide order; columns of a lookup that was left out are NULL."""
    present = set(joined.columns)
    types = {f.name: f.dataType for f in WIDE.fields}
    cols = [F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in WIDE_COLUMNS]
    if keep_markers:
        cols += [F.coalesce(F.col(m), F.lit(False)).alias(m) if m in present else F.lit(False).alias(m)
                 for m in ("_uhit", "_ghit", "_phit")]
    return joined.select(*cols)


def enrich(events: DataFrame, users: DataFrame | None, geo: DataFrame | None, pages: DataFrame | None,
           keep_markers: bool = False) -> DataFrame:
    """The 24-column wide row of every event: user, GPS area and page by left lookups.

    Every lookup is a left join on a unique key, so it never changes the number of rows; a
    report that does not use a lookup's columns may pass None for that dimension, and the
    columns come out NULL without the join being run.
    """
    prepared = prepare_events(events)
    with_users = join_users(prepared, users) if users is not None else prepared
    return to_wide(join_geo_and_pages(with_users, geo, pages), keep_markers)


def enrich_with_retry(events: DataFrame, load_users: Callable[[], DataFrame], geo: DataFrame, pages: DataFrame,
                      retries: int = 3, delay_s: float = 5.0, wait: Callable[[float], None] = time.sleep,
                      keep_markers: bool = False) -> DataFrame:
    """Enrich, trying a missed user lookup again ``retries`` times, ``delay_s`` apart.

    A miss is an event with a non-null username that the dimension lacks (decided by the
    hit marker, not by payload columns, which may be NULL). Between rounds the whole batch
    waits once and ``load_users`` reloads the dimension; only the misses are joined again.
    Events still missing after the last round keep NULL user columns. Each round's join is
    checkpointed before hits and misses are told apart, so an event is always exactly one of
    them, and the users of the last round are let go before they are loaded again.
    """
    checkpoint_root(events.sparkSession)
    prepared = prepare_events(events)
    first = join_users(prepared, load_users()).checkpoint()
    miss_cond = F.col("_uhit").isNull() & F.col("username").isNotNull()
    settled = first.where(~miss_cond)
    misses = first.where(miss_cond).select(*prepared.columns)
    for _ in range(retries):
        if misses.isEmpty():
            break
        wait(delay_s)
        release_pinned()
        again = join_users(misses, load_users()).checkpoint()
        settled = settled.unionByName(again.where(~miss_cond))
        misses = again.where(miss_cond).select(*prepared.columns)
    user_fields = [f for f in first.schema.fields if f.name not in prepared.columns]
    unresolved = misses.select(*prepared.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in user_fields])
    resolved = settled.unionByName(unresolved)
    return to_wide(join_geo_and_pages(resolved, geo, pages), keep_markers)
