"""Dates and hours from epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to an instant (TIMESTAMP)."""
    return F.timestamp_millis(_col(ms))


def ts_to_epoch_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def utc_date(ms) -> Column:
    """Calendar date in UTC of an epoch-millisecond value; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def zoned_date(ms, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-millisecond value in time zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc_date(ms)
    utc_wall = F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(local_wall)


def utc_hour(ms) -> Column:
    """Start instant of the UTC hour holding an epoch-millisecond value."""
    ms = _col(ms)
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def with_processing_time(df, column: str = "proc_time"):
    """Stamp rows with the processing time of the micro-batch (one value per batch)."""
    return df.withColumn(column, F.current_timestamp())
