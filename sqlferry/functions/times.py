"""Arithmetic and formatting for ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``unix_micros`` first convert these values to the session time zone, which shifts
timestamps that fall in a daylight saving time (DST) gap. The expressions here are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert decimal seconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=seconds
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a UTC timestamp as ``2024-05-01 08:30:00.250000 UTC``, always with six fractional digits."""
    whole_seconds = F.substring_index(timestamp.cast("string"), ".", 1)
    fraction = F.substring_index(
        F.date_part(F.lit("SECOND"), timestamp).try_cast("string"), ".", -1
    )
    return F.concat(whole_seconds, F.lit("."), fraction, F.lit(" UTC"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(24,6)") * MICROS_PER_SECOND).cast("bigint")
