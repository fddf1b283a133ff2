"""UTC calendar parts of TIMESTAMP columns, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these helpers work on
microseconds since the epoch instead, so a day or an hour is always a UTC day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_floor(ts: Column, seconds: int) -> Column:
    """The instant truncated to a multiple of ``seconds`` since the epoch (a UTC minute, hour...)."""
    step = F.lit(seconds * MICROS_PER_SECOND).cast("bigint")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))
