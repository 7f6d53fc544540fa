"""Time expressions that never depend on the session time zone.

Event times are ``timestamp_ntz`` (wall-clock, no zone). Spark's
``date_trunc`` returns a zoned timestamp, so hour and week starts are built
from their parts instead, and differences use ``timestampdiff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds included, as a double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, kept as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    day = F.to_date(_c(d))
    # dayofweek: Sunday = 1, Monday = 2, ..., Saturday = 7.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
