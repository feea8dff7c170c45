"""Wall-clock time arithmetic on ``timestamp_ntz`` columns.

All helpers use ``timestampdiff``/``timestampadd`` and calendar fields,
which ignore the session time zone for ``timestamp_ntz``; ``date_trunc``
is avoided because it returns a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: Column | str) -> Column:
    return _col(c)


def epoch_seconds(c: Column | str) -> Column:
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), _col(c))


def epoch_minutes(c: Column | str) -> Column:
    """Whole minutes since the epoch, i.e. the minute the time falls in."""
    return F.floor(epoch_seconds(c) / F.lit(60)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minute_boundaries_crossed(start: Column | str, end: Column | str) -> Column:
    """Minutes between the two times after truncating both to the minute."""
    return epoch_minutes(end) - epoch_minutes(start)


def ceil_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in hours, rounded toward positive infinity, exactly."""
    us = micros_between(start, end).cast("decimal(20,0)")
    return F.ceil(us / F.lit(MICROS_PER_HOUR).cast("decimal(12,0)")).cast("long")


def billable_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours rounded up, at least one."""
    return F.greatest(F.lit(1).cast("long"), ceil_hours(start, end))


def second_of_day(c: Column | str) -> Column:
    c = _col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def day_type(c: Column | str) -> Column:
    """'weekend' on Saturday and Sunday, else 'weekday' (lower case)."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), F.lit("weekend")).otherwise(
        F.lit("weekday"))


def hour_label(hour: Column | str) -> Column:
    """Hour number without padding followed by ':00', as in '8:00'."""
    return F.concat(_col(hour).cast("string"), F.lit(":00"))


def hour_start(c: Column | str) -> Column:
    """The time truncated to its clock hour, still ``timestamp_ntz``."""
    c = _col(c)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def hours_since_epoch(c: Column | str) -> Column:
    return F.floor(epoch_seconds(c) / F.lit(3600)).cast("long")


def from_epoch_hours(h: Column | str) -> Column:
    return F.timestamp_add("HOUR", _col(h), F.expr(_EPOCH))


def epoch_days(c: Column | str) -> Column:
    return F.floor(epoch_seconds(c) / F.lit(86400)).cast("long")
