"""Date arithmetic for date and ``timestamp_ntz`` columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    lit,
    minute,
    month,
    trunc,
    unix_date,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column


def timestamp_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a date or timestamp to a date."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_calendar_date(ts), "month")


def month_index(ts: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(ts) * 12 + month(ts)


def epoch_minutes(ts: ColumnOrName) -> Column:
    """Return whole wall-clock minutes since the Unix epoch.

    Uses calendar fields because ``date_trunc`` and ``timestampdiff`` convert through the session
    time zone, which shifts timestamps that fall in a daylight-saving gap.
    """
    return (
        unix_date(to_calendar_date(ts)).cast("long") * 1440 + hour(ts) * 60 + minute(ts)
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of minute boundaries crossed, e.g. 1 for 10:00:59 to 10:01:00."""
    return epoch_minutes(end) - epoch_minutes(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from start to end."""
    return datediff(to_calendar_date(end), to_calendar_date(start)).cast("long")


def seconds_elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from start to end, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")
