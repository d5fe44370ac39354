"""Date and time arithmetic on `timestamp_ntz` columns.

`date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts wall-clock
times around DST transitions. These functions avoid them.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    substring,
    to_date,
    trunc,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Valid-to timestamp for the current version of a dimension row.
OPEN_END = datetime(2099, 12, 31)
LOOKBACK_DAYS = 7


def timestamp(value: date | str) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def truncate_to_second(ts: ColumnOrName) -> Column:
    """Drop the fractional seconds from `ts`."""
    return as_column(ts) - make_dt_interval(secs=extract(lit("SECOND"), ts) % 1)


def interval_start(ts: ColumnOrName, minutes: int) -> Column:
    """Floor `ts` to the start of its `minutes`-long interval, with intervals aligned to midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return (truncate_to_second(end) - truncate_to_second(start)).cast("bigint")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(ts), "month")


def month_label(ts: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(as_column(ts).cast("string"), 1, 7)


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Extract year, month, day, time (HH:mm:ss) and date columns from `ts`."""
    return {
        "year": year(ts),
        "month": month(ts),
        "day": day(ts),
        "time": substring(as_column(ts).cast("string"), 12, 8),
        "date": to_date(ts),
    }


def lookback_start(run_date: date, days: int = LOOKBACK_DAYS) -> datetime:
    """Return the start of the initial load's lookback window: midnight `days` days before `run_date`."""
    return datetime.combine(run_date - timedelta(days=days), time.min)
