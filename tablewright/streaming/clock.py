"""Event-time conversions for watermarks.

A watermark requires a ``timestamp`` column and starts at 1970, treating anything earlier as late. A
``timestamp_ntz`` is therefore interpreted as UTC, regardless of the session time zone, and shifted 2,000 years
forward. The calendar repeats over that span, so progress reports show the correct day and time, with 2024 as 4024.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column
from tablewright.functions.dates import timestamp_ntz_literal

_EVENT_TIME_EPOCH = "-0030-01-01"


def to_event_time(timestamp: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        (column(timestamp) - timestamp_ntz_literal(_EVENT_TIME_EPOCH)).cast(
            "decimal(18,6)"
        )
    )


def from_event_time(event_time: ColumnOrName) -> Column:
    seconds = F.unix_micros(column(event_time)).cast("decimal(18,0)") / 1_000_000
    return timestamp_ntz_literal(_EVENT_TIME_EPOCH) + F.make_dt_interval(secs=seconds)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``withWatermark`` and ``window``."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
