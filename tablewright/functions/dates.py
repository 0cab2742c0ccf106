"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column
from tablewright.functions.numbers import integer_divide

# IANA names missing from the JVM's available zone ids, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a datetime in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    seconds, micros = divmod(duration // timedelta(microseconds=1), 1_000_000)
    return F.expr(f"INTERVAL '{seconds}.{micros:06d}' SECOND")


def to_day(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    return to_day(timestamp).cast("timestamp_ntz")


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(to_day(timestamp), "week")


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_day(timestamp), "month")


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Which of the back-to-back periods of ``length``, a whole number of seconds, holds ``time``."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {duration}"
        )
    return integer_divide(
        (column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("long"), seconds
    )


def next_workday(timestamp: ColumnOrName) -> Column:
    """Return the first weekday (Monday to Friday) after the date."""
    day = to_day(timestamp)
    weekday = F.weekday(day)
    return F.date_add(day, F.when(weekday >= 4, 7 - weekday).otherwise(1))


def resolve_time_zone(spark: SparkSession, name: ColumnOrName) -> Column:
    """Resolve ``name`` to a zone id that Spark supports, or null if it is not an exact IANA zone name.

    Spark itself fails on unknown names, and accepts offsets and abbreviations such as ``PST``.
    """
    jvm = spark._jvm
    zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_literals = ",".join(
        f"'{zone}'" for zone in sorted(zone_ids) if not zone.startswith("SystemV/")
    )
    name = column(name)
    zone = F.when(F.array_contains(F.expr(f"array({zone_literals})"), name), name)
    for alias, target in _ZONE_ALIASES.items():
        zone = zone.when(name == alias, target)
    return zone
