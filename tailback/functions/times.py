"""UTC calendar arithmetic on epoch offsets, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailback.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_WEEK = 168

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def epoch_millis(timestamp: datetime) -> int:
    return millis(timestamp - _EPOCH)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def slot_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's time bucket index: the number of whole intervals since the epoch."""
    return floor_div(F.unix_micros(timestamp), micros(interval))


def slot_start(slot_index: Column, interval: timedelta) -> Column:
    return F.timestamp_micros(slot_index.cast("bigint") * micros(interval))


def hour_start(timestamp: Column | str) -> Column:
    return slot_start(slot_number(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def hour_of_day(epoch_hour: Column) -> Column:
    return F.pmod(epoch_hour, F.lit(24)).cast("int")


def hour_of_week(epoch_hour: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.pmod(epoch_hour + 24 * _EPOCH.weekday(), F.lit(HOURS_PER_WEEK)).cast("int")


def publication_slot(pub_millis: Column, interval: timedelta) -> Column:
    """Truncate the publication time to ``interval``; null outside the years 1970 to 9999."""
    in_range = pub_millis.between(0, epoch_millis(datetime.max.replace(tzinfo=UTC)))
    return F.when(
        in_range, F.timestamp_millis(pub_millis - pub_millis % millis(interval))
    )
