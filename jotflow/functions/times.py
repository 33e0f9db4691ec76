"""UTC timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_extract,
    right,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_DATE_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ZONED_TIME = rf"\A({_DATE_TIME}(?:\.\d{{1,6}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-length period, aligned to the Unix epoch."""
    return timestamp_micros(
        unix_micros(timestamp) - pmod(unix_micros(timestamp), lit(period_micros))
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, DAY)) / (DAY // SECOND)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def format_timestamp(timestamp: Column | str) -> Column:
    """A time as text like 2025-03-10T08:05:00.000000+00:00, always with six fraction digits."""
    utc_ntz = timestamp_add(
        "microsecond", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def parse_stamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with 'Z' or a UTC offset. Return null for other formats or invalid values."""
    local_as_utc = concat(regexp_extract(text, _ZONED_TIME, 1), lit("Z")).try_cast(
        "timestamp"
    )
    offset = when(text.endswith("Z"), "00:00").otherwise(right(text, lit(6)))
    return local_as_utc - offset.try_cast("interval hour to minute")


def parse_service_time(text: Column) -> Column:
    """The instant named by a time like 2025-03-10T08:05:00.000Z, the task service's only form."""
    return when(text.rlike(rf"\A{_DATE_TIME}\.\d{{3}}Z\z"), text.try_cast("timestamp"))
