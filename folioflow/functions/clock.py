"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    split,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.values import as_column, bind

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A calendar date with optional time and offset, in ISO-8601 basic or extended format.
_ISO_INSTANT = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d{1,6})\d*)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Fast path: the common format with an explicit offset, which Spark's native cast parses correctly.
_FULL_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the number of complete `bucket_seconds` intervals since the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def ceil_time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the first bucket that starts at or after the timestamp."""
    return time_bucket(timestamp_micros(unix_micros(timestamp) - 1), bucket_seconds) + 1


def floor_time(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `bucket_seconds`."""
    return timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would apply the session time zone and accept fragments such as '2026' or '10:30'.
    """
    parts = split(
        regexp_replace(text, _ISO_INSTANT, "$1,$2,$3,0$4,0$5,0$6.$7,UTC$8"), ","
    )

    def build_timestamp(fields: Column) -> Column:
        timezone = btrim(fields[6], lit("Z"))
        return try_make_timestamp(*(fields[index] for index in range(6)), timezone)

    text = as_column(text)
    fast_path = when(text.rlike(_FULL_INSTANT), text.try_cast("timestamp_ltz"))
    return fast_path.when(text.rlike(_ISO_INSTANT), bind(parts, build_timestamp))
