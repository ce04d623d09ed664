"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import column, floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch milliseconds have 13 digits from 2001 to 2286; anything else is in the wrong unit.
MIN_EPOCH_MILLIS = 10**12
MAX_EPOCH_MILLIS = 10**13 - 1

# yyyy-MM-dd HH:mm:ss with optional .SSS
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?\z"


def is_valid_epoch_millis(value: Column | str) -> Column:
    """Return true if ``value`` is in the accepted range for epoch milliseconds."""
    return column(value).between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return F.timestamp_micros(
        floor_to(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, truncating to milliseconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    millis = F.pmod(F.unix_millis(timestamp), F.lit(1000))
    return F.concat(
        whole_seconds.cast("string"), F.lit("."), F.lpad(millis.cast("string"), 3, "0")
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.SSS]`` string as UTC, returning null if it is invalid."""
    text = column(text)
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
