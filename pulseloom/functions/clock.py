"""Parse, format and truncate timestamps independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions.columns import floor_div

MINUTE_US = 60_000_000
DAY_US = 24 * 60 * MINUTE_US

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_TIME_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_sent_at(sent_at: Column) -> Column:
    """Strictly parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` as a UTC timestamp; return null if invalid."""
    return F.when(
        sent_at.rlike(_DATE_TIME_PATTERN),
        F.concat(sent_at, F.lit("Z")).try_cast("timestamp"),
    )


def sent_day(sent_at: Column) -> Column:
    """Parse the leading `YYYY-MM-DD` of a producer timestamp as a date; return null if invalid."""
    return F.regexp_extract(sent_at, _DATE_PATTERN, 0).try_cast("date")


def format_sent_at(timestamp: Column) -> Column:
    """Format a timestamp as producers do: UTC, with microseconds and no zone suffix."""
    micros = F.unix_micros(timestamp)
    micros_of_day = F.pmod(micros, DAY_US)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(timestamp).cast("string"),
        floor_div(micros_of_day, 60 * MINUTE_US),
        floor_div(micros_of_day, MINUTE_US) % 60,
        floor_div(micros_of_day, 1_000_000) % 60,
        micros_of_day % 1_000_000,
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), DAY_US).cast("int")
    )


def minute_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MINUTE_US))
