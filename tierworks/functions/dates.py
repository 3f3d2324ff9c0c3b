"""Date conversions for epoch milliseconds and timestamps.

All conversions use integer arithmetic on epoch values, so results are independent of the session and system
time zones, and invalid timestamps never raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierworks.schemas import TIME_FIELD

SECONDS_PER_DAY = 86_400

# The first second of year 1 and the last second of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

# A date, optionally followed by a UTC time of day in whole seconds.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?\z"
)


def epoch_millis_to_date(millis: Column, tz: str = "UTC") -> Column:
    """Return the date in ``tz`` after truncating toward zero to seconds, or null outside UTC years 1 to 9999."""
    seconds = F.call_function("div", millis, F.lit(1000))
    local_seconds = seconds
    if tz != "UTC":
        local_seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), tz)
        )
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        _epoch_seconds_to_date(local_seconds),
    )


def record_day(tz: str = "UTC") -> Column:
    """Return the event date of a device or subscription record, based on the sender's timestamp."""
    return epoch_millis_to_date(F.col(TIME_FIELD), tz)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(F.unix_seconds(timestamp))


def parse_epoch_millis(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer. Return null for any other input."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Strictly parse ``YYYY-MM-DD`` or ``YYYY-MM-DDThh:mm:ssZ`` to epoch milliseconds. Return null if invalid."""
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (
        F.coalesce(text.substr(pos, 2).try_cast("int"), F.lit(0))
        for pos in (12, 15, 18)
    )
    seconds = days * SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), seconds * 1000)


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
