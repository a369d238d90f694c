"""Timestamp handling and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Regex fragments for the components of an ISO-8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC unless it has an offset; return null if invalid.

    A plain cast would apply the session time zone and accept partial values like "2025" or "10:15".
    """

    def matches_format(*patterns: str) -> Column:
        return text.rlike("^" + "".join(patterns) + r"\z")

    offset_after_minutes = F.coalesce(
        F.nullif(F.substr(text, F.lit(17)), F.lit("")), F.lit("Z")
    )
    normalized = (
        F.when(matches_format(_DATE, _MINUTES, _SECONDS), F.concat(text, F.lit("Z")))
        .when(matches_format(_DATE, _MINUTES, _SECONDS, _OFFSET), text)
        .when(
            matches_format(_DATE, _MINUTES, _OFFSET, "?"),
            F.concat(F.substring(text, 1, 16), F.lit(":00"), offset_after_minutes),
        )
        .when(matches_format(_DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def format_time(instant: Column) -> Column:
    """Format a timestamp in UTC, e.g. 2025-01-31T09:05:00.000000."""
    micros = F.unix_micros(instant)
    second_of_day = F.pmod(floor_div(micros, MICROS_PER_SECOND), F.lit(DAY))

    def zero_pad(number: Column, width: int) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    return F.concat(
        utc_date(instant).cast("string"),
        F.lit("T"),
        zero_pad(floor_div(second_of_day, HOUR), 2),
        F.lit(":"),
        zero_pad(floor_div(second_of_day % HOUR, MINUTE), 2),
        F.lit(":"),
        zero_pad(second_of_day % MINUTE, 2),
        F.lit("."),
        zero_pad(F.pmod(micros, F.lit(MICROS_PER_SECOND)), 6),
    )


def floor_div(number: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def period_number(instant: Column, period_seconds: int) -> Column:
    """Return the number of complete periods of ``period_seconds`` between the epoch and a timestamp."""
    return floor_div(F.unix_micros(instant), period_seconds * MICROS_PER_SECOND)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_index * period_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return elapsed microseconds; subtracting timestamps directly would include clock changes such as DST."""
    return F.unix_micros(end) - F.unix_micros(start)
