"""UTC event time functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# YYYY-MM-DD[(T|space)hh:mm[:ss[.fraction]][Z|+hh:mm|-hh:mm]]
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"{_CLOCK}(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_CLOCK})?"
_ISO_TIME = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_TIME_OF_DAY})?\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a timestamp truncated to microseconds, or null if invalid.

    Strings without an offset are treated as UTC. A plain cast would also accept a bare year or
    time, default to the session time zone, and reject an offset directly after the minutes.
    """

    def char_at(position: int) -> Column:
        return F.substring(text, position, 1)

    def two_digits_at(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("int")

    epoch_days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    second = F.when(char_at(17) == ":", two_digits_at(18)).otherwise(0)
    abs_offset = two_digits_at(-5) * HOUR + two_digits_at(-2) * MINUTE
    utc_offset = (
        F.when(char_at(-6) == "+", abs_offset)
        .when(char_at(-6) == "-", -abs_offset)
        .otherwise(0)
    )
    time_seconds = (
        two_digits_at(12) * HOUR + two_digits_at(15) * MINUTE + second - utc_offset
    )
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0").try_cast("int")

    epoch_seconds = epoch_days * DAY + F.when(
        char_at(11) != "", time_seconds
    ).otherwise(0)
    epoch_micros = epoch_seconds * MICROS + F.when(
        char_at(20) == ".", fraction
    ).otherwise(0)
    return F.when(text.rlike(_ISO_TIME), F.timestamp_micros(epoch_micros))


def period_number(time: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned, half-open period of ``seconds`` containing ``time``."""
    if seconds < 1:
        raise ValueError(f"a period must last at least one second, not {seconds}")
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_index * seconds)


def floor_time(time: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned, half-open window."""
    return period_start(period_number(time, seconds), seconds)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def format_utc(time: Column) -> Column:
    """Format a timestamp in UTC with second precision, e.g. ``2025-06-20T07:15:40Z``."""
    since_epoch = F.expr("INTERVAL 1 SECOND") * F.unix_seconds(time)
    utc_string = (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS
