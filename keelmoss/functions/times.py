"""Column expressions for timestamp parsing, durations and UTC calendar dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelmoss.functions.numeric import round_exact

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MICROS = HOUR_SECONDS * 1_000_000
DAY_MICROS = DAY_SECONDS * 1_000_000

# Decimal places for stored durations in hours or days.
DURATION_DIGITS = 2

_STRICT_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_utc(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset. Invalid input returns null.

    A plain cast would accept strings such as ``2025`` or ``10:30`` and apply the session time zone.
    """
    with_all_separators = F.regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_zeros = F.regexp_replace(with_all_separators, r"(?<=[T:.])(?!\d)", "00")
    with_zone = F.regexp_replace(with_zeros, r"(\.\d+)$", "$1Z")
    return (
        F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_zone)
        .try_cast("timestamp")
    )


def format_utc(instant: Column) -> Column:
    """Format a timestamp in UTC, such as ``2025-07-01 12:00:00.5``, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the unrounded hours from ``start`` to ``end``."""
    return elapsed_seconds(start, end) / HOUR_SECONDS


def duration_hours(start: Column, end: Column) -> Column:
    """Return an event's duration in hours, rounded to two decimals for storage and scoring."""
    return round_exact(elapsed_hours(start, end), DURATION_DIGITS)


def days_at_sea(departure: Column, arrival: Column) -> Column:
    """Return a voyage's duration in days, rounded to two decimals for storage and scoring."""
    return round_exact(
        elapsed_seconds(departure, arrival) / DAY_SECONDS, DURATION_DIGITS
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def month_index(instant: Column) -> Column:
    """Return a sequential index of a timestamp's UTC month, for counting and enumerating months."""
    day = utc_date(instant)
    return F.year(day) * 12 + F.month(day)


def midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("long") * DAY_SECONDS)


def add_micros(instant: Column, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def in_date_range(instant: Column, start_date: date, end_date: date) -> Column:
    """Check that a timestamp is in the UTC range ``[start_date, end_date)``. Supports predicate pushdown."""
    return (instant >= midnight(start_date)) & (instant < midnight(end_date))
