"""Local time expressions: parsing, slots, calendar fields and cyclic encodings.

Timestamps are ``timestamp_ntz``. Several built-in functions (``date_trunc``, ``date_format``,
``timestamp_diff``) convert these through the session time zone, which shifts values that fall
in a DST transition, so this module uses interval arithmetic instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    ceil,
    convert_timezone,
    cos,
    date_add,
    expr,
    floor,
    hour,
    lit,
    pmod,
    regexp_replace,
    rint,
    second,
    sin,
    substring,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from slotcast.functions.numbers import round_half_even
from slotcast.settings import MINUTES_PER_DAY

SECONDS_PER_DAY = 86400

# Supported timestamp and date formats.
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_ISO_TIME = rf"^{_YEAR}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?\z"
_MONTH_FIRST_TIME = rf"^(0?[1-9]|1[0-2])/(\d\d?)/({_YEAR}) ({_TIME_OF_DAY})\z"
_DAY_FIRST_TIME = rf"^(\d\d?)/(\d\d?)/({_YEAR}) ({_TIME_OF_DAY})\z"
_DAY_FIRST_DATE = rf"^(\d\d?)/(\d\d?)/({_YEAR})\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO, month-first or day-first timestamp, truncated to seconds; null if invalid."""
    text = trim(text)
    iso = (
        when(text.rlike(_ISO_TIME), substring(text, 1, 19))
        .when(
            text.rlike(_MONTH_FIRST_TIME),
            regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4"),
        )
        .when(
            text.rlike(_DAY_FIRST_TIME),
            regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4"),
        )
    )
    return iso.try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a day/month/year date with optional leading zeros; null if invalid."""
    text = trim(text)
    iso = when(
        text.rlike(_DAY_FIRST_DATE), regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    )
    return iso.try_cast("date")


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return ts + seconds.cast("long").cast("interval second")


def at_minute(day: Column, minute: Column) -> Column:
    """Return the timestamp ``minute`` minutes after the start of ``day``."""
    return add_seconds(day.cast("timestamp_ntz"), minute * 60)


def _calendar_origin() -> Column:
    return lit("0001-01-01").cast("timestamp_ntz")


def _slots_elapsed(ts: Column, step: int) -> Column:
    """Return the fractional number of slots since 0001-01-01, counting whole seconds only."""
    return (ts - _calendar_origin()).cast("long") / (step * 60)


def _slot_start(slot_number: Column, step: int) -> Column:
    return add_seconds(_calendar_origin(), slot_number * (step * 60))


def nearest_slot_number(ts: Column, step: int) -> Column:
    """Return the global number of the nearest ``step``-minute slot, rounding half to even."""
    return rint(_slots_elapsed(ts, step)).cast("long")


def slot_number_date(slot_number: Column, step: int) -> Column:
    """Return the date for a global slot number."""
    return date_add(
        to_calendar_date(_calendar_origin()),
        (slot_number * step / MINUTES_PER_DAY).cast("int"),
    )


def slot_number_minute(slot_number: Column, step: int) -> Column:
    """Return the minute of day for a global slot number."""
    return slot_number * step % MINUTES_PER_DAY


def round_to_slot(ts: Column, step: int) -> Column:
    """Round ``ts`` to the nearest multiple of ``step`` minutes, with ties to even."""
    return _slot_start(nearest_slot_number(ts, step), step)


def floor_to_slot(ts: Column, step: int) -> Column:
    """Round ``ts`` down to the start of its slot."""
    return _slot_start(floor(_slots_elapsed(ts, step)), step)


def ceil_to_slot(ts: Column, step: int) -> Column:
    """Round ``ts`` up to a slot boundary, ignoring fractional seconds."""
    return _slot_start(ceil(_slots_elapsed(ts, step)), step)


def to_calendar_date(ts: Column) -> Column:
    """Cast a timestamp to a date."""
    return ts.cast("date")


def truncate_to_month(day: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_calendar_date(day), "month")


def minute_of_day(ts: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + F.minute(ts)


def second_of_day(ts: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return minute_of_day(ts) * 60 + second(ts)


def format_time_of_day(ts: Column) -> Column:
    """Format the time of day as HH:mm:ss."""
    return substring(ts.cast("string"), 12, 8)


def is_within_hours(ts: Column, open_minute: int, close_minute: int) -> Column:
    """Check whether the time of day is strictly between ``open_minute`` and ``close_minute``."""
    since_midnight = ts - to_calendar_date(ts)
    one_minute = expr("INTERVAL 1 MINUTE")
    return (since_midnight > one_minute * open_minute) & (
        since_midnight < one_minute * close_minute
    )


def is_weekday(day: Column) -> Column:
    """Return 1 for Monday to Friday, otherwise 0."""
    return (weekday(day) < 5).cast("int")


def midnight_epoch(ts: Column) -> Column:
    """Return the start of the day as seconds since 1970-01-01."""
    return unix_date(to_calendar_date(ts)).cast("long") * SECONDS_PER_DAY


def from_epoch(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 to a ``timestamp_ntz``."""
    return add_seconds(lit("1970-01-01").cast("timestamp_ntz"), seconds)


def to_local_time(instant: Column, time_zone: str) -> Column:
    """Convert an instant to local time in ``time_zone``."""
    elapsed = unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
    return convert_timezone(lit("UTC"), lit(time_zone), from_epoch(lit(0)) + elapsed)


def to_instant(local_ts: Column, time_zone: str) -> Column:
    """Convert a whole-second local timestamp in ``time_zone`` to an instant."""
    utc_ts = convert_timezone(lit(time_zone), lit("UTC"), local_ts)
    return timestamp_seconds((utc_ts - from_epoch(lit(0))).cast("long"))


def cyclic_encode(
    name: str, position: Column, period: int, digits: int | None = None
) -> dict[str, Column]:
    """Encode a position in a cycle as the columns ``<name>_sin`` and ``<name>_cos``."""
    angle = 2 * math.pi * position / period
    encoded = {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    if digits is None:
        return encoded
    return {column: round_half_even(value, digits) for column, value in encoded.items()}


def cyclic_decode(sine: Column, cosine: Column, period: int) -> Column:
    """Decode a sine/cosine pair to a position in ``[0, period)``."""
    return pmod(atan2(sine, cosine) / (2 * math.pi) * period, lit(period))


def encode_day_of_week(day: Column, digits: int | None = None) -> dict[str, Column]:
    """Encode the day of week as ``day_sin`` and ``day_cos``, with Monday at angle 0."""
    return cyclic_encode("day", weekday(day), 7, digits)


def encode_time_of_day(minute: Column, digits: int | None = None) -> dict[str, Column]:
    """Encode the minute of day as ``time_sin`` and ``time_cos``, with midnight at angle 0."""
    return cyclic_encode("time", minute, MINUTES_PER_DAY, digits)
