"""Date parsing and arithmetic, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    length,
    lit,
    make_dt_interval,
    regexp_replace,
    timestamp_add,
    to_date,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

# Patterns for dates such as '2 Jan 2024', '31/01/24' and '2024-01-31T09:30'.
EXTRA_DATE_FORMATS = ("d MMM yyyy", "d/M/yy", "yyyy-MM-dd'T'HH:mm")

_MAX_DATE_LENGTH = 64
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_PATTERN = r"(\d\d?)([/.-])(\d\d?)\2((?!0000)\d{4})"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    For example, 23:00 to 01:00 the next day gives 0, and the reverse gives -1.
    """
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    whole_days = interval.cast("interval day")
    return whole_days.cast("int") - (interval < whole_days).cast("int")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def descending_time_key(timestamp: Column) -> Column:
    """Return a descending sort key for ``timestamp``, so the latest row sorts first in a struct."""
    return timestamp_ntz_literal(date(1970, 1, 1)) - timestamp


def parse_sheet_date(text: Column, styles: Sequence[str] = ()) -> Column:
    """Parse ``2025-01-31``, or day-first ``31/1/2025`` with '/', '-' or '.'; null if invalid.

    ``HH:mm`` or ``HH:mm:ss`` may follow. Each value is parsed independently, so a column can mix
    formats. ``styles`` are additional Spark datetime patterns to try, in order.
    """
    text = trim(text)
    time_pattern = r"(?: \d\d:\d\d(?::\d\d)?)?\z"
    iso_text = when(text.rlike(rf"\A{_ISO_DATE_PATTERN}{time_pattern}"), text).when(
        text.rlike(rf"\A{_DAY_FIRST_PATTERN}{time_pattern}"),
        regexp_replace(text, rf"\A{_DAY_FIRST_PATTERN}", "$4-$3-$1"),
    )
    return coalesce(
        iso_text.try_cast("timestamp_ntz"),
        *(_parse_with_format(text, fmt) for fmt in styles),
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    # Parse as UTC to avoid the session time zone. Failed parses are slow, so pre-filter the input.
    parsed = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    may_be_date = (length(text) <= _MAX_DATE_LENGTH) & text.rlike(r"\d")
    epoch_micros = unix_micros(when(may_be_date, parsed))
    return timestamp_add(
        "MICROSECOND", epoch_micros, timestamp_ntz_literal(date(1970, 1, 1))
    )


def parse_feed_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd`` as midnight; null if invalid."""
    text = trim(text)
    is_well_formed = text.rlike(rf"\A{_ISO_DATE_PATTERN}(?: \d\d:\d\d:\d\d)?\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_feed_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``; null if invalid."""
    text = trim(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))
