"""Wall-clock timestamps and calendar periods, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    regexp_replace,
    struct,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
)

from gatetally.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_START_OF_CALENDAR = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_MONTH_FIRST_TIME = r"^(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)\z"


def coerce_timestamp(value: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse ``value`` as a ``timestamp_ntz``, returning null if it is invalid.

    Accepts valid dates and times that exactly match ``yyyy-MM-dd HH:mm:ss`` (or with a ``T`` separator),
    ``yyyy-MM-dd`` or ``MM/dd/yyyy HH:mm``. ``formats`` lists fallback Spark datetime patterns to try after those.
    """
    text = as_column(value).cast("string")
    iso = when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_MONTH_FIRST_TIME),
        regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00"),
    )
    matches = [try_to_timestamp(text, lit(pattern)).isNotNull() for pattern in formats]
    return coalesce(
        iso.try_cast("timestamp_ntz"),
        *[
            when(is_match, to_timestamp_ntz(text, lit(pattern)))
            for is_match, pattern in zip(matches, formats)
        ],
    )


def day_literal(day: date | None) -> Column:
    """Build a nullable date literal. Casts from a string because ``lit`` rejects years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before ``time``."""
    return trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the first day of its month."""
    return trunc(day_of(time), "month")


def seconds(count: int) -> Column:
    """Build an interval of ``count`` seconds for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {int(count)} SECONDS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def to_calendar_seconds(time: ColumnOrName) -> Column:
    """Convert ``time`` to exact decimal seconds since 0001-01-01."""
    return (as_column(time) - expr(_START_OF_CALENDAR)).cast("decimal(18,6)")


def time_bucket(time: ColumnOrName, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``. Indices increase with time."""
    return floor(seconds_between(expr(_START_OF_CALENDAR), time) / width_seconds)


def arrival_order() -> Column:
    """Build a sort key that orders a feed's rows by arrival time, breaking ties by file position."""
    return struct("received_at", "row_no")
