"""Date and timestamp expressions for the log.

Log timestamps have no time zone. ``date_format``, ``date_trunc`` and ``timestampdiff`` convert such
values through the session time zone, which shifts them around daylight saving transitions. This
module uses interval arithmetic and casts instead, which give the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = _DATE_PATTERN + " [0-9]{1,2}:[0-9]{2}:[0-9]{2}"

# Derive the keys yyyy-MM-dd, yyyyMMdd, yyyy-MM-dd_HH and yyyyMMddHHmm from a timestamp string.
_TIME_KEYS = {
    "date": "left({}, 10)",
    "date_key": "replace(left({}, 10), '-', '')",
    "hour": "replace(left({}, 13), ' ', '_')",
    "minute": "translate(left({}, 16), '- :', '')",
}


def parse_date(text: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    return expr(
        rf"if({text} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_timestamp(text: str) -> Column:
    """Strictly parse a valid date plus ``H:mm:ss`` or ``HH:mm:ss``; return null otherwise."""
    return expr(
        rf"if({text} RLIKE r'\A{_TIME_PATTERN}\z', try_cast({text} AS timestamp_ntz), NULL)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return expr(f"CAST(({end}) - ({start}) AS bigint)")


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(f"{_EPOCH} + ({seconds}) * INTERVAL 1 SECOND")


def time_bucket(seconds: str, width: int) -> Column:
    """Return the index of the ``width``-second tumbling window that contains ``seconds``."""
    return expr(f"floor(({seconds}) / {width})")


def epoch_seconds_to_date(seconds: str) -> Column:
    """Convert seconds since the Unix epoch to a date."""
    return expr(f"date_from_unix_date(CAST(floor(({seconds}) / {DAY}) AS int))")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + hour({timestamp}) * INTERVAL 1 HOUR")


def time_key(timestamp: str, grain: str) -> Column:
    """Format a timestamp as a ``date``, ``date_key``, ``hour`` or ``minute`` string key."""
    return expr(_TIME_KEYS[grain].format(f"CAST({timestamp} AS string)"))
