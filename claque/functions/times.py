"""Wall-clock timestamp functions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from claque.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMERIC_TIMESTAMP_PATTERN = rf"\A({_YEAR_PATTERN}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}(?:\.\d{{1,6}})?)(?:[+-]\d\d:\d\d)?\z"
_TWITTER_TIMESTAMP_PATTERN = rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_MONTHS)}) \d\d {_TIME_OF_DAY_PATTERN} [+-]\d{{4}} {_YEAR_PATTERN}\z"
# Maps each extra format name to a regex and a replacement that normalizes it to the numeric format.
ISO, SPREADSHEET = "iso", "spreadsheet"
_EXTRA_TIME_FORMATS = {
    ISO: (
        rf"\A({_YEAR_PATTERN}-\d\d-\d\d)T({_TIME_OF_DAY_PATTERN}(?:\.\d{{1,6}})?)(?:Z|[+-]\d\d:\d\d)?\z",
        "$1 $2",
    ),
    SPREADSHEET: (
        r"\A(\d\d)/(\d\d)/(\d\d) ([01]?\d|2[0-3])\.([0-5]\d)\z",
        "20$3-$2-$1 $4:$5:00",
    ),
}


def try_parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a wall-clock timestamp, returning null for unrecognized formats and invalid dates.

    Accepts ``Wed Mar 06 23:05:09 +0700 2024`` and ``2024-03-06 23:05:09[.ffffff][+07:00]``.
    The weekday and UTC offset are ignored. ``formats`` are tried as fallbacks: ``iso`` for
    ``2024-03-06T23:05:09[.ffffff][Z|+07:00]``, ``spreadsheet`` for ``26/03/24 9.41``, or any Spark
    datetime pattern.
    """
    month = F.find_in_set(F.substring(text, 5, 3), F.lit(",".join(_MONTHS))).cast(
        "string"
    )
    normalized = F.concat_ws(
        "-", F.substring(text, 27, 4), month, F.substring(text, 9, 11)
    )
    timestamp = (
        F.when(text.rlike(_TWITTER_TIMESTAMP_PATTERN), normalized)
        .when(
            text.rlike(_NUMERIC_TIMESTAMP_PATTERN),
            F.regexp_extract(text, _NUMERIC_TIMESTAMP_PATTERN, 1),
        )
        .try_cast("timestamp_ntz")
    )
    return F.coalesce(
        timestamp, *(_try_parse_timestamp(text, pattern) for pattern in formats)
    )


def time_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to wall-clock microseconds since the Unix epoch.

    Uses subtraction because ``unix_micros`` and ``timestamp_diff`` apply the session time zone,
    which shifts timestamps that fall in a daylight saving time gap.
    """
    elapsed = (F.col(ts) if isinstance(ts, str) else ts) - time_literal(
        datetime(1970, 1, 1)
    )
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))


def time_bucket(ts: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor_div(to_epoch_micros(ts), width_micros)


def is_night(hour: Column) -> Column:
    """Return whether the hour of day is before 06:00."""
    return hour < 6


def _try_parse_timestamp(text: Column, pattern: str) -> Column:
    if pattern in _EXTRA_TIME_FORMATS:
        regex, replacement = _EXTRA_TIME_FORMATS[pattern]
        normalized = F.when(
            text.rlike(regex), F.regexp_replace(text, regex, replacement)
        )
        return normalized.try_cast("timestamp_ntz")
    # ``try_to_timestamp`` applies the session time zone, so use it only for validation.
    is_valid = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.to_timestamp_ntz(F.when(is_valid, text), F.lit(pattern))
