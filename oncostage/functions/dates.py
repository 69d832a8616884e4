"""Date parsing for untrusted text. Invalid dates in a column yield null instead of raising."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, when

from oncostage.errors import InputError

# Sentinel `date_key` for undated reports. It sorts after every valid date.
UNDATED_KEY = "99999999"

_TODAY_ALIASES = {"today", "now", "current_date"}

DateBound = date | int | str


def parse_compact_date(text: Column | str) -> Column:
    """Parse a strict YYYYMMDD string as a date, returning null if it is invalid."""
    digits = regexp_substr(text, lit(r"\A(?!0000)[0-9]{8}\z"))
    return regexp_replace(digits, "(.{4})(..)(..)", "$1-$2-$3").try_cast("date")


def format_date_key(date_key: Column) -> Column:
    """Format a report's `date_key` for display, using the string `null` for undated reports."""
    return when(date_key == UNDATED_KEY, "null").otherwise(date_key)


def wall_clock(moment: date | datetime) -> Column:
    """Return `moment` as a `timestamp_ntz`, ignoring the session time zone. Aware datetimes are converted to UTC."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def resolve_start_date(bound: DateBound) -> date:
    """Resolve a date, a year or `today` to a start date. A year resolves to January 1."""
    return _resolve_date_bound(bound, month=1, day=1)


def resolve_end_date(bound: DateBound) -> date:
    """Resolve a date, a year or `today` to an end date. A year resolves to December 31."""
    return _resolve_date_bound(bound, month=12, day=31)


def _resolve_date_bound(bound: DateBound, month: int, day: int) -> date:
    token = str(bound).strip().lower()
    if token in _TODAY_ALIASES:
        return date.today()
    try:
        return (
            date(int(token), month, day)
            if len(token) == 4
            else datetime.fromisoformat(token).date()
        )
    except ValueError:
        raise InputError(f"{bound!r} is not a date, a year or 'today'") from None
