"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts
timestamps that fall into a daylight-saving gap. These expressions avoid that conversion. Each takes a column name.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr

DateTimeLike = date | datetime | str

# Patterns for the date in a file name and the capture timestamp in a quote file name.
_DAY_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = _DAY_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert a datetime, a date (at midnight) or an ISO string to a naive datetime. Rejects timezone-aware values."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return value


def wall_clock(value: DateTimeLike) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(value).isoformat(' ')}'")


def to_day(column: str) -> Column:
    """Cast to a date, aliased as ``day``."""
    return expr(f"CAST(`{column}` AS DATE) AS day")


def format_day(column: str) -> Column:
    """Format the date as ``YYYY-MM-DD``."""
    return expr(f"CAST(CAST(`{column}` AS DATE) AS STRING)")


def truncate_to_month(column: str) -> Column:
    """Truncate to the first day of the month, aliased as ``month``."""
    return expr(f"trunc(CAST(`{column}` AS DATE), 'month') AS month")


def month_index(column: str) -> Column:
    """Return an integer month index that is consecutive across years."""
    date_expr = f"CAST(`{column}` AS DATE)"
    return expr(f"12 * year({date_expr}) + month({date_expr})")


def format_month(column: str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return expr(f"left(CAST(CAST(`{column}` AS DATE) AS STRING), 7)")


def hour_start(column: str) -> Column:
    """Truncate to the start of the hour."""
    return expr(
        f"CAST(CAST(`{column}` AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(`{column}`))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact interval from ``start`` to ``end``, in decimal seconds."""
    return expr(f"CAST(`{end}` - `{start}` AS DECIMAL(18, 6))")


def parse_file_timestamp(path: str) -> Column:
    """Parse the first ``YYYY-MM-DD HH:MM:SS.f`` in the path's basename; null if missing or invalid."""
    return _parse_file_datetime(path, _TIME_PATTERN)


def parse_file_date(path: str) -> Column:
    """Parse the first ``YYYY-MM-DD`` in the path's basename as a midnight timestamp; null if missing or invalid."""
    return _parse_file_datetime(path, _DAY_PATTERN)


def _parse_file_datetime(path: str, pattern: str) -> Column:
    timestamp_expr = f"try_cast(regexp_substr(substring_index(`{path}`, '/', -1), r'{pattern}') AS TIMESTAMP_NTZ)"
    return expr(f"CASE WHEN year({timestamp_expr}) > 0 THEN {timestamp_expr} END")
