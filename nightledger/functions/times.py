"""Timestamp constants and SQL helpers. All timestamps are ``timestamp_ntz`` (no time zone)."""

from collections.abc import Mapping
from datetime import datetime, timedelta

# Sentinel values for an unbounded start and end in histories and watermarks.
MIN_TIMESTAMP = datetime(1900, 1, 1)
MAX_TIMESTAMP = datetime(2999, 12, 31)


def timestamp(moment: datetime | None) -> str:
    """Return a SQL literal for a naive datetime."""
    if moment is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    if moment.tzinfo is not None:
        raise ValueError(f"warehouse times carry no time zone, got {moment}")
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def time_by_feed(feed_times: Mapping[str, datetime | None]) -> str:
    """Return SQL that looks up a row's ``feed`` in ``feed_times``; null for any other feed."""
    cases = " ".join(
        f"WHEN '{feed}' THEN {timestamp(time)}" for feed, time in feed_times.items()
    )
    return f"CASE feed {cases} END" if feed_times else timestamp(None)


def interval(duration: timedelta) -> str:
    """Return a SQL interval literal for ``duration``."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def month_of(time_expr: str) -> str:
    """Return SQL for a timestamp's month as a ``yyyyMM`` integer; 0 for null."""
    return f"coalesce(year({time_expr}) * 100 + month({time_expr}), 0)"


def day_of(time_expr: str) -> str:
    """Return SQL for a timestamp's date as a ``yyyyMMdd`` integer; 0 for null."""
    return f"coalesce((year({time_expr}) * 100 + month({time_expr})) * 100 + day({time_expr}), 0)"


def month_number(moment: datetime) -> int:
    """Return the month of ``moment`` as a ``yyyyMM`` integer, matching :func:`month_of`."""
    return moment.year * 100 + moment.month


def months_from(moment: datetime) -> range:
    """Return a range covering the ``yyyyMM`` values from the month of ``moment`` onwards."""
    return range(month_number(moment), 10**6)


def days_from(moment: datetime) -> range:
    """Return a range covering the ``yyyyMMdd`` values from the day of ``moment`` onwards."""
    return range(month_number(moment) * 100 + moment.day, 10**8)


def time_bucket(time_expr: str, width_seconds: int | str) -> str:
    """Return SQL for the index of the fixed-width time bucket containing ``time_expr``."""
    return (
        f"(CAST({time_expr} - {timestamp(datetime.min)} AS BIGINT) DIV {width_seconds})"
    )


def time_bucket_start(moment: datetime, width: timedelta) -> datetime:
    """Return the start of the bucket containing ``moment``, aligned with :func:`time_bucket`."""
    return moment - (moment - datetime.min) % width
