"""UTC helpers. Jobs take a run timestamp instead of reading the system clock, so runs are reproducible."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_utc_date(moment: datetime, days_back: int = 0) -> date:
    """Return the UTC date of ``moment`` minus ``days_back`` days."""
    return utc(moment).date() - timedelta(days=days_back)


def start_of_utc_day(moment: datetime, days_back: int = 0) -> datetime:
    """Return midnight on the UTC date of ``moment`` minus ``days_back`` days."""
    return datetime.combine(to_utc_date(moment, days_back), time.min, UTC)
