"""Parsing and calendar helpers for run dates and reporting dates."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, timedelta

DateLike = date | str


def as_date(day: DateLike | None = None) -> date:
    """Convert a date, datetime or ``YYYY-MM-DD`` string to a date. ``None`` means today."""
    if day is None:
        return date.today()
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    try:
        return datetime.strptime(day, "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(f"{day!r} is not a real date written YYYY-MM-DD") from None


def to_iso_date(day: DateLike | None = None) -> str:
    """Validate a date and return it as ``YYYY-MM-DD``, the storage format for ingestion dates."""
    return as_date(day).isoformat()


def subtract_years(day: DateLike, years: int) -> date:
    """Subtract calendar years, clamping 29 February to the 28th in non-leap years."""
    day = as_date(day)
    year = day.year - years
    return day.replace(year=year, day=min(day.day, monthrange(year, day.month)[1]))


def last_quarter_end(day: DateLike) -> date:
    """Return the most recent calendar quarter end on or before ``day``."""
    next_day = as_date(day) + timedelta(days=1)
    return date(next_day.year, (next_day.month - 1) // 3 * 3 + 1, 1) - timedelta(days=1)


def spanning_date_range(days: Iterable[DateLike]) -> list[date]:
    """Return every date from the earliest to the latest of ``days``, inclusive."""
    ordinals = [as_date(day).toordinal() for day in days]
    ordinal_range = range(min(ordinals), max(ordinals) + 1) if ordinals else ()
    return [date.fromordinal(ordinal) for ordinal in ordinal_range]
