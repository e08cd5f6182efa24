"""Column expressions for dates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from stafflake.days import DateLike, to_iso_date

DAYS_PER_YEAR = 365


def date_or_today(day: DateLike | Column | None) -> Column:
    """Convert ``day`` to a date column. ``None`` means the current date at query execution."""
    if day is None:
        return F.current_date()
    return (day if isinstance(day, Column) else F.lit(to_iso_date(day))).cast("date")


def days_since(
    start_date: Column | str, as_of: DateLike | Column | None = None
) -> Column:
    """Return the days from ``start_date`` to ``as_of``; negative if ``start_date`` is later."""
    return F.datediff(date_or_today(as_of), start_date)


def month_number(day: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with a given ``month_number``."""
    return F.add_months(date_or_today("2000-01-01"), month_index - 2000 * 12)


def quarter_number(day: Column) -> Column:
    """Return a quarter index that is consecutive across years."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_end(quarter_index: Column) -> Column:
    """Return the last day of the quarter with a given ``quarter_number``."""
    return F.last_day(month_start(quarter_index * 3 + 2))


def is_in_days(column: str, days: Collection[DateLike | None]) -> Column:
    """Build a null-safe IN predicate on a date column that supports partition pruning."""
    in_list = ", ".join(f"'{to_iso_date(day)}'" for day in days if day is not None)
    matches = (
        F.expr(f"CAST(`{column}` AS STRING) IN ({in_list})")
        if in_list
        else F.lit(False)
    )
    return matches | F.isnull(column) if None in days else matches & F.isnotnull(column)
