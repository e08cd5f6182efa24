"""Clean bronze snapshots into silver: current employees and deduplicated career events."""

from collections.abc import Collection

from stafflake.days import DateLike, as_date
from stafflake.lake import Lake
from stafflake.plans.silver import clean_employees, clean_movements, normalise_movements
from stafflake.session import small_splits


def replace_employees(lake: Lake, day: DateLike) -> int:
    """Replace silver employees with a cleaned bronze snapshot; return the new version number."""
    with small_splits(lake.spark):
        return lake.silver_employees.replace(clean_employees(lake.raw_employees(day)))


def append_movements(lake: Lake, day: DateLike, only_new: bool = True) -> None:
    """Append the events from one bronze snapshot to silver.

    The feed resends its full history, so by default only new events are appended. With
    ``only_new=False`` all events are appended, and every run inflates the movement counts in gold.
    """
    raw_df = lake.raw_movements(day)
    if only_new:
        lake.silver_movements.append_new(normalise_movements(raw_df))
    else:
        lake.silver_movements.append(clean_movements(raw_df))


def refresh_silver(lake: Lake, day: DateLike, only_new: bool = True) -> None:
    """Refresh both silver tables from bronze, employees first; fail if ``day`` is missing."""
    if day is None:
        raise ValueError("a run date is required")
    replace_employees(lake, day)
    append_movements(lake, day, only_new)


def catch_up_silver(lake: Lake, days: Collection[DateLike]) -> None:
    """Load several days into silver in one pass, equivalent to refreshing each day in order."""
    last_day = sorted(map(as_date, days))[-1:]
    with small_splits(lake.spark):
        lake.silver_employees.replace(clean_employees(lake.raw_employees_on(last_day)))
    lake.silver_movements.append_new(normalise_movements(lake.raw_movements_on(days)))
