"""Business rules for the derived columns of the employee fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stafflake import labels
from stafflake.days import DateLike
from stafflake.functions.dates import DAYS_PER_YEAR, days_since

# Attrition risk thresholds for active employees, in years without a movement.
HIGH_RISK_YEARS = 3
MEDIUM_RISK_YEARS = 2

# Plausible employee age range, inclusive.
MIN_AGE = 14
MAX_AGE = 100


def last_movement_or_hire(last_event_date: Column, hire_date: Column) -> Column:
    """Return the latest event date, falling back to the hire date."""
    return F.coalesce(last_event_date, hire_date)


def login_estimate(age: Column) -> Column:
    """Estimate logins as 100 per decade of age, to the nearest decade; null on int32 overflow."""
    return (F.round(age.cast("bigint"), -1) * 10).try_cast("int")


def employment_status(is_terminated: Column) -> Column:
    """Map a termination flag to a status label, treating null as active."""
    return F.when(is_terminated, labels.TERMINATED).otherwise(labels.ACTIVE)


def years_in_role(start_date: Column, as_of: DateLike | Column | None = None) -> Column:
    """Return the time from ``start_date`` to ``as_of`` (default: today) in 365-day years."""
    return days_since(start_date, as_of) / DAYS_PER_YEAR


def stagnation_risk(
    years: Column,
    movement_count: Column,
    high_risk_years: Column | int = HIGH_RISK_YEARS,
    medium_risk_years: Column | int = MEDIUM_RISK_YEARS,
) -> Column:
    """Classify an active employee by years in role and event count; null years mean low risk."""
    is_high_risk = (movement_count == 0) & (years > high_risk_years)
    is_medium_risk = (movement_count <= 1) & (years > medium_risk_years)
    return (
        F.when(is_high_risk, labels.HIGH_RISK)
        .when(is_medium_risk, labels.MEDIUM_RISK)
        .otherwise(labels.LOW_RISK)
    )


def attrition_risk(status: Column, years: Column, movement_count: Column) -> Column:
    """Classify attrition risk, returning ``NO_RISK`` for terminated employees."""
    risk = stagnation_risk(years, movement_count)
    return F.when(status == labels.TERMINATED, labels.NO_RISK).otherwise(risk)


def is_plausible_age(age: Column) -> Column:
    """Check whether an age is between ``MIN_AGE`` and ``MAX_AGE``; null input returns null."""
    return age.between(MIN_AGE, MAX_AGE)


def age_band(age: Column) -> Column:
    """Bucket an age into its reporting band."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 30, "under 30")
        .when(age < 40, "30-39")
        .when(age < 50, "40-49")
        .otherwise("50+")
    )


def is_unknown(column: str) -> Column:
    """Check whether a cleaned ``cargo`` or ``area`` is empty or equals its default placeholder."""
    return F.col(column).isin("", labels.POSITION_DEFAULTS[column])
