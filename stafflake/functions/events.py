"""Column expressions for career events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stafflake.functions.text import trim_to_null
from stafflake.labels import EVENT_TYPES
from stafflake.schemas import EVENT_TYPE


def is_event_type(event_type: str) -> Column:
    """Check for an exact event type match. A null type evaluates to false rather than null."""
    return F.col(EVENT_TYPE).eqNullSafe(event_type)


def has_known_type() -> Column:
    """Check whether the event type exactly matches hire, promotion, transfer or termination."""
    return F.isnotnull(EVENT_TYPE) & F.col(EVENT_TYPE).isin(*EVENT_TYPES)


def get_detail(field_name: str) -> Column:
    """Return a trimmed field of ``detalhes``, or null if the value is missing or blank."""
    return trim_to_null(F.col(f"detalhes.{field_name}"))


def details_digest() -> Column:
    """Return a SHA-256 hash of the event details, to avoid comparing large payloads."""
    return F.unhex(F.sha2(F.to_json("detalhes"), 256))
