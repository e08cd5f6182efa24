"""String parsers that return null on invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
# Capture groups: sign, integer part, fractional part, exponent.
_ANY_NUMBER = (
    r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
_MAX_INT64_DIGITS = 19

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _truncate_to_integer(text: Column) -> Column:
    """Truncate toward zero using string operations to avoid floating-point precision loss."""
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _ANY_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fractional_part), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    width = F.length(digits) - F.length(fractional_part) + shift
    # Cap the width: one digit beyond int64 is enough for the final cast to overflow to null.
    capped_width = F.greatest(
        F.lit(0), F.least(width, F.lit(_MAX_INT64_DIGITS + 1))
    ).cast("int")
    truncated = F.concat(sign, F.lit("0"), F.rpad(digits, capped_width, "0"))
    return F.when(text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1)).when(
        text.rlike(_ANY_NUMBER), truncated
    )


def to_int(value: Column) -> Column:
    """Parse a decimal as int32, truncating toward zero; null on invalid input or overflow.

    Accepts a sign, a decimal point, an exponent and surrounding ASCII whitespace.
    """
    return _truncate_to_integer(value.cast("string")).try_cast("int")


def to_long(value: Column) -> Column:
    """Parse a decimal as int64, using the same rules as ``to_int``."""
    return _truncate_to_integer(value.cast("string")).try_cast("bigint")


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date using ``pattern`` (default: strict ``yyyy-MM-dd``); null on invalid input."""
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
