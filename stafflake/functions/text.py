"""Column expressions for names and labels."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"
_WHITESPACE_PATTERN = r"[ \t\x{00A0}]+"


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces; null input returns null."""
    return F.trim(text) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def spelling_key(text: Column) -> Column:
    """Build a matching key by stripping accents, lowercasing and collapsing whitespace.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    values rather than to every row.
    """

    @F.pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
        )

    unaccented = F.regexp_replace(normalize_nfd(text), _COMBINING_MARKS, "")
    return F.trim(F.regexp_replace(F.lower(unaccented), _WHITESPACE_PATTERN, " "))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
