"""Boundary and invalid-input tests for parsers, date helpers and business rules."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stafflake import days
from stafflake.frames import create_small_df
from stafflake.functions import dates, metrics
from stafflake.functions.parsing import parse_date, to_int, to_long
from stafflake.functions.text import spelling_key
from stafflake.schemas import DATE, INT, TEXT, record
from stafflake.session import scoped_settings


def apply_column_function(spark, function, inputs, data_type=TEXT):
    df = create_small_df(spark, [(value,) for value in inputs], record(value=data_type))
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_ansi_mode")
def test_to_int_truncates_numbers_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        **{
            "34": 34,
            "034": 34,
            " 34\t": 34,
            "\v34\f": 34,
            "+34.": 34,
            "34.9": 34,
            "-34.9": -34,
        },
        **{
            ".9": 0,
            "3.45e1": 34,
            "345E-1": 34,
            "0e99999999999": 0,
            "1e-99999999999": 0,
        },
        **{"0." + "9" * 60: 0, "2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)},
    }
    invalid = [
        "2147483648",
        "1e10",
        "1e99999999999",
        "",
        ".",
        "-",
        "1e",
        "e1",
        "1 2",
        "34,5",
        "1d",
    ]
    invalid += [
        "NaN",
        "Infinity",
        "0x10",
        "\xa034",
        "\x0034",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid)
    assert apply_column_function(spark, to_int, expected) == expected


def test_to_long_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    texts = [
        str(2**63 - 1),
        str(2**63),
        f"{-(2**63)}.5",
        "9007199254740993.0",
        "9.3e18",
    ]
    for _ in range(500):
        whole, fraction = (rng.randrange(10 ** rng.randrange(1, 22)) for _ in range(2))
        texts.append(
            f"{rng.choice('+-')}0{whole}.{fraction:04}e{rng.randrange(-22, 22)}"
        )
    exact = {text: int(Decimal(text)) for text in texts}
    expected = {text: n if -(2**63) <= n < 2**63 else None for text, n in exact.items()}
    assert apply_column_function(spark, to_long, texts) == expected


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2021-3-1",
        "2021-03",
        " 2021-03-01",
        "2021-03-01\n",
    ]
    invalid += ["2021-03-01T00:00:00", "16/03/2021", "", None]
    expected = {text: date.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert apply_column_function(spark, parse_date, expected) == expected


def test_parse_date_supports_custom_format(spark):
    expected = {"16/03/2021": date(2021, 3, 16), "sem data": None}
    assert (
        apply_column_function(
            spark, lambda text: parse_date(text, "dd/MM/yyyy"), expected
        )
        == expected
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_login_estimate_rounds_half_away_from_zero(spark):
    expected = {24: 200, 25: 300, 45: 500, -4: 0, -15: -200, None: None}
    expected |= {214748364: 2147483600, 214748365: None, 2**31 - 1: None}
    assert (
        apply_column_function(spark, metrics.login_estimate, expected, INT) == expected
    )


def test_years_in_role_defaults_to_current_date(spark):
    years = metrics.years_in_role(F.date_sub(F.current_date(), 730))
    assert spark.range(1).select(years).first()[0] == 2


def test_spelling_key_normalises_only_accents_case_and_spacing(spark):
    expected = {
        " TÉCNICO\xa0\t de Loja ": "tecnico de loja",
        "Te\N{COMBINING ACUTE ACCENT}cnico": "tecnico",
        "Ø\nº": "ø\nº",
        None: None,
    }
    assert apply_column_function(spark, spelling_key, expected) == expected


@pytest.mark.parametrize(
    "listed", [[], ["2025-01-01"], [None], [date(2025, 1, 1), None]]
)
def test_is_in_days_is_null_safe(spark, listed):
    input_dates = [date(2025, 1, 1), date(2025, 1, 2), None]
    target_dates = {day and days.as_date(day) for day in listed}
    matches = apply_column_function(
        spark, lambda _: dates.is_in_days("value", listed), input_dates, DATE
    )
    assert matches == {day: day in target_dates for day in input_dates}


def test_run_dates_are_validated_and_normalised():
    assert (
        days.to_iso_date("2025-9-4")
        == days.to_iso_date(datetime(2025, 9, 4, 23))
        == "2025-09-04"
    )
    assert days.as_date() == date.today()
    for text in ("2025-02-30", "24/09/2025", "", "2025-09-24/../x"):
        with pytest.raises(ValueError, match="not a real date"):
            days.as_date(text)


def test_date_arithmetic_handles_leap_days_and_quarter_ends():
    assert days.subtract_years("2024-02-29", 1) == date(2023, 2, 28)
    assert days.last_quarter_end("2025-09-29") == date(2025, 6, 30)
    assert days.last_quarter_end("2025-12-31") == date(2025, 12, 31)
