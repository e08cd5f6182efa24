"""Test career reports for four synthetic employees against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stafflake.labels import HIRE, PROMOTION, TERMINATION, TRANSFER
from stafflake.plans import careers, exits, mobility, retention, risk
from stafflake.plans.silver import clean_employees, clean_movements
from stafflake.queries import careers as queries
from tests.support import row_multiset, employee, event, make_export_df, make_feed_df

AS_OF = "2025-09-24"


@pytest.fixture
def employees(spark):
    ages = {1: "25", 2: "55", 3: "25", 4: "55"}
    return clean_employees(
        make_export_df(spark, *(employee(n, age=age) for n, age in ages.items()))
    )


@pytest.fixture
def movements(spark):
    """Employee 1 is transferred and promoted, 2 is rehired, 3 is terminated, and 4 is serving notice."""
    raw_df = make_feed_df(
        spark,
        *(
            event(employee_id, HIRE, "2020-01-01", cargo="Dev", area="Ops")
            for employee_id in (1, 2, 3, 4)
        ),
        event(1, TRANSFER, "2020-05-01", area_anterior="Ops", nova_area="Sede"),
        event(1, PROMOTION, "2025-01-10", cargo_anterior="Dev", novo_cargo="Lead"),
        event(2, TERMINATION, "2020-06-01", motivo="Pedido"),
        event(2, HIRE, "2020-07-01", cargo="Dev", area="Sede"),
        event(3, TERMINATION, "2020-06-30", motivo=" Pedido"),
        event(4, TERMINATION, "2025-10-01"),
    )
    return clean_movements(raw_df)


def test_spells_end_on_past_termination_and_start_on_rehire(employees, movements):
    spells_df = careers.employment_spells(employees, movements, AS_OF)
    assert sorted(
        row_multiset(spells_df.filter("id IN (2, 4)"), "id", "spell_no", "end_date")
    ) == [
        (2, 1, date(2020, 6, 1)),
        (2, 2, None),
        (4, 1, None),
    ]


def test_position_history_forward_fills_missing_attributes(movements):
    assert sorted(
        row_multiset(careers.position_history(movements, AS_OF).filter("id = 1"))
    ) == [
        (1, date(2020, 1, 1), date(2020, 5, 1), "Dev", "Ops"),
        (1, date(2020, 5, 1), date(2025, 1, 10), "Dev", "Sede"),
        (1, date(2025, 1, 10), None, "Lead", "Sede"),
    ]


def test_headcount_bridge_distinguishes_transfer_from_exit_and_rehire(
    employees, movements
):
    bridge_df = retention.headcount_bridge(
        careers.career_timeline_with_department(employees, movements, AS_OF)
    )
    assert sorted(row_multiset(bridge_df)) == [
        ("Ops", date(2020, 1, 1), 0, 4, 0, 0, 0, 0, 4),
        ("Ops", date(2020, 4, 1), 4, 0, 0, 1, 2, 0, 1),
        ("Sede", date(2020, 4, 1), 0, 0, 1, 0, 0, 0, 1),
        ("Sede", date(2020, 7, 1), 1, 1, 0, 0, 0, 0, 2),
    ]


def test_headcount_bridge_hires_and_exits_reconcile_with_spells(spark, odd_dir):
    bridge_totals_df = queries.headcount_bridge(spark, odd_dir).agg(
        F.sum("hires"), F.sum("exits")
    )
    spell_totals_df = queries.employment_spells(spark, odd_dir).agg(
        F.count("*"), F.count("end_date")
    )
    assert row_multiset(bridge_totals_df) == row_multiset(spell_totals_df)


def test_headcount_bridge_closing_matches_quarter_end_headcount(spark, odd_dir):
    bridge_df = queries.headcount_bridge(spark, odd_dir).filter(
        "closing > 0 AND quarter_start BETWEEN '2017-01-01' AND '2025-04-01'"
    )
    closing_headcounts = row_multiset(
        bridge_df, F.last_day(F.add_months("quarter_start", 2)), "area", "closing"
    )
    reported_df = queries.department_headcount_history(spark, odd_dir)
    assert closing_headcounts
    assert closing_headcounts <= row_multiset(
        reported_df, "quarter_end", "area", "headcount"
    )


def test_rehire_rates_include_exits_without_rehire(employees, movements):
    rates_df = exits.rehire_rates(careers.career_breaks(employees, movements, AS_OF))
    assert row_multiset(rates_df) == {("Pedido", 2, 1, 0.5, 30.0): 1}


def test_corrected_risk_accounts_for_hires_rehires_and_future_terminations(
    employees, movements
):
    risk_df = risk.corrected_risk(employees, movements, AS_OF)
    assert sorted(row_multiset(risk_df, "id", "risco_saida", "corrected_risk")) == [
        (1, "Baixo", "Baixo"),
        (2, "N/A (Desligado)", "Alto"),
        (3, "N/A (Desligado)", "N/A (Desligado)"),
        (4, "N/A (Desligado)", "Alto"),
    ]


def test_internal_fill_rate_attributes_openings_to_destination_role(movements):
    assert sorted(row_multiset(mobility.internal_fill_rate(movements, AS_OF))) == [
        (2020, "Dev", 5, 0, 0.0),
        (2025, "Lead", 0, 1, 1.0),
    ]


def test_promotion_rates_compare_age_bands_within_department(employees, movements):
    assert sorted(
        row_multiset(mobility.promotion_rates_by_age(employees, movements, AS_OF))
    ) == [("Ops", "under 30", 1, 1, 1.0, 1.0)]
    no_terminations_df = movements.filter(F.col("tipo_movimentacao") != TERMINATION)
    assert sorted(
        row_multiset(
            mobility.promotion_rates_by_age(employees, no_terminations_df, AS_OF)
        )
    ) == [
        ("Ops", "50+", 2, 0, 0.0, 0.0),
        ("Ops", "under 30", 2, 1, 0.5, 2.0),
    ]
