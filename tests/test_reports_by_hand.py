"""Report boundary tests on small synthetic datasets with manually calculated results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from stafflake import schemas
from stafflake.labels import HIRE, PROMOTION, TERMINATION, TRANSFER
from stafflake.queries import audits, careers, workforce
from tests.odd_tables import write_table
from tests.support import DAY_1, DAY_2, row_multiset, event

RUN_DAY = date(2025, 9, 24)


def days_ago(days):
    return str(RUN_DAY - timedelta(days=days))


def make_employee(employee_id, hire_date=None, area="Ops", role="Dev", age="30"):
    return (employee_id, "Ana", age, role, hire_date, area)


def make_employment_events(employee_id, start, end=None, **details):
    terminations = [event(employee_id, TERMINATION, end)] if end else []
    return [event(employee_id, HIRE, start, **details), *terminations]


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on a snapshot and an optional ``previous`` snapshot."""

    def run(query, employees=(), events=(), previous=None, **options):
        snapshots = {DAY_2: (employees, events)} | (
            {DAY_1: previous} if previous else {}
        )
        tables = {
            "bronze_colaboradores": (
                schemas.BRONZE_EMPLOYEES_NUMERIC_ID,
                make_employee(None),
            ),
            "bronze_movimentacoes": (schemas.BRONZE_MOVEMENTS, event(None)),
        }
        for index, (name, (schema, null_id_row)) in enumerate(tables.items()):
            rows = [
                (*row, day)
                for day, snapshot in snapshots.items()
                for row in (null_id_row, *snapshot[index])
            ]
            write_table(tmp_path / f"{name}.parquet", rows, schema)
        return query(spark, str(tmp_path), **options)

    return run


def test_turnover_includes_months_without_events_and_prior_history(report):
    events = [
        *make_employment_events(2, "2010-01-01", "2019-02-28"),
        *make_employment_events(3, "2020-01-31", "2020-01-31"),
        *make_employment_events(4, "2020-01-01", "2020-03-01"),
    ]
    result_df = report(
        careers.monthly_turnover, [make_employee(1, "2010-01-01")], events
    )
    assert sorted(
        row_multiset(
            result_df.filter("month_start BETWEEN '2020-01-01' AND '2020-03-01'")
        )
    ) == [
        (
            date(2020, 1, 1),
            2,
            1,
            2,
            pytest.approx(1 / 1.5),
            pytest.approx(2 / (13 / 12)),
        ),
        (date(2020, 2, 1), 0, 0, 2, 0, pytest.approx(1 / (14 / 12))),
        (
            date(2020, 3, 1),
            0,
            1,
            1,
            pytest.approx(1 / 1.5),
            pytest.approx(2 / (14 / 12)),
        ),
    ]


def test_retention_curve_counts_censored_employee_as_at_risk_on_last_day(report):
    events = [
        *make_employment_events(1, "2020-01-01", "2020-01-01", area="Ops"),
        *make_employment_events(2, "2020-01-01", "2020-01-11", area="Ops"),
        *make_employment_events(3, days_ago(10), area="Ops"),
        *make_employment_events(4, "2020-01-01", "2020-01-21", area="Ops"),
        *make_employment_events(5, "2020-01-01", "2020-01-06"),
    ]
    assert sorted(
        row_multiset(report(careers.retention_curve, [make_employee(5)], events))
    ) == [
        ("Não Informada", 5, 1, 1, 0),
        ("Ops", 0, 4, 1, 0.75),
        ("Ops", 10, 3, 1, pytest.approx(0.5)),
        ("Ops", 20, 1, 1, 0),
    ]


def test_employee_terminated_exactly_at_horizon_is_not_retained(report):
    events = [
        *make_employment_events(1, days_ago(90)),
        *make_employment_events(2, days_ago(89)),
        *make_employment_events(3, days_ago(100), days_ago(10)),
        *make_employment_events(4, days_ago(100), days_ago(9)),
    ]
    result_df = report(careers.hire_cohort_retention, events=events)
    assert row_multiset(result_df) == {(date(2025, 4, 1), 90, 3, 2, 2 / 3): 1}


def test_headcount_projection_applies_transition_rates_and_hires_each_year(report):
    events = [
        *(
            event(employee_id, HIRE, "2024-09-24", area="Ops")
            for employee_id in (1, 2, 3, 4)
        ),
        event(3, TRANSFER, "2025-01-01", nova_area="Sede"),
        event(4, TERMINATION, days_ago(0)),
        event(5, HIRE, "2024-09-25", area="Ops"),
    ]
    result_df = report(careers.headcount_projection, events=events, years=2)
    assert sorted(row_multiset(result_df)) == [
        *(("Ops", year, headcount) for year, headcount in enumerate([3, 2.5, 2.25])),
        *(("Sede", year, headcount) for year, headcount in enumerate([1, 1.75, 2.375])),
    ]


def test_career_patterns_overlap_and_order_same_day_events_by_type(report):
    events = [
        *(event(1, PROMOTION, f"2020-01-{day}") for day in ("01", "02", "04", "11")),
        event(1, PROMOTION, "2020-01-02", novo_cargo="Lead"),
        *(
            event(2, event_type, days_ago(0))
            for event_type in (TERMINATION, TRANSFER, HIRE, "Férias")
        ),
        event(2, HIRE, days_ago(-1)),
    ]
    assert row_multiset(report(careers.career_patterns, events=events)) == Counter(
        [
            (PROMOTION, PROMOTION, PROMOTION, 2, 1, 6.0),
            (HIRE, TRANSFER, TERMINATION, 1, 1, 0.0),
        ]
    )


def test_sequence_violation_still_updates_employment_state(report):
    events = [
        event(1, TERMINATION, "2019-01-01"),
        event(1, PROMOTION, "2019-06-01"),
        *make_employment_events(1, "2020-01-01"),
        *make_employment_events(1, "2021-01-01", "2021-01-01"),
        event(1, TRANSFER, "2021-01-01"),
        event(1, TERMINATION, "2099-01-01"),
    ]
    assert sorted(
        row_multiset(report(audits.movement_sequence_faults, events=events))
    ) == [
        (1, date(2019, 1, 1), TERMINATION, "never_hired", None),
        (1, date(2019, 6, 1), PROMOTION, "after_termination", date(2019, 1, 1)),
        (1, date(2021, 1, 1), HIRE, "hired_twice", date(2020, 1, 1)),
        (1, date(2099, 1, 1), TERMINATION, "after_termination", date(2021, 1, 1)),
    ]


def test_exit_exposure_counts_only_exits_after_last_movement(report):
    employees = [
        make_employee(1, "2020-01-01"),
        make_employee(2, "2020-01-01", "Sede"),
        make_employee(3),
    ]
    events = [
        *(
            event(8, TERMINATION, f"2020-01-0{day}", cargo="Dev", area="Ops")
            for day in (1, 2, 3)
        ),
        *(
            event(9, TERMINATION, days_ago(days), cargo="Lead", area="Ops")
            for days in (0, -1)
        ),
    ]
    assert row_multiset(
        report(careers.colleague_exit_exposure, employees, events)
    ) == Counter([(1, "Ops", 3, 2, date(2020, 1, 2)), (2, "Sede", 0, 0, None)])


def test_time_to_promotion_starts_at_latest_prior_hire_or_promotion(report):
    events = [
        *make_employment_events(1, "2020-01-01", "2020-01-05"),
        *(
            event(1, PROMOTION, f"2020-01-{day:02}", cargo_anterior="Dev")
            for day in (1, 11, 31)
        ),
        event(1, PROMOTION, "2020-01-11", cargo_anterior=" Dev "),
        event(1, PROMOTION, "2020-03-31", cargo_anterior="Dev"),
        event(1, PROMOTION, "2020-04-01", cargo_anterior=""),
    ]
    assert row_multiset(report(careers.time_to_promotion, events=events)) == Counter(
        [("Dev", 4, 25.0, 15.0), (None, 1, 1.0, 1.0)]
    )


def test_termination_spike_must_exceed_three_times_twelve_month_mean(report):
    exits_by_day = {"2019-01-31": 20, "2020-01-01": 5, "2020-02-01": 5, "2022-01-01": 4}
    events = [
        event(n, TERMINATION, day, area="Ops")
        for day in exits_by_day
        for n in range(exits_by_day[day])
    ]
    assert sorted(row_multiset(report(careers.termination_spikes, events=events))) == [
        ("Ops", date(2019, 1, 1), 20, 0),
        ("Ops", date(2020, 2, 1), 5, 5),
    ]


def test_tied_peers_share_a_rank(report):
    employees = [
        make_employee(n, days_ago(days)) for n, days in enumerate([9, 9, 5, -2])
    ]
    employees += [make_employee(4, days_ago(1), role="dev"), make_employee(5)]
    result_df = report(workforce.peer_stagnation_rank, employees)
    assert sorted(row_multiset(result_df.drop("area", "cargo"))) == [
        (0, 9, 4, 1, 0.5),
        (1, 9, 4, 1, 0.5),
        (2, 5, 4, 3, 0.25),
        (3, -2, 4, 4, 0),
        (4, 1, 1, 1, 0),
    ]


def test_risk_scenarios_use_exclusive_thresholds_and_can_ignore_hires(report):
    employees = [
        make_employee(1, days_ago(1095)),
        make_employee(2, days_ago(1096)),
        make_employee(3),
        make_employee(4),
    ]
    result_df = report(
        workforce.risk_threshold_scenarios,
        employees,
        make_employment_events(3, days_ago(1461)),
    )
    counts = {row[:3]: row[3:] for row in row_multiset(result_df)}
    assert len(counts) == 18
    assert (counts[3, 2, True], counts[3, 2, False]) == ((1, 2, 1), (2, 1, 1))
    assert (counts[4, 3, False], counts[5, 3, True]) == ((1, 1, 2), (0, 2, 2))


def test_risk_transitions_count_absent_employees_and_threshold_crossings(report):
    retained = [make_employee(1, days_ago(732)), make_employee(2, days_ago(731))]
    previous = [*retained, make_employee(3)], []
    result_df = report(
        workforce.risk_transitions, [*retained, make_employee(4)], previous=previous
    )
    assert row_multiset(result_df) == Counter(
        (DAY_1, DAY_2, *transition)
        for transition in [
            *(
                ("Baixo", new_risk, 1, 1 / 3)
                for new_risk in ("Médio", "Baixo", "absent")
            ),
            ("absent", "Baixo", 1, 1.0),
        ]
    )


def test_upcoming_risk_changes_cover_next_ninety_days(report):
    employees = [
        make_employee(n, days_ago(days))
        for n, days in enumerate([730, 641, 640, 1095, 1095, 731])
    ]
    result_df = report(
        workforce.upcoming_risk_changes,
        employees,
        make_employment_events(4, days_ago(1095)),
    )
    assert sorted(row_multiset(result_df.drop("area", "cargo"))) == [
        (0, "Baixo", "Médio", date(2025, 9, 25)),
        (1, "Baixo", "Médio", date(2025, 12, 23)),
        (3, "Médio", "Alto", date(2025, 9, 25)),
    ]


def test_workforce_cube_counts_distinct_roles_at_every_level(report):
    employees = [
        make_employee(1, age="29"),
        make_employee(2, area="Sede"),
        make_employee(3, age=None, role="Lead"),
    ]
    result_df = report(
        workforce.workforce_cube,
        employees,
        make_employment_events(3, "2020-01-01", "2021-01-01"),
    )
    cells = {row[:3]: row[3:] for row in row_multiset(result_df)}
    assert len(cells) == 20
    assert cells[None, None, None] == (3, 2, 2, 2)
    assert cells[None, None, "Baixo"] == (2, 2, 0, 1)
    assert (
        cells[None, "under 30", None] == cells["Sede", "30-39", "Baixo"] == (1, 1, 0, 1)
    )
    assert cells["Ops", "unknown", None] == (1, 0, 2, 1)


def test_lateness_buckets_have_boundaries_at_31_and_365_days(report):
    late_events = [
        event(delay % 2, day=days_ago(delay + 1)) for delay in (-1, 0, 31, 32, 365, 366)
    ]
    events = [*late_events, event(7), event(7, day="?")]
    result_df = report(audits.late_movements, events=events, previous=([], [event(7)]))
    assert row_multiset(
        result_df.filter(result_df.dt_ingestao == DAY_2).drop("dt_ingestao")
    ) == Counter(
        [
            ("ahead", 1, 1, -1),
            ("month", 2, 2, 31),
            ("year", 2, 2, 365),
            ("older", 1, 1, 366),
            ("undated", 1, 1, None),
        ]
    )


@pytest.mark.parametrize("promoted", [True, False])
def test_headcount_bridge_counts_only_explicit_transfers(report, promoted):
    events = [
        *([event(1, PROMOTION, "2021-01-01", area="Ops")] if promoted else []),
        event(1, TRANSFER, "2022-01-01", area_anterior="Ops", nova_area="Sede"),
        *make_employment_events(2, "2020-02-01", "2020-02-01", area="Sede"),
    ]
    result_df = report(
        careers.headcount_bridge, [make_employee(1, "2020-01-01", "Sede")], events
    )
    later_quarters = {
        True: [
            ("Ops", date(2021, 1, 1), 0, 0, 0, 0, 0, 1, 1),
            ("Sede", date(2021, 1, 1), 1, 0, 0, 0, 0, -1, 0),
            ("Ops", date(2022, 1, 1), 1, 0, 0, 1, 0, 0, 0),
            ("Sede", date(2022, 1, 1), 0, 0, 1, 0, 0, 0, 1),
        ],
        False: [
            ("Ops", date(2022, 1, 1), 0, 0, 0, 1, 0, 1, 0),
            ("Sede", date(2022, 1, 1), 1, 0, 1, 0, 0, -1, 1),
        ],
    }
    first_quarter = ("Sede", date(2020, 1, 1), 0, 2, 0, 0, 1, 0, 1)
    assert row_multiset(result_df) == Counter(
        [first_quarter, *later_quarters[promoted]]
    )
