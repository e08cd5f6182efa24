"""Test comparisons between daily source snapshots against hand-computed results."""

from collections import Counter
from datetime import date

from stafflake.labels import HIRE
from stafflake.plans import deliveries
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    row_multiset,
    employee,
    event,
    ingest_bronze,
)

DAYS = [DAY_1, DAY_2, DAY_3]


def test_volume_alerts_compare_with_last_received_snapshot(lake):
    ingest_bronze(lake, DAY_1, [employee(1)] * 10, [event(1)] * 40)
    ingest_bronze(lake, DAY_2, events=[event(1)] * 41)
    ingest_bronze(lake, DAY_3, [employee(1)] * 5, [event(1)] * 82)
    alerts_df = deliveries.source_volume_alerts(
        lake.raw_employees_on(DAYS), lake.raw_movements_on(DAYS)
    )
    assert sorted(row_multiset(alerts_df.drop("growth"))) == [
        ("colaboradores", DAY_1, 10, None, None),
        ("colaboradores", DAY_2, 0, 10, "missing"),
        ("colaboradores", DAY_3, 5, 10, "shrank"),
        ("movimentacoes", DAY_1, 40, None, None),
        ("movimentacoes", DAY_2, 41, 40, None),
        ("movimentacoes", DAY_3, 82, 41, "surged"),
    ]


def test_only_replaced_events_count_as_date_corrections(lake):
    old_date, new_date = "2020-01-01", "2020-01-16"
    ingest_bronze(
        lake,
        DAY_1,
        events=[
            *(event(n, day=old_date) for n in (1, 2, 3, 4)),
            event(3, day=new_date),
        ],
    )
    day_2_events = [
        *(event(n, day=new_date) for n in (1, 2, 3)),
        event(4, day=new_date, cargo="Dev"),
    ]
    ingest_bronze(lake, DAY_2, events=[*day_2_events, event(2, day=old_date)])
    redated_df = deliveries.redated_movements(lake.raw_movements_on(DAYS))
    assert row_multiset(redated_df) == {
        (1, HIRE, date(2020, 1, 1), date(2020, 1, 16), 15, DAY_2): 1
    }


def test_every_superseded_event_is_paired_once(lake):
    dates_by_id = {
        1: (["2020-01-01", "2021-01-01"], *[["2020-01-03", "2020-12-31"]] * 2),
        2: (["2020-01-01"], ["2020-01-02"], ["2020-01-07"]),
        3: (["unreadable"], [], ["2020-01-01"]),
        4: (["2019-01-01", "2020-01-01"], ["2020-01-04"], ["2020-01-04"]),
    }
    for i, day in enumerate(DAYS):
        events = [
            event(n, day=event_date)
            for n, daily_dates in dates_by_id.items()
            for event_date in daily_dates[i]
        ]
        ingest_bronze(lake, day, events=events)
    redated_df = deliveries.redated_movements(lake.raw_movements_on(DAYS))
    expected_day_2 = [(1, 2, DAY_2), (1, -1, DAY_2), (2, 1, DAY_2), (4, 3, DAY_2)]
    expected_day_3 = [(2, 5, DAY_3), (3, None, DAY_3)]
    assert row_multiset(redated_df, "id", "days_moved", "dt_ingestao") == Counter(
        expected_day_2 + expected_day_3
    )
