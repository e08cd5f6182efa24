"""Test silver cleaning and the employee fact table against hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stafflake.functions.events import is_event_type
from stafflake.labels import HIRE, PROMOTION, TERMINATION, TRANSFER
from stafflake.operators import joins
from stafflake.operators.aggregates import count_by_key, flag_keys
from stafflake.operators.dedupe import dedupe_by_key, latest_per_key
from stafflake.plans.fact import employee_fact, with_metrics
from stafflake.plans.silver import clean_employees, clean_movements
from stafflake.queries.dataset import Dataset
from stafflake.schemas import EVENT_DATE, FACT
from tests.support import row_multiset, employee, event, make_export_df, make_feed_df

AS_OF = "2025-09-24"


@pytest.fixture
def employees(spark):
    raw_df = make_export_df(
        spark,
        employee(1, "  E1 ", "25", " Dev ", "2022-09-24", " Ops"),
        employee(2, age="24", hired="2022-09-25"),
        employee(2, age="24", hired="2022-09-25"),
        employee(3, age="35", hired="2023-09-24"),
        employee(4, age="45", hired="2023-09-25"),
        employee(5, age="30.0", hired="2015-01-01"),
        employee(6, role="  ", hired="2015-01-01"),
        employee(7, age="50", hired="2015-01-01"),
        employee(8, age="x", hired=None),
        employee(9, role=None, hired="Ops", area=None),
        employee(10, age="40", hired="2015-01-01"),
        employee(11, name=None),
        employee(None),
    )
    return clean_employees(raw_df)


@pytest.fixture
def movements(spark):
    raw_df = make_feed_df(
        spark,
        event(5, HIRE, "2015-01-01", cargo="Dev"),
        event(5, HIRE, "2015-01-01", cargo="Dev"),
        event(6, PROMOTION, "2016-01-01", novo_cargo="A"),
        event(6, PROMOTION, "2016-01-01", novo_cargo="B"),
        event(7, TERMINATION, "2018-01-01", motivo="A"),
        event(7, TERMINATION, "2020-01-01", motivo="B"),
        event(7, HIRE, "2021-01-01"),
        event(9, HIRE, "unknown"),
        event(10, "desligamento", "2030-01-01"),
        event(99, TRANSFER, "2020-01-01", nova_area="Ops"),
        event(1, TERMINATION, None),
        event(None, HIRE, "2020-01-01"),
    )
    return clean_movements(raw_df)


def test_business_rules_at_boundary_values(employees, movements):
    fact_df = employee_fact(employees, movements, AS_OF)
    assert fact_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT
    ]
    assert sorted(row_multiset(fact_df, "id", *FACT.names[5:]).elements()) == [
        (1, date(2022, 9, 24), 0, 300, "Ativo", "Alto"),
        (2, date(2022, 9, 25), 0, 200, "Ativo", "Médio"),
        (3, date(2023, 9, 24), 0, 400, "Ativo", "Médio"),
        (4, date(2023, 9, 25), 0, 500, "Ativo", "Baixo"),
        (5, date(2015, 1, 1), 1, 300, "Ativo", "Médio"),
        (6, date(2016, 1, 1), 2, 300, "Ativo", "Baixo"),
        (7, date(2021, 1, 1), 3, 500, "Desligado", "N/A (Desligado)"),
        (8, None, 0, None, "Ativo", "Baixo"),
        (9, None, 1, 300, "Ativo", "Baixo"),
        (10, date(2030, 1, 1), 1, 400, "Ativo", "Baixo"),
    ]


def test_defaults_are_filled_before_trimming(employees):
    assert row_multiset(
        employees.filter("id IN (1, 6, 9)"), "nome", "cargo", "area"
    ) == Counter(
        [
            ("E1", "Dev", "Ops"),
            ("Ana", "", "Ops"),
            ("Ana", "Não Informado", "Não Informada"),
        ]
    )


def test_deduplicates_equivalent_ids_and_collapses_unparseable_ids(spark):
    raw_df = make_export_df(
        spark,
        employee("7", "B"),
        employee("007", "A", age=None),
        employee(" 7.0 ", " A", age="31"),
        employee("MAT-1", "Z"),
        employee("MAT-2", "Y"),
    )
    assert row_multiset(clean_employees(raw_df), "id", "nome", "idade") == Counter(
        [(7, "A", 31), (None, "Y", 30)]
    )


def test_extra_columns_pass_through_and_break_ties(spark):
    raw_df = make_export_df(spark, employee(1)).withColumn(
        "turno.dia", F.explode(F.lit(["b", "a"]))
    )
    assert [row["turno.dia"] for row in clean_employees(raw_df).collect()] == ["a"]


def test_null_details_differ_from_empty_details(spark):
    raw_df = make_feed_df(
        spark, event(1), event(1), event(1, cargo=None), event(1, cargo="")
    )
    assert clean_movements(raw_df).count() == 3


def test_dedupe_by_key_does_not_require_ordering(spark):
    raw_df = make_export_df(spark, employee(1, "A"), employee(1, "B"), employee(2))
    assert row_multiset(dedupe_by_key(raw_df, ["id"]), "id") == Counter(
        [("1",), ("2",)]
    )


def test_single_aggregation_matches_three_separate_joins(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    events_df = dataset.movements()
    joined_df = (
        dataset.employees()
        .transform(
            joins.join_last_movement, latest_per_key(events_df, "id", EVENT_DATE)
        )
        .transform(joins.join_movement_count, count_by_key(events_df, "id"))
        .transform(
            joins.join_termination_flag,
            flag_keys(events_df, "id", is_event_type(TERMINATION)),
        )
    )
    assert row_multiset(
        with_metrics(joined_df, dataset.run_day), *FACT.names
    ) == row_multiset(dataset.fact())
