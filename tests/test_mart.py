"""Test that the movement mart's surrogate keys are stable across loads."""

from stafflake.jobs.mart import load_movement_mart
from stafflake.operators.numbering import add_row_numbers
from stafflake.session import scoped_settings
from tests.support import (
    DAY_1,
    DAY_2,
    row_multiset,
    event,
    ingest_bronze,
    count_shuffled_rows,
)


def test_surrogate_keys_are_stable_and_reload_is_idempotent(spark, lake):
    initial_events = [
        event(1, cargo="b", cargo_anterior=" Z "),
        event(2, motivo="x"),
        event(2, motivo="y"),
    ]
    ingest_bronze(lake, DAY_1, events=initial_events)
    ingest_bronze(
        lake,
        DAY_2,
        events=[initial_events[1], event(3, cargo="b", novo_cargo="A", nova_area=" ")],
    )
    for day in (DAY_1, DAY_2, DAY_2):
        load_movement_mart(lake, day)
    roles = spark.table("gold.dim_cargo").collect()
    assert sorted(roles) == [(0, None), (1, "Z"), (2, "b"), (3, "A")]
    assert spark.table("gold.dim_area").collect() == [(0, None)]
    keys = row_multiset(
        spark.table("gold.fato_movimentacao"),
        "id",
        "role_key",
        "old_role_key",
        "area_key",
    )
    assert keys == {(1, 2, 1, 0): 1, (2, 0, 0, 0): 2, (3, 3, 0, 0): 1}


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS value")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = sorted(
            row_multiset(add_row_numbers(df, "value", "number", first=5))
        )
    assert numbered_rows == [(value + 5, value) for value in range(1000)]


def test_load_shuffles_two_rows_per_event(spark, lake):
    ingest_bronze(
        lake, DAY_1, events=[event(i, cargo="Dev", area="Ops") for i in range(1000)]
    )
    # New events are shuffled to deduplicate and again to repartition for the write.
    # Existing events are joined with their stored rows.
    for _ in range(2):
        assert (
            count_shuffled_rows(spark, lambda: load_movement_mart(lake, DAY_1)) < 2100
        )
    assert spark.table("gold.fato_movimentacao").count() == 1000
