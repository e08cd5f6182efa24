"""Tests for physical plans: scans, shuffles, broadcasts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.functions.events import details_digest
from stafflake.jobs import gold, silver
from stafflake.operators import graphs
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.dedupe import find_new_rows_by_digest
from stafflake.operators.flows import page_rank
from stafflake.operators.joins import semi_join
from stafflake.plans import risk
from stafflake.queries import audits, careers, workforce
from stafflake.queries.dataset import Dataset
from stafflake.session import scoped_settings
from tests.support import (
    DAY_1,
    row_multiset,
    employee,
    event,
    executed_plan,
    ingest_bronze,
)

SHUFFLE = re.compile(r"\bExchange hashpartitioning")
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# Spark's default threshold, which allows broadcasting based on a size estimate alone.
STATIC_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
# Scale thresholds down so that a few thousand rows behave like billions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def test_fact_scans_each_table_once_and_joins_without_extra_shuffle(spark, small_dir):
    with scoped_settings(spark, STATIC_BROADCAST_SETTINGS):
        plan = executed_plan(Dataset(spark, small_dir).fact())
    assert plan.count("FileScan") == plan.count("EqualTo(dt_ingestao,2025-09-23)") == 2
    assert plan.count("Join") == 1
    assert len(SHUFFLE.findall(plan)) == 3
    assert "Broadcast" not in plan


def test_duplicate_ids_are_pruned_before_shuffle(spark, small_dir):
    _, before_shuffle = SHUFFLE.split(
        executed_plan(Dataset(spark, small_dir).employees())
    )
    assert "WindowGroupLimit" in before_shuffle


def test_gold_does_not_read_event_details(lake):
    ingest_bronze(lake, DAY_1, [employee(1)], [event(1, cargo="Dev")])
    silver.refresh_silver(lake, DAY_1)
    plan = executed_plan(gold.build_fact(lake))
    assert plan.count("FileScan") == 2
    assert "detalhes" not in plan


def test_existing_events_are_compared_by_details_digest(spark):
    schema = "id long, detalhes struct<cargo: string, motivo: string>"
    existing_rows = [(1, None), (2, ("a", None)), (None, (None, "long " * 5000))]
    new_rows = [
        (1, (None, None)),
        (2, (None, "a")),
        (2, ("a", "")),
        (None, (None, "long " * 5001)),
    ]
    incoming_df, existing_df = (
        spark.createDataFrame(rows, schema)
        for rows in (2 * (existing_rows + new_rows), existing_rows)
    )
    new_df = find_new_rows_by_digest(
        incoming_df, existing_df, "detalhes", details_digest()
    )
    assert row_multiset(new_df) == dict.fromkeys(new_rows, 1)
    before_shuffle = SHUFFLE.split(executed_plan(new_df))[1]
    assert "WindowGroupLimit" in before_shuffle and "null AS detalhes" in before_shuffle


def test_employment_spells_read_only_required_event_types_and_columns(spark, small_dir):
    plan = executed_plan(careers.employment_spells(spark, small_dir))
    assert "detalhes" not in plan
    assert re.search(r"tipo_movimentacao#\d+ IN \(Admissão,Desligamento\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        audits.late_movements,
        audits.redated_movements,
        audits.snapshot_field_changes,
        careers.colleague_exit_exposure,
        careers.department_headcount_history,
        careers.exit_records,
        careers.headcount_bridge,
        careers.monthly_turnover,
        careers.time_to_promotion,
        workforce.fact_at_cutoffs,
        workforce.peer_stagnation_rank,
        workforce.risk_share_by_department,
        workforce.risk_threshold_scenarios,
    ],
)
def test_range_and_peer_reports_avoid_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    assert not SLOW_OPERATORS.search(executed_plan(query(spark, small_dir)))


def capture_materialized_frames(monkeypatch, module):
    """Patch the module's `materialize` and return a list that collects its input DataFrames."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return captured_dfs


def test_risk_share_computes_fact_once(spark, small_dir, monkeypatch):
    captured_dfs = capture_materialized_frames(monkeypatch, risk)
    captured_dfs.append(workforce.risk_share_by_department(spark, small_dir))
    assert (
        "".join(map(executed_plan, captured_dfs)).count(
            "EqualTo(dt_ingestao,2025-09-23)"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [careers.time_to_promotion, workforce.peer_stagnation_rank]
)
def test_unbounded_lookups_are_not_broadcast(spark, small_dir, query):
    with scoped_settings(spark, STATIC_BROADCAST_SETTINGS):
        assert "Broadcast" not in executed_plan(query(spark, small_dir))


def test_shortest_paths_materializes_each_pair_once(spark, monkeypatch):
    captured_dfs = capture_materialized_frames(monkeypatch, graphs)
    paths_df = graphs.shortest_paths(
        spark.range(9).selectExpr("id AS source", "id + 1 AS target")
    )
    assert paths_df.count() == sum(df.count() for df in captured_dfs) == 45


def test_skewed_group_is_split_across_tasks(spark):
    num_rows = 90_000
    df = spark.range(num_rows, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = with_group_aggregates(df, ["key"], size=F.count("*"))
        result_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    assert result_df.filter(F.col("size") == num_rows // 3).count() == num_rows // 3
    assert (
        result_df.groupBy("task").count().agg(F.max("count")).first()[0] < num_rows / 20
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_semi_join_broadcasts_keys_only_within_row_limit(spark, limit, is_broadcast):
    df = spark.range(10).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(3).selectExpr("if(id = 0, NULL, 7L) AS key")
    with scoped_settings(spark, STATIC_BROADCAST_SETTINGS):
        matched_df = semi_join(df, keys_df, ["key"], broadcast_up_to=limit)
        plan = executed_plan(matched_df)
    assert row_multiset(matched_df) == {(None,): 1, (7,): 1}
    assert ("Broadcast" in plan) == is_broadcast
    assert bool(SHUFFLE.search(plan)) != is_broadcast


def test_iterative_graph_algorithms_handle_skew_join_splitting(spark):
    spokes_df = spark.range(1, 6001, numPartitions=8)
    edges_df = spokes_df.selectExpr("id AS source", "9999L AS target", "1D AS weight")
    with scoped_settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        assert row_multiset(graphs.connected_components(edges_df), "component") == {
            (1,): 6001
        }
        hub = page_rank(edges_df).filter("node = 9999").first()
    assert hub.score == pytest.approx((1 + 0.85 * 6000) / (6001 + 0.85 * 6000))
