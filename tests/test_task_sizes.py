"""Tests that per-task memory usage stays bounded as tables grow."""

import pytest
from pyspark import SparkContext

from stafflake.frames import create_empty_df
from stafflake.jobs import gold, silver
from stafflake.lake import Lake
from stafflake.plans.deliveries import late_movements
from stafflake.plans.quality import layer_reconciliation
from stafflake.plans.silver import normalise_movements
from stafflake.queries import streams
from stafflake.schemas import BRONZE_EMPLOYEES, BRONZE_MOVEMENTS, EVENT_DATE
from stafflake.session import scoped_settings
from stafflake.sinks.parquet import append_partitioned, write_snapshots
from stafflake.sources.parquet import read_table
from stafflake.streaming.replay import replay
from stafflake.streaming.silver import clean_movements
from stafflake.tables.keyed import KeyedTable
from tests.support import DAY_1, DAY_2, row_multiset, collect_stage_metrics

EVENT_COUNT = 4000


@pytest.fixture(scope="module")
def large_feed(spark, tmp_path_factory):
    """Write 20 MB of distinct events with synthetic, incompressible reasons."""
    path = str(tmp_path_factory.mktemp("large") / "feed")
    reason_expr = (
        "array_join(transform(sequence(1, 40), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    spark.range(EVENT_COUNT, numPartitions=8).selectExpr(
        "id AS colaborador_id",
        "'2020-01-01' AS data_movimentacao",
        f"named_struct('motivo', {reason_expr}) AS detalhes",
        f"if(id % 2 = 0, '{DAY_1}', '{DAY_2}') AS dt_ingestao",
    ).write.parquet(path, compression="none")
    return path


@pytest.fixture(scope="module")
def large_export(spark, tmp_path_factory, large_feed):
    """Write 20 MB of employees, one per event, with synthetic, incompressible names."""
    path = str(tmp_path_factory.mktemp("large") / "export")
    spark.read.parquet(large_feed).repartition(8).selectExpr(
        "colaborador_id AS id", "detalhes.motivo AS nome", f"'{DAY_2}' AS dt_ingestao"
    ).write.parquet(path, compression="none")
    return path


def assert_scanned_in_small_splits(spark, action):
    """Assert that an action scans small splits, even when Spark fills each as on a large table."""
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        stages = collect_stage_metrics(spark, action)
    full_row_scans = [
        s for s in stages if s.inputRecords() and s.shuffleWriteBytes() > 1 << 20
    ]
    assert (
        max(stage.inputRecords() / stage.numTasks() for stage in full_row_scans)
        < EVENT_COUNT / 2
    )


@pytest.mark.parametrize(("days", "is_sorted"), [(4, False), (40, True)])
def test_snapshot_write_sorts_only_when_a_task_has_many_dates(
    spark, tmp_path, days, is_sorted
):
    date_expr = f"string(date_add('2025-01-01', int(id % {days}))) AS dt_ingestao"
    df = spark.range(400, numPartitions=1).selectExpr("id", date_expr)
    path = str(tmp_path / "table")
    stages = collect_stage_metrics(spark, lambda: write_snapshots(df, path))
    assert is_sorted or not any(stage.peakExecutionMemory() for stage in stages)
    assert row_multiset(spark.read.schema(df.schema).parquet(path)) == row_multiset(df)


def test_replay_batches_rows_without_sorting(spark):
    def start_query(stream_df):
        return stream_df.writeStream.format("noop").trigger(availableNow=True).start()

    stages = collect_stage_metrics(spark, lambda: replay(spark.range(90), start_query))
    assert sum(stage.outputRecords() for stage in stages if stage.outputBytes()) == 90
    assert not any(stage.peakExecutionMemory() for stage in stages)


def test_large_batch_replay_uses_small_splits(spark, lake, large_feed):
    feed_df = read_table(spark, large_feed, BRONZE_MOVEMENTS)
    assert_scanned_in_small_splits(
        spark,
        lambda: replay(
            feed_df, lambda stream_df: clean_movements(lake, stream_df), deliveries=1
        ),
    )
    assert lake.silver_movements.read().count() == EVENT_COUNT


def test_incremental_append_uses_small_splits(spark, tmp_path, large_feed):
    events_df = normalise_movements(read_table(spark, large_feed, BRONZE_MOVEMENTS))
    path = f"{tmp_path}/t"
    assert_scanned_in_small_splits(
        spark, lambda: append_partitioned(events_df, path, EVENT_DATE, only_new=True)
    )
    assert spark.read.parquet(path).count() == EVENT_COUNT


def test_late_arrival_aggregation_uses_small_splits(spark, large_feed):
    def check_report():
        late_df = late_movements(read_table(spark, large_feed, BRONZE_MOVEMENTS))
        assert row_multiset(late_df, "lateness", "event_count") == {
            ("older", EVENT_COUNT // 2): 1
        }

    assert_scanned_in_small_splits(spark, check_report)


def test_layer_reconciliation_uses_small_splits(spark, large_feed):
    def check_report():
        feed_df = read_table(spark, large_feed, BRONZE_MOVEMENTS)
        report_df = layer_reconciliation(
            create_empty_df(spark, BRONZE_EMPLOYEES), feed_df
        )
        assert row_multiset(report_df, "silver_rows", "duplicate_rows") == {
            (EVENT_COUNT // 2, 0): 2
        }

    assert_scanned_in_small_splits(spark, check_report)


def test_silver_catch_up_uses_small_splits(spark, tmp_path, large_feed):
    lake = Lake(spark, str(tmp_path), bronze_movements=large_feed)
    assert_scanned_in_small_splits(
        spark, lambda: silver.catch_up_silver(lake, [DAY_1, DAY_2])
    )
    assert lake.silver_movements.read().count() == EVENT_COUNT


def test_resuming_partial_load_uses_small_splits(spark, lake, large_feed):
    events_df = normalise_movements(read_table(spark, large_feed, BRONZE_MOVEMENTS))
    lake.silver_movements.append_new(events_df.filter("id < 10"))
    assert_scanned_in_small_splits(
        spark, lambda: lake.silver_movements.append_new(events_df)
    )
    assert lake.silver_movements.read().count() == EVENT_COUNT


def test_replay_avoids_shuffle_when_table_has_a_small_split_per_core(
    spark, tmp_path, large_feed, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    (tmp_path / "bronze_movimentacoes.parquet").symlink_to(large_feed)
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        stages = collect_stage_metrics(
            spark, lambda: streams.stream_early_exits(spark, str(tmp_path))
        )
    assert max(stage.outputRecords() for stage in stages) == EVENT_COUNT
    assert max(stage.shuffleWriteBytes() for stage in stages) < 1 << 20


def test_department_lookup_uses_small_splits(spark, tmp_path, large_feed, large_export):
    def check_report():
        weekly_activity_df = streams.stream_department_activity(spark, str(tmp_path))
        assert row_multiset(weekly_activity_df, "event_count") == {(EVENT_COUNT,): 1}

    (tmp_path / "bronze_movimentacoes.parquet").symlink_to(large_feed)
    (tmp_path / "bronze_colaboradores.parquet").symlink_to(large_export)
    assert_scanned_in_small_splits(spark, check_report)


def test_keyed_table_merges_versions_without_sorting_input_splits(spark, tmp_path):
    def check_merged_rows():
        assert row_multiset(table.read(), "batch") == {(0,): 60, (1,): 30}

    df = spark.range(90).selectExpr("id", "0 AS batch")
    table = KeyedTable(spark, str(tmp_path / "table"), df.schema, ["id"])
    table.upsert(df, 0)
    table.upsert(spark.range(30).selectExpr("id", "1 AS batch"), 1)
    scans = [
        stage
        for stage in collect_stage_metrics(spark, check_merged_rows)
        if stage.inputBytes()
    ]
    assert scans and not any(stage.peakExecutionMemory() for stage in scans)


def test_gold_build_uses_small_splits(spark, tmp_path, large_feed, large_export):
    lake = Lake(spark, str(tmp_path), large_export, large_feed)
    assert_scanned_in_small_splits(
        spark, lambda: silver.catch_up_silver(lake, [DAY_1, DAY_2])
    )
    lake.silver_employees.replace(lake.silver_employees.read().repartition(8))
    assert_scanned_in_small_splits(spark, lambda: gold.publish_gold(lake, DAY_2))
    assert row_multiset(gold.read_published_fact(lake), "total_movimentacoes") == {
        (1,): EVENT_COUNT
    }


def test_employee_snapshot_cleaning_uses_small_splits(spark, tmp_path, large_export):
    lake = Lake(spark, str(tmp_path), bronze_employees=large_export)
    assert_scanned_in_small_splits(spark, lambda: silver.replace_employees(lake, DAY_2))
    assert lake.silver_employees.read().count() == EVENT_COUNT
