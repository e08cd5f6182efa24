"""Data quality checks for sources, lake layers, and consistency between exports and events."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.jobs import gold, monitoring
from stafflake.operators.rows import flatten_details
from stafflake.plans import (
    careers,
    consistency,
    deliveries,
    history,
    quality,
    source_audits,
)
from stafflake.plans.silver import clean_employees_by_day
from stafflake.queries.dataset import DataDir, resolve_dataset


def employee_file_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each CSV header and count the records that ingestion would pad or truncate."""
    return source_audits.employee_file_audit(
        resolve_dataset(spark, data_dir).employee_files()
    )


def feed_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the feed's keys and JSON types, and flag which keys are in the declared schema."""
    return source_audits.feed_schema_drift(resolve_dataset(spark, data_dir).responses())


def quarantine_employees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine invalid bronze employee rows from all days and return them with their errors."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    return monitoring.quarantine_employees(lake, lake.employee_days())


def quarantine_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine invalid bronze events from all days and return them with their errors."""
    lake = resolve_dataset(spark, data_dir).bronze_lake()
    return flatten_details(monitoring.quarantine_movements(lake, lake.movement_days()))


def layer_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile bronze with silver, counting each row as incomplete, duplicate or retained."""
    dataset = resolve_dataset(spark, data_dir)
    return quality.layer_reconciliation(
        dataset.bronze_employees(), dataset.bronze_movements()
    )


def bronze_column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile every bronze column by ingestion date to detect source drift."""
    dataset = resolve_dataset(spark, data_dir)
    return quality.bronze_column_profile(
        dataset.bronze_employees(), dataset.bronze_movements()
    )


def movement_details_conformance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each event type populates exactly its expected detail fields."""
    return quality.movement_details_conformance(
        resolve_dataset(spark, data_dir).movements()
    )


def source_volume_alerts(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.05
) -> DataFrame:
    """Flag days when a source was missing or its volume changed by more than the tolerance."""
    dataset = resolve_dataset(spark, data_dir)
    employees = dataset.bronze_employees()
    movements = dataset.bronze_movements()
    return deliveries.source_volume_alerts(employees, movements, tolerance)


def late_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how late or early new events arrive in the feed."""
    return deliveries.late_movements(
        resolve_dataset(spark, data_dir).bronze_movements()
    )


def redated_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find events resent with a corrected date, which are double-counted in gold."""
    return deliveries.redated_movements(
        resolve_dataset(spark, data_dir).bronze_movements()
    )


def frequent_movement_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find hot keys: shared or placeholder ids with a disproportionate share of a day's events."""
    return deliveries.frequent_movement_ids(
        resolve_dataset(spark, data_dir).bronze_movements()
    )


def gold_quality_gate(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.02
) -> DataFrame:
    """Validate the fact table, publish it only if all checks pass, and return the stored report."""
    dataset = resolve_dataset(spark, data_dir)
    return gold.validate_and_publish(
        dataset.empty_lake(), dataset.fact(), dataset.run_day, tolerance
    )


def snapshot_field_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List field-level changes between consecutive employee snapshots."""
    dataset = resolve_dataset(spark, data_dir)
    snapshots = clean_employees_by_day(dataset.bronze_employees())
    return history.snapshot_field_changes(snapshots, dataset.employee_days())


def orphan_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise events excluded from gold because their id has no matching employee."""
    dataset = resolve_dataset(spark, data_dir)
    return consistency.orphan_movements(
        dataset.employees(), dataset.movements(), dataset.bronze_employees()
    )


def terminated_but_working(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find employees marked as terminated who were rehired or are serving notice."""
    dataset = resolve_dataset(spark, data_dir)
    events = dataset.movements_with_repeats()
    return consistency.terminated_but_working(
        dataset.employees(), events, dataset.run_day
    )


def fill_gaps_from_movements(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fill employees' missing hire dates, roles and departments from their events."""
    dataset = resolve_dataset(spark, data_dir)
    events = dataset.movements_with_repeats()
    return consistency.fill_gaps_from_movements(
        dataset.employees(), events, dataset.run_day
    )


def snapshot_event_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List hire date, role and department mismatches between the snapshot and the events."""
    dataset = resolve_dataset(spark, data_dir)
    events = dataset.movements_with_repeats()
    return consistency.snapshot_event_conflicts(
        dataset.employees(), events, dataset.run_day
    )


def movement_sequence_faults(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find events that violate the expected sequence, such as a second hire."""
    return careers.movement_sequence_violations(
        resolve_dataset(spark, data_dir).movements_with_repeats()
    )


def label_variants(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map role and department spelling variants to their most frequent spelling."""
    return consistency.label_variants(resolve_dataset(spark, data_dir).employees())


def duplicate_person_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find people registered under multiple ids."""
    return consistency.duplicate_person_clusters(
        resolve_dataset(spark, data_dir).employees()
    )
