"""Prediction and clustering models trained on workforce history."""

from pyspark.sql import DataFrame, SparkSession

from stafflake.models import attrition
from stafflake.models.exit_forecast import forecast_exits
from stafflake.models.next_role import recommend_next_roles
from stafflake.models.segments import segment_workforce
from stafflake.queries.dataset import DataDir, resolve_dataset
from stafflake.queries.workforce import fact_at_cutoffs
from stafflake.session import unique_work_dir


def attrition_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train a model of one-year attrition probability and score the holdout year."""
    dataset = resolve_dataset(spark, data_dir)
    history = fact_at_cutoffs(spark, dataset)
    return attrition.train_and_evaluate(
        history, dataset.year_ago, unique_work_dir(spark, "attrition")
    )


def attrition_drivers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate attrition odds ratios for age, tenure, time in role and movements."""
    return attrition.estimate_odds_ratios(fact_at_cutoffs(spark, data_dir))


def workforce_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster active employees into five segments by age, time in role and mobility."""
    dataset = resolve_dataset(spark, data_dir)
    fact = dataset.fact()
    return segment_workforce(fact, unique_work_dir(spark, "segments"), dataset.run_day)


def next_role_recommendation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recommend three next roles per role, using promotions up to a year before the run date."""
    dataset = resolve_dataset(spark, data_dir)
    movements = dataset.movements()
    return recommend_next_roles(
        movements, dataset.year_ago, unique_work_dir(spark, "next-role")
    )


def termination_forecast(
    spark: SparkSession, data_dir: DataDir, first_month: str = "2025-03-01"
) -> DataFrame:
    """Forecast six months of exits per department and return them alongside the actuals."""
    exits = resolve_dataset(spark, data_dir).exits()
    return forecast_exits(exits, first_month, unique_work_dir(spark, "exit-forecast"))
