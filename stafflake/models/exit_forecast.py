"""Monthly exit forecasts per department, for hiring plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.functions.dates import date_or_today, month_number, month_start
from stafflake.sinks.parquet import overwrite_table, materialize_table

_BASELINE_MONTHS = 12
# Weight of the latest month, chosen so the smoothed level has the variance of a 12-month mean.
_SMOOTHING_FACTOR = 2 / (_BASELINE_MONTHS + 1)


def _rmse(forecast_col: str) -> Column:
    return F.sqrt(F.avg((F.col(forecast_col) - F.col("actual_exits")) ** 2))


def forecast_exits(
    exits: DataFrame, first_month: DateLike, output_dir: str, horizon_months: int = 6
) -> DataFrame:
    """Forecast monthly exits starting at ``first_month``, using only earlier ``exit_records``.

    The forecast averages the trailing 12-month mean (also the baseline) and an exponentially
    smoothed level, which reacts faster to changes and stays above 0 for departments with no recent
    exits. Both are sums over exits, so a single aggregation covers all departments.

    Writes ``forecast`` (including actual exits) and ``metrics`` (RMSE of the forecast and of the
    baseline) to ``output_dir``.
    """
    start_month = month_number(date_or_today(first_month))
    months_ago = start_month - month_number(F.col("exit_date"))
    weight = F.when(
        months_ago > 0, _SMOOTHING_FACTOR * F.pow(1 - _SMOOTHING_FACTOR, months_ago - 1)
    )
    departments = exits.groupBy("area").agg(
        F.sum(weight).alias("smoothed"),
        (F.count_if(months_ago.between(1, _BASELINE_MONTHS)) / _BASELINE_MONTHS).alias(
            "baseline"
        ),
        F.array(
            *(F.count_if(months_ago == -offset) for offset in range(horizon_months))
        ).alias("actual"),
    )
    rows = (
        departments.filter(F.isnotnull("smoothed"))
        .select("*", F.posexplode("actual").alias("ahead", "actual_exits"))
        .select(
            "area",
            month_start(start_month + F.col("ahead")).alias("month_start"),
            ((F.col("smoothed") + F.col("baseline")) / 2).alias("forecast_exits"),
            "actual_exits",
            "baseline",
        )
    )
    forecast = materialize_table(rows, f"{output_dir}/forecast")
    metrics = forecast.agg(
        _rmse("forecast_exits").alias("error"),
        _rmse("baseline").alias("baseline_error"),
    )
    overwrite_table(metrics, f"{output_dir}/metrics")
    return forecast.drop("baseline")
