"""Headcount, turnover and retention over time, from employment spells and department assignments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize
from stafflake.functions import dates
from stafflake.functions.dates import date_or_today
from stafflake.functions.numbers import sum_if
from stafflake.labels import UNKNOWN_DEPARTMENT
from stafflake.operators.aggregates import with_group_aggregates
from stafflake.operators.flows import propagate
from stafflake.operators.rows import fill_defaults, explode_records

_MONTHS_PER_YEAR = 12


def monthly_turnover(
    spells: DataFrame, first_month: DateLike, last_month: DateLike
) -> DataFrame:
    """Compute starts, exits, closing headcount and turnover for each month of a period.

    Events more than a year before the period are aggregated into one opening month, so the running
    totals process only one row per month.
    """
    first_index, last_index = (
        dates.month_number(date_or_today(day)) for day in (first_month, last_month)
    )
    opening_index = first_index - _MONTHS_PER_YEAR
    start_event = {
        "month": dates.month_number(F.col("start_date")),
        "starts": 1,
        "exits": 0,
    }
    exit_event = {
        "month": dates.month_number(F.col("end_date")),
        "starts": 0,
        "exits": 1,
    }
    events = spells.select(explode_records([start_event, exit_event])).filter(
        F.col("month") <= last_index
    )
    month_spine = spells.sparkSession.tvf.explode(
        F.sequence(opening_index, last_index)
    ).selectExpr("col AS month", "0 AS starts", "0 AS exits")
    monthly_counts = (
        events.unionByName(month_spine)
        .groupBy(F.greatest("month", opening_index).alias("month"))
        .agg(F.sum("starts").alias("starts"), F.sum("exits").alias("exits"))
    )

    month_window = Window.orderBy("month")
    trailing_12m_window = month_window.rowsBetween(
        1 - _MONTHS_PER_YEAR, Window.currentRow
    )
    headcounts = monthly_counts.withColumn(
        "headcount", F.sum(F.col("starts") - F.col("exits")).over(month_window)
    )
    mean_headcount = (F.col("headcount") + F.lag("headcount").over(month_window)) / 2
    turnover_12m = F.try_divide(
        F.sum("exits").over(trailing_12m_window),
        F.avg("headcount").over(trailing_12m_window),
    )
    rates = headcounts.withColumns(
        {
            "turnover": F.try_divide("exits", mean_headcount),
            "turnover_12m": turnover_12m,
        }
    )
    return rates.filter(F.col("month").between(first_index, last_index)).select(
        dates.month_start(F.col("month")).alias("month_start"),
        *("starts", "exits", "headcount", "turnover", "turnover_12m"),
    )


def department_headcount_history(
    assignments: DataFrame, first_quarter: DateLike, last_quarter: DateLike
) -> DataFrame:
    """Compute each department's quarter-end headcount and net change over a period.

    An assignment contributes +1 in its start quarter and -1 in its end quarter. Only the running
    totals are forward-filled across quarters, which avoids exploding individual assignments.
    """
    first_index, last_index = (
        dates.quarter_number(date_or_today(day))
        for day in (first_quarter, last_quarter)
    )
    start_event = {"quarter": dates.quarter_number(F.col("since")), "change": 1}
    end_event = {"quarter": dates.quarter_number(F.col("until")), "change": -1}
    changes = (
        assignments.select("area", explode_records([start_event, end_event]))
        .filter(F.col("quarter") <= last_index)
        .groupBy("area", F.greatest("quarter", first_index - 1).alias("changed_in"))
        .agg(F.sum("change").alias("change"))
    )
    department_window = Window.partitionBy("area").orderBy("changed_in")
    headcounts = changes.withColumns(
        {
            "headcount": F.sum("change").over(department_window),
            "holds_through": F.coalesce(
                F.lead("changed_in").over(department_window) - 1, last_index
            ),
        }
    ).filter(F.col("headcount") > 0)
    quarter = F.col("quarter")
    quarterly_headcounts = headcounts.withColumn(
        "quarter", F.explode(F.sequence("changed_in", "holds_through"))
    )
    return quarterly_headcounts.filter(quarter.between(first_index, last_index)).select(
        dates.quarter_end(quarter).alias("quarter_end"),
        "area",
        "headcount",
        F.when(quarter == F.col("changed_in"), F.col("change"))
        .otherwise(0)
        .alias("net_change"),
    )


def headcount_bridge(timeline_with_department: DataFrame) -> DataFrame:
    """Reconcile each department's opening and closing headcount per quarter.

    Hires and exits are the starts and ends of employment spells, including same-day spells.
    Transfers count only while the person is employed. ``corrections`` is the residual: department
    changes with no matching transfer event. Quarters without activity are omitted.
    """
    area, is_spell_start, is_spell_end, is_employed = map(
        F.col, ("area", "starts", "ends", "at_work")
    )
    is_employed_or_exiting = is_employed | is_spell_end
    previous_area = F.when(
        is_employed_or_exiting & ~is_spell_start,
        F.lag(area).over(Window.partitionBy("id").orderBy("day")),
    )
    origin = F.coalesce("transfer.origin", "before")
    destination = F.col("transfer.destination")
    is_transfer = is_employed_or_exiting & (origin != destination)
    area_by_category = {
        "before": F.col("before"),
        "after": F.when(is_employed, area),
        "hires": F.when(is_spell_start, F.when(is_transfer, origin).otherwise(area)),
        "transfers_in": F.when(is_transfer, destination),
        "transfers_out": F.when(is_transfer, origin),
        "exits": F.when(is_spell_end, area),
    }
    bridge_entries = timeline_with_department.withColumn(
        "before", previous_area
    ).select(
        F.trunc("day", "quarter").alias("quarter_start"),
        explode_records(
            {"account": name, "area": area_expr}
            for name, area_expr in area_by_category.items()
        ),
    )
    quarterly_counts = (
        bridge_entries.filter(area.isNotNull())
        .groupBy(area, "quarter_start")
        .agg(
            *(
                F.count_if(F.col("account") == name).alias(name)
                for name in area_by_category
            )
        )
    )
    net_change = F.col("after") - F.col("before")
    closing_headcount = F.sum(net_change).over(
        Window.partitionBy(area).orderBy("quarter_start")
    )
    quarters_with_activity = quarterly_counts.filter(
        "hires + transfers_in + transfers_out + exits > 0 OR after != before"
    )
    return quarters_with_activity.select(
        *("area", "quarter_start"),
        (closing_headcount - net_change).alias("opening"),
        *("hires", "transfers_in", "transfers_out", "exits"),
        (net_change - F.expr("hires + transfers_in - transfers_out - exits")).alias(
            "corrections"
        ),
        closing_headcount.alias("closing"),
    )


def hire_cohort_retention(
    spells: DataFrame,
    as_of: DateLike | None = None,
    horizons: Sequence[int] = (90, 365, 730, 1095),
) -> DataFrame:
    """Compute retention per quarterly hire cohort and horizon, for spells old enough to reach it."""
    horizon = F.col("horizon_days")
    is_retained = F.isnull("end_date") | (F.col("spell_days") > horizon)
    eligible_spells = spells.withColumn(
        "horizon_days", F.explode(F.lit(list(horizons)))
    ).filter(dates.days_since("start_date", as_of) >= horizon)
    cohorts = eligible_spells.groupBy(
        F.trunc("start_date", "quarter").alias("cohort_start"), horizon
    ).agg(F.count("*").alias("eligible"), F.count_if(is_retained).alias("retained"))
    return cohorts.withColumn("retention", F.col("retained") / F.col("eligible"))


def retention_curve(spells_with_area: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per hiring department; open spells are censored.

    The curve is computed on a histogram of spell durations, whose size is bounded by the date range.
    """
    duration_histogram = (
        fill_defaults(spells_with_area, {"area": UNKNOWN_DEPARTMENT})
        .groupBy("area", "spell_days")
        .agg(F.count("*").alias("spells"), F.count("end_date").alias("exits"))
    )
    department_window = Window.partitionBy("area")
    at_risk_count = F.sum("spells").over(
        department_window.orderBy(F.desc("spell_days"))
    )
    risk_table = duration_histogram.select(
        "area", "spell_days", at_risk_count.alias("at_risk"), "exits"
    )
    conditional_survival = 1 - F.col("exits") / F.col("at_risk")
    return risk_table.filter(F.col("exits") > 0).withColumn(
        "survival",
        F.product(conditional_survival).over(department_window.orderBy("spell_days")),
    )


def _department_on(day: DateLike) -> Column:
    is_effective = (F.col("since") <= date_or_today(day)) & ~(
        F.col("until") <= date_or_today(day)
    ).eqNullSafe(True)
    return F.max(F.when(is_effective, F.col("area")))


def _yearly_flows(
    assignments: DataFrame, start_date: DateLike, end_date: DateLike
) -> DataFrame:
    """Build a year's transition edges for ``propagate``, with closing ``headcount`` on self-loops."""
    old_area = F.col("old")
    new_area = F.col("new")
    employee_count = F.col("people")
    employee_departments = assignments.groupBy("id").agg(
        _department_on(start_date).alias("old"), _department_on(end_date).alias("new")
    )
    transition_counts = materialize(
        employee_departments.groupBy(old_area, new_area).agg(
            F.count("*").alias("people")
        )
    )
    share = employee_count / F.col("origin_size")
    edges = with_group_aggregates(
        transition_counts, ["old"], origin_size=F.sum(employee_count)
    ).select(
        old_area,
        explode_records(
            [
                {
                    "source": old_area,
                    "target": new_area,
                    "share": share,
                    "before": 0,
                    "now": 0,
                },
                {
                    "source": old_area,
                    "target": old_area,
                    "share": 0.0,
                    "before": employee_count,
                    "now": 0,
                },
                {
                    "source": new_area,
                    "target": new_area,
                    "share": 0.0,
                    "before": 0,
                    "now": employee_count,
                },
            ]
        ),
    )
    is_new_department = (F.col("source") == F.col("target")) & (F.sum("before") == 0)
    return (
        edges.filter(F.isnotnull("source") & F.isnotnull("target"))
        .groupBy("source", "target")
        .agg(
            F.when(is_new_department, 1.0).otherwise(F.sum("share")).alias("weight"),
            sum_if(old_area.isNull(), "now").alias("inflow"),
            F.sum("now").alias("headcount"),
        )
    )


def headcount_projection(
    assignments: DataFrame, start_date: DateLike, end_date: DateLike, years: int = 5
) -> DataFrame:
    """Project each department's headcount, assuming the flows between two dates repeat yearly.

    Transfers and exits are applied as rates, and hires as absolute counts. A department that was
    empty on ``start_date`` has 100% retention. Year 0 is the headcount on ``end_date``.
    """
    flows = materialize(_yearly_flows(assignments, start_date, end_date))
    baseline = flows.filter(F.col("source") == F.col("target")).selectExpr(
        "target AS node", "CAST(headcount AS DOUBLE) AS amount"
    )
    projections = [baseline]
    for _ in range(years):
        projections.append(materialize(propagate(projections[-1], flows)))
    labelled_projections = (
        projection.selectExpr(
            "node AS area", f"{year} AS years_ahead", "amount AS headcount"
        )
        for year, projection in enumerate(projections)
    )
    return reduce(DataFrame.unionByName, labelled_projections)
