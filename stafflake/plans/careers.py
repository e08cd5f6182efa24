"""Career history derived from events: employment periods, roles and departments.

Temporary staff share ids, so the events can be heavily skewed by id. Every function here first
aggregates the events to one row per id and date, or per id, date and type. Window partition sizes
are then bounded by the number of dates, and the input does not need to be deduplicated.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.functions.dates import date_or_today, days_since
from stafflake.functions.events import get_detail, is_event_type
from stafflake.labels import EVENT_TYPES, HIRE, POSITION_DEFAULTS, TERMINATION, TRANSFER
from stafflake.operators.joins import join_by_id
from stafflake.operators.rows import fill_defaults, filter_event_type
from stafflake.schemas import EVENT_DATE, EVENT_TYPE, HIRE_DATE


def _daily_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("day")


def career_timeline(
    movements: DataFrame,
    as_of: DateLike | None = None,
    employees: DataFrame | None = None,
) -> DataFrame:
    """Return each id's state on every ``day`` on which it has an event, up to ``as_of``.

    If ``employees`` is given, its hire dates also count as hire events. The other columns are:

    - ``terminated`` and ``motivo``: whether the day has a termination, and the minimum reason
    - ``last_hire``: the latest hire date up to that day
    - ``cargo`` and ``area``: the forward-filled role and department, null until first set
    - ``starts`` and ``ends``: whether an employment spell starts or ends; within a day, hires
      are ordered before terminations
    - ``at_work``: whether a spell is open at the end of the day
    - ``transfer``: the day's minimum transfer, as a ``destination`` and a nullable ``origin``

    Spark's column pruning skips the computation of any column the caller does not use.
    """
    events = movements.select(
        "id", F.col(EVENT_DATE).alias("day"), EVENT_TYPE, "detalhes"
    )
    if employees is not None:
        hires = employees.select(
            "id", F.col(HIRE_DATE).alias("day"), F.lit(HIRE).alias(EVENT_TYPE)
        )
        events = events.unionByName(hires, allowMissingColumns=True)
    past_events = events.filter(F.col("day") <= date_or_today(as_of))
    destination = get_detail("nova_area")
    transfer = F.struct(
        destination.alias("destination"), get_detail("area_anterior").alias("origin")
    )
    daily_events = past_events.groupBy("id", "day").agg(
        F.bool_or(is_event_type(HIRE)).alias("hired"),
        F.bool_or(is_event_type(TERMINATION)).alias("terminated"),
        F.min(F.when(is_event_type(TERMINATION), get_detail("motivo"))).alias("motivo"),
        F.coalesce(F.min(get_detail("novo_cargo")), F.min(get_detail("cargo"))).alias(
            "named_role"
        ),
        F.coalesce(F.min(get_detail("nova_area")), F.min(get_detail("area"))).alias(
            "named_department"
        ),
        F.min(
            F.when(is_event_type(TRANSFER) & destination.isNotNull(), transfer)
        ).alias("transfer"),
    )

    hired = F.col("hired")
    terminated = F.col("terminated")
    running_window = _daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = _daily_window().rowsBetween(Window.unboundedPreceding, -1)
    is_open_after = F.when(hired | terminated, ~terminated)
    was_open = F.col("was_open")
    forward_filled = daily_events.withColumns(
        {
            "last_hire": F.max(F.when(hired, F.col("day"))).over(running_window),
            "cargo": F.last("named_role", ignorenulls=True).over(running_window),
            "area": F.last("named_department", ignorenulls=True).over(running_window),
            "was_open": F.last(is_open_after, ignorenulls=True)
            .over(preceding_window)
            .eqNullSafe(True),
        }
    )
    return forward_filled.select(
        *(
            "id",
            "day",
            "terminated",
            "motivo",
            "last_hire",
            "cargo",
            "area",
            "transfer",
        ),
        (hired & ~was_open).alias("starts"),
        (terminated & (hired | was_open)).alias("ends"),
        (~terminated & (hired | was_open)).alias("at_work"),
    )


def employment_spells(
    employees: DataFrame,
    movements: DataFrame,
    as_of: DateLike | None = None,
    with_area: bool = False,
) -> DataFrame:
    """Build numbered employment spells from hires, terminations and rehires.

    An open spell has a null ``end_date`` and is measured up to ``as_of``. ``with_area`` adds the
    department on the start date according to the events, or null if unknown.
    """
    if not with_area:
        movements = filter_event_type(movements, HIRE, TERMINATION)
    boundaries = career_timeline(movements, as_of, employees).filter(
        F.col("starts") | F.col("ends")
    )
    end_date = F.when(F.col("ends"), F.col("day")).otherwise(
        F.lead("day").over(_daily_window())
    )
    spell_no = F.count_if("starts").over(_daily_window()).cast("int")
    spells = boundaries.withColumns(
        {"spell_no": spell_no, "end_date": end_date}
    ).filter("starts")
    return spells.select(
        "id",
        "spell_no",
        F.col("day").alias("start_date"),
        "end_date",
        days_since("day", F.coalesce("end_date", date_or_today(as_of))).alias(
            "spell_days"
        ),
        *(["area"] if with_area else []),
    )


def career_breaks(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return each closed spell's exit reason and ``days_away`` until rehire (null if none)."""
    timeline = career_timeline(
        filter_event_type(movements, HIRE, TERMINATION), as_of, employees
    )
    days_away = F.datediff(F.lead("day").over(_daily_window()), "day")
    breaks = (
        timeline.filter("starts OR ends")
        .withColumn("days_away", days_away)
        .filter("ends")
    )
    return breaks.select("id", F.col("day").alias("exit_date"), "motivo", "days_away")


def position_history(movements: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Return each id's role and department from ``valid_from`` to ``valid_to`` (exclusive)."""
    unchanged = [
        F.col(name).eqNullSafe(F.lag(name).over(_daily_window()))
        for name in ("cargo", "area")
    ]
    timeline = career_timeline(movements, as_of)
    changes = timeline.withColumn("changed", ~(unchanged[0] & unchanged[1])).filter(
        "changed"
    )
    valid_to = F.lead("day").over(_daily_window())
    return changes.select(
        "id",
        F.col("day").alias("valid_from"),
        valid_to.alias("valid_to"),
        "cargo",
        "area",
    )


def employee_state_from_events(
    movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Return an ``events`` struct per id: first hire date, latest role and latest department."""
    state = F.struct(
        F.min("last_hire").alias(HIRE_DATE),
        F.max_by("cargo", "day").alias("cargo"),
        F.max_by("area", "day").alias("area"),
    )
    return career_timeline(movements, as_of).groupBy("id").agg(state.alias("events"))


def career_timeline_with_department(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Extend ``career_timeline`` with the next event date, ``until``, and a non-null ``area``.

    Falls back to the department in the export until an event sets one.
    """
    timeline = career_timeline(movements, as_of, employees)
    export_departments = employees.select("id", F.col("area").alias("listed_area"))
    joined = join_by_id(
        timeline.withColumn("until", F.lead("day").over(_daily_window())),
        export_departments,
    )
    area = F.coalesce("area", "listed_area", F.lit(POSITION_DEFAULTS["area"]))
    return joined.withColumn("area", area).drop("listed_area")


def department_stays(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Split employment into single-department intervals using ``career_timeline_with_department``.

    Each interval runs from ``since`` to ``until`` (exclusive), which is null while it is open.
    """
    stays = career_timeline_with_department(employees, movements, as_of).filter(
        "at_work"
    )
    return stays.select("id", "area", F.col("day").alias("since"), "until")


def former_employees(
    employees: DataFrame,
    movements: DataFrame,
    left_before: DateLike,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Return ids whose last spell ended before ``left_before``, with no events on or after it."""
    cutoff = date_or_today(left_before)
    last_end = F.max_by("end_date", "spell_no").alias("last_end")
    end_dates = (
        employment_spells(employees, movements, as_of).groupBy("id").agg(last_end)
    )
    recent_ids = movements.filter(F.col(EVENT_DATE) >= cutoff).select("id").distinct()
    return join_by_id(
        end_dates.filter(F.col("last_end") < cutoff).select("id"),
        recent_ids,
        "left_anti",
    )


def exit_records(movements: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Return the reason, role, department and days since hire per id and termination date."""
    terminations = career_timeline(movements, as_of).filter("terminated")
    return fill_defaults(terminations, POSITION_DEFAULTS).select(
        "id",
        F.col("day").alias("exit_date"),
        "motivo",
        "cargo",
        "area",
        F.datediff("day", "last_hire").alias("days_since_hire"),
    )


def _distinct_career_events(movements: DataFrame) -> DataFrame:
    dated_events = filter_event_type(movements, *EVENT_TYPES).filter(
        F.isnotnull(EVENT_DATE)
    )
    return dated_events.select("id", EVENT_DATE, EVENT_TYPE).distinct()


def _event_order_window() -> WindowSpec:
    event_type_order = F.array_position(F.lit(list(EVENT_TYPES)), F.col(EVENT_TYPE))
    return Window.partitionBy("id").orderBy(EVENT_DATE, event_type_order)


def movement_sequence_violations(movements: DataFrame) -> DataFrame:
    """Find events that are invalid given the id's most recent prior hire or termination."""
    preceding_window = _event_order_window().rowsBetween(Window.unboundedPreceding, -1)
    state_change = F.when(
        is_event_type(HIRE) | is_event_type(TERMINATION),
        F.struct(
            is_event_type(HIRE).alias("employed"), F.col(EVENT_DATE).alias("since")
        ),
    )
    employed = F.col("state.employed")
    violation = (
        F.when(is_event_type(HIRE), F.when(employed, "hired_twice"))
        .when(employed.isNull(), "never_hired")
        .when(~employed, "after_termination")
    )
    events = _distinct_career_events(movements).withColumn(
        "state", F.last(state_change, True).over(preceding_window)
    )
    flagged = events.withColumns(
        {"fault": violation, "state_since": F.col("state.since")}
    )
    return flagged.filter(F.isnotnull("fault")).drop("state")


def career_patterns(movements: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Count each sequence of three consecutive event types, with its id count and mean duration."""
    events = _distinct_career_events(
        movements.filter(F.col(EVENT_DATE) <= date_or_today(as_of))
    )
    window = _event_order_window()
    trigrams = events.select(
        "id",
        F.col(EVENT_TYPE).alias("first_type"),
        F.lead(EVENT_TYPE, 1).over(window).alias("second_type"),
        F.lead(EVENT_TYPE, 2).over(window).alias("third_type"),
        F.datediff(F.lead(EVENT_DATE, 2).over(window), EVENT_DATE).alias("days"),
    ).filter(F.isnotnull("third_type"))
    return trigrams.groupBy("first_type", "second_type", "third_type").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("id").alias("id_count"),
        F.avg("days").alias("mean_days"),
    )
