"""Internal mobility reports: promotions between roles and transfers between departments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize
from stafflake.functions.dates import DAYS_PER_YEAR, date_or_today, days_since
from stafflake.functions.events import get_detail, is_event_type
from stafflake.functions.metrics import age_band
from stafflake.labels import HIRE, PROMOTION, TRANSFER, UNKNOWN_ROLE
from stafflake.operators import graphs
from stafflake.operators.aggregates import day_statistics, with_group_aggregates
from stafflake.operators.flows import page_rank
from stafflake.operators.joins import attach
from stafflake.operators.rows import filter_event_type, require_not_null
from stafflake.plans.fact import employee_profiles, is_active
from stafflake.schemas import EVENT_DATE, HIRE_DATE


def _movement_edges(
    movements: DataFrame, event_type: str, source_key: str, target_key: str
) -> DataFrame:
    edges = filter_event_type(movements, event_type).select(
        "id",
        EVENT_DATE,
        get_detail(source_key).alias("source"),
        get_detail(target_key).alias("target"),
    )
    return require_not_null(edges, ["source", "target"])


def promotion_edges(movements: DataFrame) -> DataFrame:
    """Return an edge from ``source`` to ``target`` for each promotion with both roles set."""
    return _movement_edges(movements, PROMOTION, "cargo_anterior", "novo_cargo")


def time_to_promotion(movements: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Compute the mean and median days since the last hire or promotion, per previous role."""
    past_events = filter_event_type(movements, HIRE, PROMOTION).filter(
        F.col(EVENT_DATE) <= date_or_today(as_of)
    )
    previous_date = F.lag(EVENT_DATE).over(Window.partitionBy("id").orderBy(EVENT_DATE))
    dates = past_events.select("id", EVENT_DATE).distinct()
    gaps = dates.withColumn("wait", F.datediff(EVENT_DATE, previous_date)).filter(
        F.isnotnull("wait")
    )
    promotions = filter_event_type(past_events, PROMOTION).select(
        "id", EVENT_DATE, get_detail("cargo_anterior").alias("cargo_anterior")
    )
    wait_times = attach(promotions, gaps.hint("merge"), ["id", EVENT_DATE], "inner")
    statistics = day_statistics(
        wait_times, ["cargo_anterior"], "wait", {"median_days": 0.5}
    )
    return statistics.withColumnsRenamed(
        {"row_count": "promotions", "mean": "mean_days"}
    )


def internal_fill_rate(
    movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compute the share of openings filled by promotion rather than hire, per year and role."""
    past_events = filter_event_type(movements, HIRE, PROMOTION).filter(
        F.col(EVENT_DATE) <= date_or_today(as_of)
    )
    role = F.when(is_event_type(HIRE), get_detail("cargo")).otherwise(
        get_detail("novo_cargo")
    )
    promotions = F.count_if(is_event_type(PROMOTION))
    return past_events.groupBy(
        F.year(EVENT_DATE).alias("event_year"),
        F.coalesce(role, F.lit(UNKNOWN_ROLE)).alias("cargo"),
    ).agg(
        F.count_if(is_event_type(HIRE)).alias("hires"),
        promotions.alias("promotions"),
        (promotions / F.count("*")).alias("internal_share"),
    )


def promotion_rates_by_age(
    employees: DataFrame, movements: DataFrame, as_of: DateLike | None = None
) -> DataFrame:
    """Compare each age band's promotion rate over the past year with its department's rate.

    Includes only active employees hired before that year began. ``lift`` is null for a
    department with no promotions.
    """
    in_past_year = days_since(EVENT_DATE, as_of).between(0, DAYS_PER_YEAR - 1)
    was_promoted = F.bool_or(is_event_type(PROMOTION) & in_past_year).alias(
        "was_promoted"
    )
    eligible = employee_profiles(employees, movements, as_of, was_promoted).filter(
        is_active() & (days_since(HIRE_DATE, as_of) >= DAYS_PER_YEAR)
    )
    band_counts = eligible.groupBy(
        "area", age_band(F.col("idade")).alias("age_band")
    ).agg(F.count("*").alias("employees"), F.count_if("was_promoted").alias("promoted"))
    department_window = Window.partitionBy("area")
    rate = F.col("promoted") / F.col("employees")
    department_rate = F.sum("promoted").over(department_window) / F.sum(
        "employees"
    ).over(department_window)
    return band_counts.withColumns(
        {"promotion_rate": rate, "lift": F.try_divide(rate, department_rate)}
    )


def transfer_flows(movements: DataFrame) -> DataFrame:
    """Count transfers per ordered department pair, with share of source outflow and net flow."""
    source = F.col("source")
    target = F.col("target")
    transfers = F.col("transfers")
    edges = _movement_edges(movements, TRANSFER, "area_anterior", "nova_area").filter(
        source != target
    )
    pair_counts = edges.groupBy(source, target).agg(
        F.count("*").alias("transfers"), F.count_distinct("id").alias("id_count")
    )
    undirected_window = Window.partitionBy(
        F.least(source, target), F.greatest(source, target)
    )
    return with_group_aggregates(
        pair_counts, ["source"], outgoing=F.sum(transfers)
    ).select(
        source.alias("area_anterior"),
        target.alias("nova_area"),
        transfers,
        "id_count",
        (transfers / F.col("outgoing")).alias("share"),
        (2 * transfers - F.sum(transfers).over(undirected_window)).alias(
            "net_transfers"
        ),
    )


def department_attraction(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score departments as transfer destinations using PageRank over ``transfer_flows``."""
    edges = flows.selectExpr(
        "area_anterior AS source", "nova_area AS target", "share AS weight"
    )
    return page_rank(edges, damping).withColumnRenamed("node", "area")


def promotion_ladder_distances(movements: DataFrame) -> DataFrame:
    """Return the shortest path length, in promotions, from each role to each reachable role."""
    return graphs.shortest_paths(promotion_edges(movements)).withColumnsRenamed(
        {"source": "from_role", "target": "to_role", "steps": "min_steps"}
    )


def role_families(fact: DataFrame, movements: DataFrame) -> DataFrame:
    """Group roles by connected component of the promotion graph, named after its minimum role."""
    edges = materialize(
        promotion_edges(movements).select("source", "target").distinct()
    )
    members = graphs.connected_components(edges).selectExpr(
        "node AS cargo", "component AS family"
    )
    families = with_group_aggregates(members, ["family"], family_size=F.count("*"))

    role_occurrences = fact.select("cargo", is_active().alias("active")).unionByName(
        edges.select(F.explode(F.array("source", "target")).alias("cargo")),
        allowMissingColumns=True,
    )
    roles = role_occurrences.groupBy("cargo").agg(
        F.count_if("active").alias("active_employees")
    )
    return attach(roles, families, ["cargo"]).select(
        "cargo",
        F.coalesce("family", "cargo").alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        "active_employees",
    )
