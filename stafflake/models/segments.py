"""K-means segmentation of active employees by age, time in role and mobility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.days import DateLike
from stafflake.frames import materialize, create_small_df
from stafflake.functions.metrics import is_plausible_age
from stafflake.functions.numbers import clip
from stafflake.operators.clustering import k_means, nearest_centre
from stafflake.plans.fact import active_in_role
from stafflake.schemas import DOUBLE, MOVEMENT_COUNT, TEXT, record
from stafflake.sinks.parquet import overwrite_table

FEATURES = ("age", "days_in_role", "movements")
SCALING_SCHEMA = record(feature=TEXT, mean=DOUBLE, deviation=DOUBLE)

_MAX_DAYS_IN_ROLE = 3650
_MAX_MOVEMENTS = 10


def _build_features(fact: DataFrame, as_of: DateLike | None) -> DataFrame:
    eligible = active_in_role(fact, as_of).filter(is_plausible_age(F.col("idade")))
    return eligible.select(
        "id",
        F.col("idade").alias("age"),
        clip(F.col("days_in_role"), 0, _MAX_DAYS_IN_ROLE).alias("days_in_role"),
        clip(F.col(MOVEMENT_COUNT), 0, _MAX_MOVEMENTS).alias("movements"),
    )


def _compute_scaling(employees: DataFrame) -> list[tuple[str, float, float]]:
    moments = employees.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    )
    return [
        (name, *stats) for name, stats in zip(FEATURES, moments.first(), strict=True)
    ]


def _standardise_features(scaling: list[tuple[str, float, float]]) -> Column:
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling
        )
    )


def segment_workforce(
    fact: DataFrame,
    output_dir: str,
    as_of: DateLike | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Assign a zero-based ``segment`` to each active employee with a plausible age and a known date.

    Writes the feature ``scaling`` and the ``centres`` (each segment's size and feature means) to
    ``output_dir``. Features are clipped integers, so clustering runs on their distinct
    combinations: at most 3.5 million, regardless of workforce size.
    """
    employees = materialize(_build_features(fact, as_of))
    scaling = _compute_scaling(employees)
    feature_vector = _standardise_features(scaling)
    feature_counts = employees.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
    points = feature_counts.select(feature_vector.alias("point"), "weight")
    centres = k_means(points, len(FEATURES), num_segments)

    scaled = employees.withColumn("point", feature_vector)
    assigned = scaled.withColumn(
        "segment", nearest_centre(centres) if centres else F.lit(0)
    )
    profiles = assigned.groupBy("segment").agg(
        F.count("*").alias("employees"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    overwrite_table(
        create_small_df(fact.sparkSession, scaling, SCALING_SCHEMA),
        f"{output_dir}/scaling",
    )
    overwrite_table(profiles, f"{output_dir}/centres")
    return assigned.select("id", "segment")
