"""Logistic regression models of one-year attrition, trained on ``fact_at_cutoffs`` rows."""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake import files
from stafflake.days import DateLike
from stafflake.errors import NotConvergedError
from stafflake.frames import materialize, create_small_df
from stafflake.functions.dates import date_or_today
from stafflake.functions.numbers import clip
from stafflake.schemas import DOUBLE, INT, LONG, TEXT, record
from stafflake.sinks.parquet import overwrite_table, materialize_table

# Cap features so that placeholder dates and ids shared by many people do not dominate the fit.
FEATURE_EXPRESSIONS = {
    "age_decades": "age / 10",
    "tenure_years": "least(tenure_days / 365, 10)",
    "role_years": "least(days_in_role / 365, 10)",
    "movements": "least(movements, 10)",
}
METRICS_SCHEMA = record(employees=LONG, log_loss=DOUBLE, area_under_roc=DOUBLE)
ODDS_RATIO_SCHEMA = record(term=TEXT, odds_ratio=DOUBLE, observations=LONG)

_INPUT_SCHEMA = record(age=INT, tenure_days=INT, days_in_role=INT, movements=LONG)
_WEIGHTED_CASE_SCHEMA = record(
    *_INPUT_SCHEMA, label=DOUBLE, weight=LONG, year_effect=DOUBLE
)
_MIN_PROBABILITY = 1e-6
_WEAK_REG_PARAM = 1e-4
_MOST_STEPS = 100

_log = logging.getLogger(__name__)


def _aggregate_weighted_cases(rows: DataFrame, year_effect: Column) -> DataFrame:
    """Aggregate rows with identical features into one weighted case labelled with their attrition rate."""
    return rows.groupBy(*_INPUT_SCHEMA.names, year_effect.alias("year_effect")).agg(
        F.avg(F.col("left_within_year").cast("double")).alias("label"),
        F.count("*").alias("weight"),
    )


def _log_odds(leavers: int, employees: int) -> float:
    return math.log((leavers + 0.5) / (employees - leavers + 0.5))


def _year_effect(history: DataFrame) -> Column:
    """Return the attrition log odds for each row's cutoff minus the overall log odds."""
    counts = (
        history.groupBy("cutoff")
        .agg(F.count_if("left_within_year"), F.count("*"))
        .collect()
    )
    baseline = _log_odds(sum(row[1] for row in counts), sum(row[2] for row in counts))
    effects = (
        F.when(
            F.col("cutoff") == date_or_today(cutoff),
            _log_odds(leavers, employees) - baseline,
        )
        for cutoff, leavers, employees in counts
    )
    return F.coalesce(*effects, F.lit(0.0))


def _fit_pipeline(cases: DataFrame, usual_age: float, penalty: float) -> PipelineModel:
    """Fit a pipeline that includes feature preprocessing, so that it can score raw inputs."""
    terms = ", ".join(
        f"{formula} AS term_{name}" for name, formula in FEATURE_EXPRESSIONS.items()
    )
    impute_sql = (
        f"SELECT * EXCEPT (age), coalesce(age, {usual_age}D) AS age FROM __THIS__"
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms} FROM ({impute_sql})"),
        VectorAssembler(
            inputCols=[f"term_{name}" for name in FEATURE_EXPRESSIONS],
            outputCol="features",
        ),
        GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            offsetCol="year_effect",
            regParam=penalty,
            tol=1e-8,
            maxIter=_MOST_STEPS,
        ),
    ]
    model = Pipeline(stages=stages).fit(cases)
    if model.stages[-1].summary.numIterations >= _MOST_STEPS:
        raise NotConvergedError(f"the fit did not converge in {_MOST_STEPS} steps")
    return model


def train(history: DataFrame, path: str) -> None:
    """Train the attrition model on labelled rows and save it to ``path``.

    Each year's attrition rate is modelled as an offset, so that layoffs are not attributed to the
    features of that year's employees. Missing ages are imputed with the mean. A pseudo-observation
    with label 0.5 and weak regularisation keep coefficients finite on tiny or single-class data.
    """
    files.require_safe_to_overwrite(history.sparkSession, path, ("metadata", "stages"))
    cases = materialize(_aggregate_weighted_cases(history, _year_effect(history)))
    known_age_weight = F.sum(F.when(F.isnotnull("age"), F.col("weight")))
    (mean_age,) = cases.agg(
        F.sum(F.col("age") * F.col("weight")) / known_age_weight
    ).first()
    pseudo_observation = create_small_df(
        history.sparkSession, [(None, 0, 0, 0, 0.5, 1, 0.0)], _WEIGHTED_CASE_SCHEMA
    )
    model = _fit_pipeline(
        cases.unionByName(pseudo_observation), mean_age or 0.0, _WEAK_REG_PARAM
    )
    model.write().overwrite().save(path)


def score(rows: DataFrame, path: str) -> DataFrame:
    """Replace the feature columns with a saved model's ``leave_probability`` for an average year."""
    passthrough_cols = [
        name for name in rows.columns if name not in _INPUT_SCHEMA.names
    ]
    probability = clip(F.col("prediction"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    scored = PipelineModel.load(path).transform(
        rows.withColumn("year_effect", F.lit(0.0))
    )
    return scored.select(*passthrough_cols, probability.alias("leave_probability"))


def evaluate(scores: DataFrame) -> DataFrame:
    """Return a single row with the count, log loss and ROC AUC of scored, labelled rows."""
    label = F.col("left_within_year")
    probability = F.col("leave_probability")
    loss = -F.log(F.when(label, probability).otherwise(1 - probability))
    employees, leavers, log_loss = scores.agg(
        F.count("*"), F.count_if(label), F.avg(loss)
    ).first()
    auc = None
    if 0 < leavers < employees:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="leave_probability", numBins=0
        )
        auc = evaluator.evaluate(scores.withColumn("label", label.cast("double")))
    return create_small_df(
        scores.sparkSession, [(employees, log_loss, auc)], METRICS_SCHEMA
    )


def train_and_evaluate(
    snapshots: DataFrame, held_out: DateLike, output_dir: str
) -> DataFrame:
    """Train on cutoffs before ``held_out`` and return the scores for the held-out cutoff.

    Writes the ``model``, ``scores`` and ``metrics`` to ``output_dir``.
    """
    rows = materialize(
        snapshots.select("cutoff", "id", *_INPUT_SCHEMA.names, "left_within_year")
    )
    train(rows.filter(F.col("cutoff") < date_or_today(held_out)), f"{output_dir}/model")
    scored = score(
        rows.filter(F.col("cutoff") == date_or_today(held_out)), f"{output_dir}/model"
    )
    output = scored.select("id", "leave_probability", "left_within_year")
    scores = materialize_table(output, f"{output_dir}/scores")
    overwrite_table(evaluate(scores), f"{output_dir}/metrics")
    return scores


def estimate_odds_ratios(snapshots: DataFrame) -> DataFrame:
    """Estimate each term's per-unit odds ratio by unpenalised maximum likelihood.

    Rows with a null age are excluded. The ratios are null if the likelihood has no maximum, for
    example when nobody left or a term perfectly separates the classes.
    """
    cases = materialize(
        _aggregate_weighted_cases(
            snapshots.filter(F.isnotnull("age")), year_effect=F.lit(0.0)
        )
    )
    observations, mean_label = cases.agg(F.sum("weight"), F.avg("label")).first()
    names = ["intercept", *FEATURE_EXPRESSIONS]
    coefficients = [None] * len(names)
    if observations and 0 < mean_label < 1:
        try:
            model = _fit_pipeline(cases, usual_age=0.0, penalty=0.0).stages[-1]
            coefficients = [model.intercept, *map(float, model.coefficients)]
        except NotConvergedError as error:
            _log.warning("no odds ratios: %s", error)
    rows = [
        (*term, observations or 0) for term in zip(names, coefficients, strict=True)
    ]
    log_odds_ratios = create_small_df(snapshots.sparkSession, rows, ODDS_RATIO_SCHEMA)
    return log_odds_ratios.withColumn("odds_ratio", F.exp("odds_ratio"))
