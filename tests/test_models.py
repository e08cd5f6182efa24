"""Test models and estimates against exact results and simple baselines on holdout data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stafflake.errors import UnsafeOverwriteError, NotConvergedError
from stafflake.frames import create_small_df
from stafflake.labels import PROMOTION
from stafflake.models import attrition
from stafflake.models.exit_forecast import forecast_exits
from stafflake.models.next_role import recommend_next_roles
from stafflake.models.segments import segment_workforce
from stafflake.plans.fact import employee_fact
from stafflake.plans.silver import clean_employees, clean_movements
from stafflake.queries import careers, models, workforce
from stafflake.queries.dataset import Dataset
from stafflake.queries.portable_sql import get_sql
from stafflake.schemas import BOOLEAN, DATE, INT, LONG, record
from tests.support import (
    row_multiset,
    employee,
    event,
    make_export_df,
    make_feed_df,
    run_sql,
)

HOLDOUT_CUTOFF = date(2024, 9, 24)
CUTOFF_FEATURES_SCHEMA = record(
    cutoff=DATE,
    id=LONG,
    age=INT,
    tenure_days=INT,
    days_in_role=INT,
    movements=LONG,
    left_within_year=BOOLEAN,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(query_name, data_dir):
    columns, rows = run_sql(get_sql(query_name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def area_under_roc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_attrition_model_performance_on_holdout_year(spark, medium_dir, tmp_path):
    history_df = workforce.fact_at_cutoffs(spark, medium_dir)
    scores_pdf = attrition.train_and_evaluate(
        history_df, HOLDOUT_CUTOFF, str(tmp_path)
    ).toPandas()
    history_pdf = table("fact_at_cutoffs", medium_dir)
    train_pdf = history_pdf[history_pdf.cutoff < HOLDOUT_CUTOFF]
    holdout_pdf = history_pdf[history_pdf.cutoff == HOLDOUT_CUTOFF].merge(
        scores_pdf, on=["id", "left_within_year"]
    )
    assert (
        len(holdout_pdf)
        == len(scores_pdf)
        == (history_pdf.cutoff == HOLDOUT_CUTOFF).sum()
    )

    labels = holdout_pdf.left_within_year
    probabilities = holdout_pdf.leave_probability
    age_baseline = -holdout_pdf.age.fillna(train_pdf.age.mean())
    assert log_loss(probabilities, labels) < log_loss(
        train_pdf.left_within_year.mean(), labels
    )
    assert (
        area_under_roc(probabilities, labels)
        >= area_under_roc(age_baseline, labels) - 0.03
    )
    saved_metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert saved_metrics.log_loss == pytest.approx(log_loss(probabilities, labels))
    assert saved_metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    label = F.col("left_within_year")
    flipped_df = workforce.fact_at_cutoffs(spark, odd_dir).withColumn(
        "left_within_year",
        F.when(F.col("cutoff") == HOLDOUT_CUTOFF, ~label).otherwise(label),
    )
    original_scores_df = models.attrition_model(spark, odd_dir)
    flipped_scores_df = attrition.train_and_evaluate(
        flipped_df, HOLDOUT_CUTOFF, str(tmp_path)
    )
    columns = "id", "leave_probability"
    expected = dict(original_scores_df.select(*columns).collect())
    assert dict(flipped_scores_df.select(*columns).collect()) == pytest.approx(expected)


def test_layoff_year_does_not_confound_age_effect(spark, tmp_path):
    cohorts = [
        (date(2022, 9, 24), 30, 5),
        (date(2023, 9, 24), 50, 60),
        (HOLDOUT_CUTOFF, 30, 5),
    ]
    rows = [
        (cutoff, employee_id, age, 400, 400, 1, employee_id < num_leavers)
        for cutoff, age, num_leavers in [*cohorts, (HOLDOUT_CUTOFF, 50, 5)]
        for employee_id in range(100)
    ]
    scores_df = attrition.train_and_evaluate(
        create_small_df(spark, rows, CUTOFF_FEATURES_SCHEMA),
        HOLDOUT_CUTOFF,
        str(tmp_path),
    )
    min_score, max_score = scores_df.agg(
        F.min("leave_probability"), F.max("leave_probability")
    ).first()
    assert max_score - min_score < 0.05


@pytest.mark.parametrize(
    "history",
    [[], [(None, False)] * 3, [(20, True), (50, False)]],
    ids=["no history", "one outcome", "separable"],
)
def test_attrition_model_handles_degenerate_training_data(spark, tmp_path, history):
    rows = [
        (date(2023, 9, 24), n, age, 400, 400, 1, label)
        for n, (age, label) in enumerate(history)
    ]
    history_df = create_small_df(
        spark,
        [*rows, (HOLDOUT_CUTOFF, 9, None, 10, 10, 0, False)],
        CUTOFF_FEATURES_SCHEMA,
    )
    assert (
        0
        < attrition.train_and_evaluate(
            history_df, HOLDOUT_CUTOFF, str(tmp_path)
        ).first()[1]
        < 1
    )
    assert attrition.estimate_odds_ratios(history_df).count() == 5


def test_roc_auc_is_computed_without_downsampling(spark):
    scores_df = spark.range(5000, numPartitions=1).selectExpr(
        "(id + 1) / 5002 AS leave_probability",
        "pmod(hash(id), 9000) < id AS left_within_year",
    )
    scores_pdf = scores_df.toPandas()
    exact_auc = area_under_roc(
        scores_pdf.leave_probability, scores_pdf.left_within_year
    )
    assert attrition.evaluate(scores_df).first().area_under_roc == pytest.approx(
        exact_auc, abs=1e-12
    )


def test_unconverged_fit_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(attrition, "_MOST_STEPS", 2)
    rows = [
        (HOLDOUT_CUTOFF, n, 20 + n, 37 * n % 999, 91 * n % 777, n % 4, n % 5 == 0)
        for n in range(40)
    ]
    history_df = create_small_df(spark, rows, CUTOFF_FEATURES_SCHEMA)
    with pytest.raises(NotConvergedError):
        attrition.train(history_df, str(tmp_path))
    assert row_multiset(attrition.estimate_odds_ratios(history_df), "odds_ratio") == {
        (None,): 5
    }


def test_training_overwrites_only_model_directories(spark, tmp_path):
    history_df = create_small_df(
        spark, [(HOLDOUT_CUTOFF, 1, 30, 400, 400, 1, False)], CUTOFF_FEATURES_SCHEMA
    )
    for _ in range(2):
        attrition.train(history_df, f"{tmp_path}/model")
    with pytest.raises(UnsafeOverwriteError):
        attrition.train(history_df, str(tmp_path))


def test_odds_ratios_match_maximum_likelihood_estimates(spark, medium_dir):
    pdf = table("fact_at_cutoffs", medium_dir).dropna(subset="age")
    capped_features = np.minimum(
        [pdf.tenure_days / 365, pdf.days_in_role / 365, pdf.movements], 10
    )
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf.age / 10, *capped_features])
    weights = np.zeros(5)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (pdf.left_within_year.values - probs)
        )

    fitted = models.attrition_drivers(spark, medium_dir).collect()
    expected = dict(
        zip(["intercept", *attrition.FEATURE_EXPRESSIONS], np.exp(weights), strict=True)
    )
    assert {row.term: row.odds_ratio for row in fitted} == pytest.approx(
        expected, rel=1e-8
    )
    assert {row.observations for row in fitted} == {len(pdf)}


def squared_error(points, groups):
    return ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()


def test_segments_are_compact_and_converged(spark, folder):
    employees_pdf = (
        table("active_in_role", folder)
        .query("14 <= idade <= 100")
        .set_index("id")
        .sort_index()
    )
    features = pd.concat(
        [
            employees_pdf.idade,
            employees_pdf.days_in_role.clip(0, 3650),
            employees_pdf.total_movimentacoes.clip(0, 10),
        ],
        axis=1,
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    segments = (
        models.workforce_segments(spark, folder)
        .toPandas()
        .set_index("id")
        .segment.sort_index()
    )
    assert list(segments.index) == list(employees_pdf.index)
    assert set(segments) == set(range(5))

    centroids = scaled_features.groupby(segments).mean().to_numpy()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == segments).mean() >= 0.95
    for feature in scaled_features:
        quintiles = pd.qcut(
            scaled_features[feature].rank(method="first"), 5, labels=False
        )
        assert squared_error(scaled_features, segments) <= squared_error(
            scaled_features, quintiles
        )


@pytest.mark.parametrize(
    ("ages", "sizes"),
    [
        ([], []),
        ([30, 30, 60], [1, 2]),
        ([30] * 40 + [40, 50, 60, 70], [1, 1, 1, 1, 40]),
    ],
)
def test_segmentation_handles_few_distinct_points(spark, tmp_path, ages, sizes):
    employees_df = make_export_df(
        spark, *(employee(i, age=str(age)) for i, age in enumerate(ages))
    )
    fact_df = employee_fact(
        clean_employees(employees_df),
        clean_movements(make_feed_df(spark)),
        HOLDOUT_CUTOFF,
    )
    segments_df = segment_workforce(fact_df, str(tmp_path), HOLDOUT_CUTOFF)
    assert sorted(row_multiset(segments_df, "segment").values()) == sizes
    centroids_df = spark.read.parquet(f"{tmp_path}/centres")
    assert sorted(row.employees for row in centroids_df.collect()) == sizes
    assert spark.read.parquet(f"{tmp_path}/scaling").count() == 3


def sort_by_frequency(counts):
    return sorted(counts, key=lambda role: (-counts[role], role))


def test_recommends_most_frequent_next_roles(spark, folder):
    transition_counts = defaultdict(Counter)
    overall_counts = Counter()
    for row in table("trimmed_events", folder).itertuples():
        old_role = row.cargo_anterior
        new_role = row.novo_cargo
        if (
            row.kind == PROMOTION
            and row.day
            and row.day <= HOLDOUT_CUTOFF
            and old_role
            and new_role
            and old_role != new_role
        ):
            transition_counts[old_role][new_role] += 1
            overall_counts[new_role] += 1
    expected = Counter()
    for role, counts in transition_counts.items():
        ranked_roles = dict.fromkeys(
            sort_by_frequency(counts) + sort_by_frequency(overall_counts)
        )
        top_roles = [next_role for next_role in ranked_roles if next_role != role][:3]
        expected.update(
            (role, rank, next_role) for rank, next_role in enumerate(top_roles, 1)
        )
    assert row_multiset(models.next_role_recommendation(spark, folder)) == expected


def test_hit_rate_counts_holdout_promotions_from_known_roles(spark, tmp_path):
    promotions = [("2020-01-01", "A", "B"), ("2025-01-01", "A", "B")]
    promotions += [
        ("2025-01-01", "A", "C"),
        ("2025-01-01", "Z", "B"),
        ("undated", "A", "D"),
    ]
    events = [
        event(1, PROMOTION, day, cargo_anterior=a, novo_cargo=b)
        for day, a, b in promotions
    ]
    recommendations_df = recommend_next_roles(
        clean_movements(make_feed_df(spark, *events)), HOLDOUT_CUTOFF, str(tmp_path)
    )
    assert row_multiset(recommendations_df) == Counter([("A", 1, "B")])
    assert row_multiset(spark.read.parquet(f"{tmp_path}/metrics")) == Counter(
        [(2, 1, 0.5)]
    )


def test_forecast_is_comparable_to_prior_year_mean_without_leakage(
    spark, medium_dir, tmp_path
):
    forecast_start = date(2025, 3, 1)
    exits_pdf = table("exit_records", medium_dir)
    train_pdf = exits_pdf[exits_pdf.exit_date < forecast_start]
    prior_year_counts = Counter(train_pdf[train_pdf.exit_date >= date(2024, 3, 1)].area)
    actual_counts = Counter(
        (row.area, row.exit_date.replace(day=1)) for row in exits_pdf.itertuples()
    )

    rows = models.termination_forecast(spark, medium_dir).collect()
    area_months = [
        (area, date(2025, month, 1))
        for area in set(train_pdf.area)
        for month in range(3, 9)
    ]
    assert sorted((*row[:2], row[3]) for row in rows) == sorted(
        (*key, actual_counts[key]) for key in area_months
    )
    rmse = np.sqrt(
        np.mean([(row.forecast_exits - row.actual_exits) ** 2 for row in rows])
    )
    baseline_rmse = np.sqrt(
        np.mean(
            [(prior_year_counts[row.area] / 12 - row.actual_exits) ** 2 for row in rows]
        )
    )
    assert rmse <= 1.1 * baseline_rmse

    exits_df = Dataset(spark, medium_dir).exits()
    train_only_forecast_df = forecast_exits(
        exits_df.where(F.col("exit_date") < forecast_start),
        forecast_start,
        f"{tmp_path}/blind",
    )
    forecasts = {row[:2]: row.forecast_exits for row in rows}
    assert {
        row[:2]: row.forecast_exits for row in train_only_forecast_df.collect()
    } == pytest.approx(forecasts)
    forecast_exits(exits_df, forecast_start, f"{tmp_path}/full")
    assert spark.read.parquet(f"{tmp_path}/full/metrics").first() == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_approx_distinct_movers_are_within_five_percent(spark, folder):
    _, exact_counts = run_sql(
        f"""
        SELECT year(data_movimentacao) AS event_year,
               CASE WHEN tipo_movimentacao
                   IN ('Admissão', 'Promoção', 'Transferência', 'Desligamento')
                   THEN tipo_movimentacao ELSE 'other' END AS kind,
               count(DISTINCT id)
        FROM ({get_sql("all_events")})
        WHERE data_movimentacao IS NOT NULL
        GROUP BY CUBE (event_year, kind)
        """,
        folder,
    )
    estimates = careers.approx_distinct_movers(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    expected = pytest.approx({row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2)
    assert {row[:2]: row.approx_ids for row in estimates} == expected


def test_tenure_percentile_rank_error_is_within_one_percent(spark, folder):
    employees_pdf = table("profiles", folder).query("status_colaborador == 'Ativo'")
    tenures = defaultdict(list)
    for row in employees_pdf.dropna(subset="data_de_admissao").itertuples():
        for area in (row.area, None):
            tenures[area].append((row.as_of - row.data_de_admissao).days)
    rows = workforce.approx_tenure_percentiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (a, len(t)) for a, t in tenures.items()
    )
    for area, count, *estimates in rows:
        tenure_days = np.array(tenures[area])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in tenure_days
            assert (tenure_days < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (tenure_days <= estimate).sum() >= (quantile - 0.01) * count - 1
