"""Tests for model quality on held-out years, data leakage and independence from partitioning."""

import math
import random
import statistics

import numpy as np
import pytest

from landledger.models import forecast, history, risk, trajectories
from landledger.queries import predictions

SCHEMA = "cell_x int, cell_y int, map_year int, n_clearings long, area_deg2 double"


@pytest.fixture(scope="module")
def fronts(spark):
    """Generate synthetic clearing fronts, each with a random start year, rate and duration."""
    rng, rows = random.Random(3), []
    for cell in range(600):
        start_year = rng.randrange(2008, 2023)
        rate = rng.uniform(1, 9)
        for year in range(start_year, min(start_year + rng.randrange(3, 12), 2025)):
            rows.append(
                (cell, 0, year, round(rate), rate * rng.uniform(0.5, 1.5) * 1e-6)
            )
    return spark.createDataFrame(rows, SCHEMA)


def compute_unexplained_variance_ratio(rows):
    sqrt_actuals = [math.sqrt(row.actual_deg2) for row in rows]
    squared_errors = [
        (math.sqrt(row.forecast_deg2) - y) ** 2 for row, y in zip(rows, sqrt_actuals)
    ]
    return statistics.fmean(squared_errors) / statistics.pvariance(sqrt_actuals)


def compute_roc_auc(rows):
    positive_scores, negative_scores = (
        [row.risk for row in rows if row.cleared == label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def compute_cluster_to_quartile_spread_ratio(rows):
    def sum_squared_errors(groups):
        return sum(((members - members.mean(axis=0)) ** 2).sum() for members in groups)

    points = np.array([r.trajectory for r in rows])
    labels = np.array([r.group_no for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    assert (points[:, -1] == 1).all() and (np.diff(points) >= 0).all()
    quartiles = np.array_split(points[np.argsort(points.sum(axis=1))], 4)
    return sum_squared_errors(
        points[labels == label] for label in range(4)
    ) / sum_squared_errors(quartiles)


def test_forecast_beats_constant_baseline_without_data_leakage(fronts):
    rows = sorted(forecast.forecast_area(fronts, ["cell_x"], 2023).collect())
    assert compute_unexplained_variance_ratio(rows) < 0.7
    past_only_df = forecast.forecast_area(
        fronts.where("map_year < 2023").repartition(3), ["cell_x"], 2023
    )
    assert [row.forecast_deg2 for row in sorted(past_only_df.collect())] == [
        row.forecast_deg2 for row in rows
    ]


def test_risk_ranks_cleared_cells_first_without_data_leakage(fronts):
    rows = sorted(risk.predict_clearing_risk(fronts, 2023).collect())
    assert compute_roc_auc(rows) > 0.85
    past_only_df = risk.predict_clearing_risk(
        fronts.where("map_year < 2023").repartition(3), 2023
    )
    assert [(r.n_earlier, r.risk) for r in sorted(past_only_df.collect())] == [
        (r.n_earlier, r.risk) for r in rows
    ]


def test_clusters_are_compact_and_independent_of_partitioning(fronts):
    trajectories_df = trajectories.build_trajectories(fronts, "cell_x")
    rows = sorted(trajectories.cluster_trajectories(trajectories_df, 4).collect())
    assert compute_cluster_to_quartile_spread_ratio(rows) <= 1
    assert (
        sorted(
            trajectories.cluster_trajectories(
                trajectories_df.repartition(3), 4
            ).collect()
        )
        == rows
    )


def test_trajectories_are_assigned_to_nearest_centroid(fronts):
    rows = trajectories.cluster_trajectories(
        trajectories.build_trajectories(fronts, "cell_x"), 4
    ).collect()
    points, labels = (
        np.array([row[name] for row in rows]) for name in ("trajectory", "group_no")
    )
    centroids = np.stack([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_examples_cover_all_earlier_years(spark):
    yearly_df = spark.createDataFrame(
        [(0, 0, year, 1, 1e-6) for year in range(1990, 2030)], SCHEMA
    )
    examples = history.build_examples(
        yearly_df, ["cell_x"], yearly_df.area_deg2, 2023
    ).collect()
    assert sorted(row.target_year for row in examples) == list(range(1991, 2024))


def test_four_distinct_trajectories_form_four_clusters_despite_imbalance(spark):
    years = [2020] * 30 + [2021, 2022, 2023]
    yearly_df = spark.createDataFrame(
        [(n, 0, year, 1, 1e-6) for n, year in enumerate(years)], SCHEMA
    )
    clustered_df = trajectories.cluster_trajectories(
        trajectories.build_trajectories(yearly_df, "cell_x"), 4
    )
    actual = {(sum(row.trajectory), row.group_no) for row in clustered_df.collect()}
    assert actual == {(1, 0), (2, 1), (3, 2), (4, 3)}


@pytest.mark.parametrize("years", [[], [2022], [2001], [2020, 2021]])
def test_models_handle_empty_or_minimal_history(spark, years):
    yearly_df = spark.createDataFrame([(0, 0, year, 2, 1e-6) for year in years], SCHEMA)
    expected = [True] * bool(years)
    assert [
        0 < row.risk < 1
        for row in risk.predict_clearing_risk(yearly_df, 2023).collect()
    ] == expected
    forecasts = forecast.forecast_area(yearly_df, ["cell_x"], 2023).collect()
    assert [0 <= row.forecast_deg2 < 1 for row in forecasts] == expected
    assignments = trajectories.cluster_trajectories(
        trajectories.build_trajectories(yearly_df, "cell_x"), 4
    ).collect()
    assert [row.group_no == 0 for row in assignments] == expected


def test_model_quality_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    assert (
        compute_unexplained_variance_ratio(
            predictions.zone_forecast(spark, data_dir).collect()
        )
        < 1
    )
    assert (
        compute_roc_auc(predictions.cell_risk_model(spark, data_dir).collect()) >= 0.7
    )
    clustered_df = predictions.zone_trajectory_groups(spark, data_dir)
    assert compute_cluster_to_quartile_spread_ratio(clustered_df.collect()) <= 1
