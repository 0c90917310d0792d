"""Forecasts, risk scores and trajectory clusters based on clearing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.conventions import DISTRICTS
from landledger.models import forecast, risk, trajectories
from landledger.operators import dissolve
from landledger.queries.inputs import read_clearings, read_loss_facts

_REGISTRATION_ID = "id_data_loi_loinames"


def zone_forecast(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Return each district's cleared area in ``year`` and a forecast using only earlier years."""
    return forecast.forecast_area(
        _yearly_area_by_district(spark, data_dir), [_REGISTRATION_ID], year
    )


def cell_risk_model(
    spark: SparkSession, data_dir: str, year: int = 2023, cells_per_degree: int = 16
) -> DataFrame:
    """Return the predicted risk and actual outcome in ``year`` for cells with earlier clearing."""
    yearly_totals = dissolve.totals_by_cell(
        read_clearings(spark, data_dir), [cells_per_degree]
    )
    return risk.predict_clearing_risk(yearly_totals, year)


def zone_trajectory_groups(
    spark: SparkSession, data_dir: str, n_groups: int = 4
) -> DataFrame:
    """Cluster districts by clearing trajectory to identify emerging, active and old fronts."""
    district_trajectories = trajectories.build_trajectories(
        _yearly_area_by_district(spark, data_dir), _REGISTRATION_ID
    )
    return trajectories.cluster_trajectories(district_trajectories, n_groups)


def _yearly_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    loss_facts = read_loss_facts(spark, data_dir, [DISTRICTS])
    return loss_facts.groupBy(_REGISTRATION_ID, "map_year").agg(
        F.sum("area_deg2").alias("area_deg2")
    )
