"""Forecast next year's cleared area from a zone's own history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, stddev_pop, when

from landledger import scratch
from landledger.models import history


def forecast_area(yearly: DataFrame, keys: Sequence[str], year: int) -> DataFrame:
    """Return ``actual_deg2`` and ``forecast_deg2`` in ``year`` for keys with a prior ``area_deg2``.

    Fits a ridge regression on all earlier years to predict each year from its history. Areas are
    square-root transformed so that a few very large clearings do not dominate the fit.
    """
    is_training = col("target_year") < year
    examples, metrics = scratch.checkpoint_with_metrics(
        history.build_examples(
            scratch.checkpoint(yearly), keys, sqrt("area_deg2"), year
        ),
        spread=stddev_pop(when(is_training, col("label"))).cast("float"),
    )
    if metrics["spread"]:
        # Areas in degrees are tiny; divide by the label stddev to make the penalty scale-invariant.
        label_stddev = metrics["spread"]
        scaled_features = {
            f"scaled_{name}": col(name) / label_stddev for name in history.FEATURES
        }
        examples = examples.withColumns(scaled_features)
        training = examples.where(is_training).withColumn(
            "label", col("label") / label_stddev
        )
        sqrt_forecast = (
            history.fit_linear(
                training, list(scaled_features), "gaussian", penalty=0.01
            )
            * label_stddev
        )
    else:
        sqrt_forecast = col(history.FEATURES[-1])
    return examples.where(~is_training).select(
        *keys,
        F.pow("label", 2).alias("actual_deg2"),
        F.pow(greatest(sqrt_forecast, lit(0.0)), 2)
        .cast("float")
        .cast("double")
        .alias("forecast_deg2"),
    )
