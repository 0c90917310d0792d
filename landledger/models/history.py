"""Build training examples from yearly time series and fit reproducible linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

# Weight multiplier per year of lag: 0 uses only the previous year, larger values use more history.
_DECAY_FACTORS = (0.0, 0.5, 0.75, 0.9)
FEATURES = [f"memory_{i}" for i in range(len(_DECAY_FACTORS))]


def build_examples(
    yearly: DataFrame, keys: Sequence[str], value: Column, year: int
) -> DataFrame:
    """Build one example per key and ``target_year`` for which the key has an earlier row.

    The target years are ``year`` and all earlier years in ``yearly``.
    ``label`` is the key's ``value`` in the target year, or 0 if missing. ``FEATURES`` are
    exponentially weighted averages over earlier years only, which prevents target leakage.
    """
    prior_years = yearly.where(col("map_year") < year).select("map_year").distinct()
    target_years = [*sorted(row.map_year for row in prior_years.collect()), year]
    lag = col("target_year") - col("map_year")
    averages = [
        F.sum(when(lag > 0, value * (1 - decay) * F.pow(lit(decay), lag - 1))).alias(
            name
        )
        for name, decay in zip(FEATURES, _DECAY_FACTORS)
    ]
    return (
        yearly.withColumn("target_year", explode(lit(target_years)))
        .where(lag >= 0)
        .groupBy(*keys, "target_year")
        .agg(F.sum(when(lag == 0, value).otherwise(0.0)).alias("label"), *averages)
        .dropna(subset=FEATURES)
    )


def fit_linear(
    training: DataFrame, features: Sequence[str], family: str, penalty: float
) -> Column:
    """Fit a GLM to ``label`` and return the linear predictor as an expression over ``features``.

    The weights are rounded to remove floating-point noise from nondeterministic summation order.
    """
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = GeneralizedLinearRegression(family=family, regParam=penalty).fit(assembled)
    terms = [
        round(float(weight), 6) * col(name)
        for name, weight in zip(features, model.coefficients)
    ]
    return sum(terms, lit(round(model.intercept, 6)))
