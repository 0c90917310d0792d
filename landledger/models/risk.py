"""Predicts the probability that a previously cleared grid cell is cleared again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log1p, signum, sqrt

from landledger import scratch
from landledger.models import history

_CELL_KEY = ["cell_x", "cell_y"]


def predict_clearing_risk(yearly_counts: DataFrame, year: int) -> DataFrame:
    """Return ``n_earlier``, ``cleared`` and ``risk`` in ``year`` for each previously cleared cell.

    A logistic regression is trained on ``n_clearings`` from all earlier years. Data from ``year``
    itself is only used for the ``cleared`` label.
    """
    yearly_counts = scratch.checkpoint(yearly_counts)
    examples = history.build_examples(
        yearly_counts, _CELL_KEY, log1p("n_clearings"), year
    )
    sqrt_features = {f"root_{name}": sqrt(name) for name in history.FEATURES}
    is_training = col("target_year") < year
    examples, class_counts = scratch.checkpoint_with_metrics(
        examples.withColumns({**sqrt_features, "label": signum("label")}),
        n_cleared=count_if(is_training & (col("label") == 1)),
        n_spared=count_if(is_training & (col("label") == 0)),
    )
    if all(class_counts.values()):
        log_odds = history.fit_linear(
            examples.where(is_training), list(sqrt_features), "binomial", 0.001
        )
        risk = 1 / (1 + exp(-log_odds))
    else:
        risk = lit((class_counts["n_cleared"] + 1) / (sum(class_counts.values()) + 2))
    history_by_cell = yearly_counts.where(col("map_year") < year).groupBy(*_CELL_KEY)
    return (
        examples.where(~is_training)
        .join(history_by_cell.agg(F.sum("n_clearings").alias("n_earlier")), _CELL_KEY)
        .withColumns({"cleared": col("label") == 1, "risk": F.round(risk, 9)})
        .select(*_CELL_KEY, "n_earlier", "cleared", "risk")
    )
