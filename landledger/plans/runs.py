"""Shared job helpers for run timestamps and reporting skipped work."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from landledger.operators import requests as request_lists
from landledger.operators.joins import Lookup

logger = logging.getLogger("landledger")


class NothingRequestedError(ValueError):
    """No requested biome has a valid configuration."""


def now() -> datetime:
    return datetime.now(timezone.utc)


def requested(requests: DataFrame, stage: str, units: DataFrame) -> Lookup:
    """Warn about misconfigured biomes and return the stage's ``units``; raise if there are none."""
    misconfigured = request_lists.check_stage(requests, stage).where(
        col("status") != "ok"
    )
    warn_skipped(stage, misconfigured.select("biome", "status", "missing"))
    requested_units = Lookup.measured(units)
    if requested_units.is_empty:
        raise NothingRequestedError(f"no requested biome is configured for the {stage}")
    return requested_units


def warn_skipped(stage: str, skipped: DataFrame) -> list[Row]:
    """Log and return the distinct rows of ``skipped``, which lists biomes or biome-year pairs."""
    rows = skipped.distinct().collect()
    for row in rows:
        logger.warning("%s leaves out %s", stage, row.asDict())
    return rows
