"""Settings read from the Spark config, for example ``--conf spark.landledger.lossClass=fire``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", str, int, float)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    key: str
    default: Value

    def get(self, spark: SparkSession) -> Value:
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


# Prefix prepended to a biome's name to form its dataset name.
DATASET_PREFIX = Setting("spark.landledger.datasetPrefix", "CANOPY ")
# Class name assigned to clearings.
LOSS_CLASS = Setting("spark.landledger.lossClass", "deforestation")
# Maximum measured size of a broadcast join side; larger inputs are shuffled.
BROADCAST_BYTES = Setting("spark.landledger.broadcastBytes", 128 << 20)
# Skew threshold: a shuffle join splits keys with more rows than this across multiple tasks.
HOT_KEY_ROWS = Setting("spark.landledger.hotKeyRows", 10_000)
# Grid cell size, in degrees, used to split zones for spatial joins. Must be a power of two.
ZONE_CELL_DEG = Setting("spark.landledger.zoneCellDegrees", 1.0)
# Grid cells with more geometry bytes than this are subdivided before dissolving.
DISSOLVE_CELL_BYTES = Setting("spark.landledger.dissolveCellBytes", 1 << 20)
