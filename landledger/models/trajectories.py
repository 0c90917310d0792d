"""Clusters zones by their cumulative clearing trajectories."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    collect_list,
    collect_set,
    element_at,
    from_json,
    inline,
    lit,
    percentile,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from landledger import scratch


def build_trajectories(yearly_areas: DataFrame, key: str) -> DataFrame:
    """Return each key's cumulative share of ``area_deg2`` for every year in ``yearly_areas``."""
    series = scratch.checkpoint(
        yearly_areas.groupBy(key).agg(
            sort_array(collect_list(struct("map_year", "area_deg2"))).alias("series")
        )
    )
    entries = series.select(inline("series"))
    years = entries.select(sort_array(collect_set("map_year"))).scalar()

    def cumulative_area(year: Column) -> Column:
        entries_to_date = F.filter("series", lambda entry: entry.map_year <= year)
        return aggregate(
            entries_to_date, lit(0.0), lambda acc, entry: acc + entry.area_deg2
        )

    totals = series.withColumn("years", years).select(
        key, transform("years", cumulative_area).alias("totals")
    )
    shares = transform("totals", lambda total: total / element_at("totals", -1))
    return totals.select(key, shares.alias("trajectory"))


def cluster_trajectories(trajectories: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``group_no`` by k-means on ``trajectory``; lower numbers mean more recent clearing.

    Clusters are initialised from quantiles of how early the clearing happened, so the result is
    deterministic and independent of partitioning. Iteration stops when a set of centroids repeats,
    which happens once the assignments have converged.
    """
    trajectories = scratch.checkpoint(trajectories)
    earliness = F.round(
        aggregate("trajectory", lit(0.0), lambda acc, share: acc + share), 3
    )
    quantile_levels = [i / n_clusters for i in range(1, n_clusters)]
    thresholds = trajectories.select(percentile(earliness, quantile_levels)).first()[0]
    cluster_id = sum(
        ((earliness > threshold).cast("int") for threshold in thresholds or []), lit(0)
    )
    seen_centroids = []
    while thresholds:
        centroids = _compute_centroids(trajectories, cluster_id)
        if len(centroids) < n_clusters and (
            outlier := _farthest_trajectory(trajectories, centroids)
        ):
            centroids.append(outlier)
        centroids.sort(key=sum)
        if centroids in seen_centroids:
            break
        seen_centroids.append(centroids)
        cluster_id = _nearest_centroid(centroids)["group_no"]
    return trajectories.withColumn("group_no", cluster_id)


def _compute_centroids(
    trajectories: DataFrame, cluster_id: Column
) -> list[list[float]]:
    """Return the mean trajectory of each non-empty cluster."""
    values = trajectories.withColumn("group_no", cluster_id).select(
        "group_no", posexplode("trajectory")
    )
    means = values.groupBy("group_no", "pos").agg(F.round(avg("col"), 12))
    centroids = {}
    for group_no, _, mean in sorted(means.collect()):
        centroids.setdefault(group_no, []).append(mean)
    return list(centroids.values())


def _farthest_trajectory(
    trajectories: DataFrame, centroids: list[list[float]]
) -> list[float] | None:
    """Return the trajectory farthest from its nearest centroid, or None if all are centroids."""
    squared_distance, trajectory = trajectories.select(
        F.max(struct(_nearest_centroid(centroids)["distance"], "trajectory"))
    ).first()[0]
    return trajectory if squared_distance > 1e-18 else None


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("trajectory", centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), index.alias("group_no"))

    return array_min(
        transform(
            from_json(lit(json.dumps(centroids)), "array<array<double>>"),
            distance_to_centroid,
        )
    )
