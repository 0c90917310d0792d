"""Density-based clustering (DBSCAN) of points, independent of row order.

Points with identical coordinates are collapsed into one site, weighted by their count. Grid cells
are small enough that all sites in a cell are neighbours. A dense cell (``is_crowd``) is treated as
a single neighbour, and is only expanded for sites whose search radius partially covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, SOURCE_KEY
from landledger.functions import grid
from landledger.operators.graph import connected_components
from landledger.operators.joins import Lookup, salted_join
from landledger.operators.self_join import nearby_pairs

_POSITION_KEY = ["x", "y", "biome"]
_SITE_KEY = ["uid", "biome"]
_CELL_KEY = ["cell", "biome"]
_NEIGHBOUR_COLUMNS = ["biome", "uid", "cell", "weight", "is_crowd", *BBOX_COLUMNS]


def cluster_by_density(
    points: DataFrame, radius: float, min_points: int, crowd_sites: int = 500
) -> DataFrame:
    """Cluster the points ``biome, uid, x, y`` within each biome.

    ``n_neighbours`` counts the points within ``radius``, including the point itself. ``kind`` is
    'core' with at least ``min_points`` neighbours, 'border' for other points next to a core point,
    and 'noise' otherwise. ``cluster_uid`` is the minimum uid among connected core points; a border
    point takes the minimum ``cluster_uid`` of its core neighbours. ``crowd_sites``, the site count
    threshold for dense cells, only affects performance.
    """
    points = scratch.materialize(points)
    sites = scratch.materialize(_build_sites(points, radius))
    dense_cells = _find_dense_cells(sites, max(crowd_sites, min_points))

    neighbours = scratch.materialize(
        _find_neighbours(sites, dense_cells, radius).selectExpr(
            "biome",
            "a.uid AS a",
            "b.uid AS b",
            "b.is_crowd",
            "b.weight - if(b.is_crowd AND a.cell = b.cell, a.weight, 0) AS others",
        )
    )
    is_core = col("n_neighbours") >= min_points
    sites_with_counts = _with_neighbour_counts(sites, neighbours)
    sites = scratch.checkpoint(sites_with_counts.withColumn("is_core", is_core))

    clusters = _assign_clusters(sites, neighbours)
    kind = (
        when(is_core, "core")
        .when(isnotnull("cluster_uid"), "border")
        .otherwise("noise")
    )
    labelled = (
        sites.join(clusters, _SITE_KEY, "left").withColumn("kind", kind).drop("uid")
    )
    return salted_join(points, labelled, _POSITION_KEY).select(
        *SOURCE_KEY, "n_neighbours", "kind", "cluster_uid"
    )


def _build_sites(points: DataFrame, radius: float) -> DataFrame:
    sites = points.groupBy(*_POSITION_KEY).agg(
        F.min("uid").alias("uid"), count("*").alias("weight")
    )
    cell_x, cell_y = (grid.index(col(axis), radius / 1.5) for axis in "xy")
    cell_id = shiftleft(cell_x, 32).bitwiseXOR(cell_y.bitwiseAND(0xFFFFFFFF))
    return sites.withColumns(
        {"cell": cell_id, "is_crowd": lit(False), **grid.point_box("x", "y")}
    )


def _find_dense_cells(sites: DataFrame, min_sites: int) -> Lookup:
    """Find cells with at least ``min_sites`` sites, each identified by its minimum site uid.

    All sites in a dense cell are core sites.
    """
    cells = sites.groupBy(*_CELL_KEY).agg(
        F.min("uid").alias("uid"),
        F.sum("weight").alias("weight"),
        (count("*") >= min_sites).alias("is_crowd"),
        *[
            agg_fn(name).alias(name)
            for agg_fn, name in zip([F.min, F.min, F.max, F.max], BBOX_COLUMNS)
        ],
    )
    return Lookup.measured(cells.where("is_crowd").select(*_NEIGHBOUR_COLUMNS))


def _find_neighbours(sites: DataFrame, dense_cells: Lookup, radius: float) -> DataFrame:
    """Pair each site ``a`` with every other site or entire dense cell ``b`` within ``radius``.

    A site in a dense cell is also paired with its own cell.
    """
    a, b = col("a"), col("b")
    within_radius = grid.box_distance(a, b) <= radius

    def find_symmetric_pairs(candidates: DataFrame) -> DataFrame:
        matches = nearby_pairs(candidates, "uid", ["biome"], radius).where(
            within_radius
        )
        return matches.selectExpr("biome", "stack(2, a, b, b, a) AS (a, b)")

    if dense_cells.is_empty:
        return find_symmetric_pairs(sites.select(*_NEIGHBOUR_COLUMNS))
    sparse_sites = dense_cells.attach(sites, _CELL_KEY, "left_anti").select(
        *_NEIGHBOUR_COLUMNS
    )
    dense_sites = dense_cells.attach(sites, _CELL_KEY, "left_semi")
    self_pairs = dense_cells.rows.selectExpr("biome", "struct(*)", "struct(*)")
    pairs = find_symmetric_pairs(sparse_sites.union(dense_cells.rows)).union(self_pairs)
    pairs = _expand_dense_cells(pairs, "a", a.is_crowd, dense_sites).where(
        within_radius
    )
    return _expand_dense_cells(
        pairs, "b", b.is_crowd & (grid.box_max_distance(a, b) > radius), dense_sites
    ).where(within_radius)


def _expand_dense_cells(
    pairs: DataFrame, side: str, condition: Column, dense_sites: DataFrame
) -> DataFrame:
    """Expand the dense cell on ``side`` to one row per site, for pairs matching ``condition``."""
    pairs = scratch.materialize(pairs)
    to_expand = pairs.where(condition).withColumn("cell", col(side).cell).drop(side)
    sites = dense_sites.select(*_CELL_KEY, struct(*_NEIGHBOUR_COLUMNS).alias(side))
    return pairs.where(~condition).unionByName(
        salted_join(sites, to_expand, _CELL_KEY).drop("cell")
    )


def _with_neighbour_counts(sites: DataFrame, neighbours: DataFrame) -> DataFrame:
    counts = neighbours.groupBy(col("a").alias("uid"), "biome").agg(
        F.sum("others").alias("n")
    )
    n_neighbours = (col("weight") + zeroifnull("n")).alias("n_neighbours")
    return sites.join(counts, _SITE_KEY, "left").select(
        *_POSITION_KEY, "uid", n_neighbours
    )


def _assign_clusters(sites: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the ``cluster_uid`` of each core and border site."""
    core_sites = Lookup.measured(sites.where("is_core").select(*_SITE_KEY))

    def join_core_sites(edges: DataFrame, side: str, how: str) -> DataFrame:
        core_keys = core_sites.select(col("uid").alias(side), "biome")
        return core_keys.attach(edges, [side, "biome"], how)

    edges_to_core = join_core_sites(neighbours, "b", "left_semi")
    components = connected_components(
        join_core_sites(edges_to_core.where("is_crowd OR a < b"), "a", "left_semi")
    )
    core_components = core_sites.rows.join(
        components.withColumnRenamed("node", "uid"), _SITE_KEY, "left"
    )
    core_components = scratch.checkpoint(
        core_components.withColumn("component", coalesce("component", "uid"))
    )
    cluster_ids = core_components.groupBy("biome", "component").agg(
        F.min("uid").alias("cluster_uid")
    )
    border_members = join_core_sites(edges_to_core, "a", "left_anti").selectExpr(
        "biome", "b AS uid", "a AS member"
    )
    members = border_members.union(core_components.select("biome", "uid", "uid"))
    labelled = members.join(
        salted_join(core_components, cluster_ids, ["component", "biome"]), _SITE_KEY
    )
    return labelled.groupBy("biome", col("member").alias("uid")).agg(
        F.min("cluster_uid").alias("cluster_uid")
    )
