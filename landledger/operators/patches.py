"""Finds connected components of intersecting shapes, avoiding all-pairs tests in dense areas.

Shapes are bucketed by size and centre. In a dense bucket, each is tested only against the largest,
the hub. Those that intersect it form a hub group (``pile``), which enters the self-join as one row
with the hub's geometry and the group's bounding box. It is expanded only for unconnected pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS
from landledger.functions import geometry, grid
from landledger.operators.graph import connected_components
from landledger.operators.joins import Lookup, salted_join
from landledger.operators.self_join import intersecting_pairs, nearby_pairs

_SHAPE_COLUMNS = ["biome", "uid", "geom", *BBOX_COLUMNS]
_BUCKET_KEY = ["spot", "biome"]


def find_connected_shapes(shapes: DataFrame, pile_shapes: int = 64) -> DataFrame:
    """Return ``biome``, ``node`` (a uid) and ``component`` for intersecting stored footprints.

    ``pile_shapes``, the minimum number of shapes for a bucket to get a hub, affects only speed.
    """
    bucketed = _with_spatial_bucket(shapes)
    buckets = bucketed.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("n_shapes"),
        F.max(struct("area_deg2", "uid"))["uid"].alias("uid"),
    )
    hubs = Lookup.measured(
        buckets.where(col("n_shapes") >= pile_shapes).select("uid", "biome")
    )
    if hubs.is_empty:
        return connected_components(
            _links(intersecting_pairs(nearby_pairs(shapes, "uid", ["biome"])))
        )

    labelled = scratch.materialize(_with_hub_group(bucketed, hubs))
    members = labelled.where(isnotnull("pile"))
    ungrouped = labelled.where(isnull("pile")).select(
        *_SHAPE_COLUMNS, lit(False).alias("is_pile")
    )
    join_input = ungrouped.unionByName(
        scratch.checkpoint(_aggregate_hub_groups(members))
    )
    pairs = _tested(nearby_pairs(join_input, "uid", ["biome"]))
    edges = members.selectExpr("biome", "pile AS a", "uid AS b").union(
        _links(pairs.where("meet"))
    )
    for side in "ab":
        components = scratch.checkpoint(connected_components(edges))
        pairs = _tested(
            _expand_hub_groups(
                _filter_unconnected_pairs(pairs.where("NOT meet"), components),
                side,
                members,
            )
        )
        edges = components.toDF("biome", "a", "b").union(_links(pairs.where("meet")))
    return connected_components(edges)


def _with_spatial_bucket(shapes: DataFrame) -> DataFrame:
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    grid_level = F.round(log2(greatest(xmax - xmin, ymax - ymin))) - 1
    centre = (xmin + xmax) / 2, (ymin + ymax) / 2
    cell = [
        grid.index(coordinate, F.pow(lit(2.0), grid_level)) for coordinate in centre
    ]
    return shapes.withColumn("spot", xxhash64(grid_level, *cell))


def _with_hub_group(bucketed: DataFrame, hubs: Lookup) -> DataFrame:
    """Add ``pile``: the uid of the bucket's hub if the shape intersects it, otherwise null."""
    hub_geoms = hubs.attach(bucketed, ["uid", "biome"], "left_semi")
    hub_geoms = Lookup.measured(
        hub_geoms.selectExpr(*_BUCKET_KEY, "uid AS hub", "geom AS hub_geom")
    )
    intersects_hub = when(isnotnull("hub"), geometry.meets("geom", "hub_geom"))
    group_id = when(intersects_hub, col("hub")).alias("pile")
    return hub_geoms.attach(bucketed, _BUCKET_KEY, "left", salt_by=["uid"]).select(
        *_SHAPE_COLUMNS, group_id
    )


def _aggregate_hub_groups(members: DataFrame) -> DataFrame:
    return members.groupBy("biome", col("pile").alias("uid")).agg(
        F.max(when(col("uid") == col("pile"), col("geom"))).alias("geom"),
        *[
            agg_fn(name).alias(name)
            for agg_fn, name in zip([F.min, F.min, F.max, F.max], BBOX_COLUMNS)
        ],
        lit(True).alias("is_pile"),
    )


def _tested(pairs: DataFrame) -> DataFrame:
    """Keep pairs that intersect (``meet``), or still could through another hub group member."""
    flagged = pairs.select(
        "biome", "a", "b", geometry.evaluate_once(geometry.meets("a.geom", "b.geom"))
    )
    candidates = flagged.toDF("biome", "a", "b", "meet").where(
        "meet OR a.is_pile OR b.is_pile"
    )
    pruned_structs = {
        side: col(side).withField("geom", when(~col("meet"), col(side).geom))
        for side in "ab"
    }
    return scratch.checkpoint(candidates.withColumns(pruned_structs))


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for side in "ab":
        keyed_pairs = pairs.withColumn("node", col(side).uid)
        labelled = keyed_pairs.join(components, ["node", "biome"], "left")
        pairs = labelled.select(
            *pairs.columns, coalesce("component", "node").alias(f"of_{side}")
        )
    return scratch.checkpoint(pairs.where("of_a != of_b").select("biome", "a", "b"))


def _expand_hub_groups(pairs: DataFrame, side: str, members: DataFrame) -> DataFrame:
    """Expand hub groups on ``side`` into members whose bounding box intersects the other side's."""
    shapes = members.withColumns({"uid": col("pile"), "is_pile": lit(False)})
    shapes = shapes.select(
        "pile", "biome", struct(*_SHAPE_COLUMNS, "is_pile").alias(side)
    )
    group_pairs = (
        pairs.where(col(side).is_pile).withColumn("pile", col(side).uid).drop(side)
    )
    expanded = salted_join(shapes, group_pairs, ["pile", "biome"]).drop("pile")
    candidates = expanded.where(grid.boxes_intersect(col("a"), col("b")))
    return pairs.where(~col(side).is_pile).unionByName(candidates)


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("biome", "a.uid AS a", "b.uid AS b")
