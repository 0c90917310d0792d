"""Deduplicates clearings by footprint so that each distinct shape is processed once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sha2,
    struct,
    unhex,
)

from landledger import scratch
from landledger.conventions import FOOTPRINT, SOURCE_KEY
from landledger.functions import geometry
from landledger.operators.joins import Lookup, salted_join
from landledger.operators.self_join import nearby_pairs

SHAPE_KEY = ["shape_uid", "biome"]


def with_digest(clearings: DataFrame) -> DataFrame:
    """Add ``digest``, a hash that is identical for topologically equal footprints."""
    return clearings.withColumn(
        "digest", unhex(sha2(geometry.canonicalize("geom"), 256))
    )


def find_duplicate_groups(hashed: DataFrame, group_cols: Sequence[str]) -> Lookup:
    """Find duplicate digests per ``group_cols``, with ``n_copies`` and the ``first`` row's key."""
    groups = hashed.groupBy(*group_cols, "digest").agg(
        count("*").alias("n_copies"), F.min(struct(*SOURCE_KEY)).alias("first")
    )
    return Lookup.measured(groups.where(col("n_copies") > 1))


class DistinctShapes:
    """Clearings deduplicated by biome and footprint, and also by year if ``per_year``.

    Duplicate shapes make a self-join grow quadratically. To avoid this, ``shapes`` holds one row
    per group, with the group's minimum ``uid`` and its size in ``n_copies``.
    """

    def __init__(self, clearings: DataFrame, per_year: bool):
        group_cols = ["biome", "map_year"] if per_year else ["biome"]
        columns = [*SOURCE_KEY, "map_year", *FOOTPRINT]
        hashed = scratch.materialize(with_digest(clearings.select(*columns)))
        duplicate_groups = find_duplicate_groups(hashed, group_cols)
        tagged = duplicate_groups.attach(
            hashed, ["digest", *group_cols], "left"
        ).select(
            *columns,
            coalesce("first.uid", "uid").alias("shape_uid"),
            coalesce("n_copies", lit(1)).alias("n_copies"),
        )
        self.clearings = (
            tagged if duplicate_groups.fits_broadcast else scratch.materialize(tagged)
        )
        self.shapes = self.clearings.where("uid = shape_uid").drop("shape_uid")

    def pairs(self, max_distance: float = 0.0) -> DataFrame:
        """Return ``nearby_pairs`` of the distinct shapes within each biome."""
        return nearby_pairs(self.shapes, "uid", ["biome"], max_distance)

    def to_clearings(self, shape_results: DataFrame) -> DataFrame:
        """Left join each clearing's key and year to ``shape_results`` on ``SHAPE_KEY``."""
        clearings = self.clearings.select(*SOURCE_KEY, "map_year", "shape_uid")
        return salted_join(clearings, shape_results, SHAPE_KEY, "left")

    def to_clearing_pairs(self, shape_pairs: DataFrame) -> DataFrame:
        """Expand shape pairs, including self-pairs, to one row per pair of their clearings.

        ``a`` and ``b`` become structs of ``uid`` and ``map_year``, with the smaller uid in ``a``.
        """
        passthrough_cols = [
            name for name in shape_pairs.columns if name not in ("a", "b")
        ]

        def select_members(side: str) -> DataFrame:
            member = struct("uid", "map_year").alias(f"{side}_member")
            return self.clearings.select("biome", col("shape_uid").alias(side), member)

        # Expand the shape with more duplicates first, so its rows can be salted in the next join.
        ordered_pairs = shape_pairs.selectExpr(
            *passthrough_cols,
            "if(a.n_copies > b.n_copies, a.uid, b.uid) AS major",
            "if(a.n_copies > b.n_copies, b.uid, a.uid) AS minor",
        )
        major_expanded = salted_join(
            select_members("major"),
            scratch.materialize(ordered_pairs),
            ["major", "biome"],
        )
        expanded = salted_join(
            major_expanded, select_members("minor"), ["minor", "biome"]
        )
        return expanded.where(
            "major != minor OR major_member.uid < minor_member.uid"
        ).select(
            *passthrough_cols,
            least("major_member", "minor_member").alias("a"),
            greatest("major_member", "minor_member").alias("b"),
        )
