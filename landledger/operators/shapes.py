"""Transform raw source rows into validated geometries, clearings and subdivided pieces."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    shiftright,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, MAX_PIECE_POINTS, UNIT_KEY
from landledger.functions import geometry, labels
from landledger.operators.running_sum import with_row_numbers


class ShapeViolationError(ValueError):
    """Raised when a geometry is not a 2-D MultiPolygon in the library's SRID."""


def with_map_year(source: DataFrame) -> DataFrame:
    """Filter to source rows with a year label and parse the label into ``map_year``."""
    label = col("class_name")
    labelled_rows = source.where(labels.is_year_label(label))
    return labelled_rows.withColumn("map_year", labels.parse_year_label(label))


def labelled(source: DataFrame) -> DataFrame:
    """Apply ``with_map_year`` and drop the label column."""
    return with_map_year(source).drop("class_name")


def filter_by_units(source: DataFrame, units: DataFrame) -> DataFrame:
    """Filter the source to the given biomes and years, using predicates that can be pushed down."""
    labels_by_biome = defaultdict(list)
    for biome, year in units.select(*UNIT_KEY).collect():
        labels_by_biome[biome].append(labels.format_year_label(year))
    predicates = [
        (col("biome") == biome) & col("class_name").isin(labels_by_biome[biome])
        for biome in labels_by_biome
    ]
    return source.where(reduce(or_, predicates, lit(False)))


def filter_labelled_by_units(source: DataFrame, units: DataFrame) -> DataFrame:
    return labelled(filter_by_units(source, units))


def with_violation(df: DataFrame) -> DataFrame:
    """Add ``shape`` (metadata about ``geom``) and ``violation`` (null if validation passes)."""
    inspected = df.withColumn("shape", geometry.evaluate_once(geometry.inspect("geom")))
    return inspected.withColumn("violation", geometry.violation("geom", col("shape")))


def footprints(df: DataFrame) -> DataFrame:
    """Filter to usable geometries, repairing ``geom`` and adding its area and bounding box."""
    other_columns = [name for name in df.columns if name != "geom"]
    repaired = df.select(*other_columns, geometry.fields(geometry.footprint("geom")))
    return repaired.where(col("area_deg2") > 0).drop("was_valid")


def with_area_and_bbox(df: DataFrame) -> DataFrame:
    """Build footprints by adding area and bounding box columns. ``geom`` must already be valid."""
    measured = df.select("*", geometry.fields(geometry.measure("geom")))
    return measured.select(*df.columns, "area_deg2", *BBOX_COLUMNS)


def with_area(df: DataFrame) -> DataFrame:
    """Add the footprint's ``area_deg2``: null if validation fails, positive if it is usable."""
    return df.withColumn(
        "area_deg2", geometry.evaluate_once(geometry.footprint_area("geom"))
    )


def with_usable(df: DataFrame) -> DataFrame:
    """Add a ``usable`` flag, true if the geometry passes validation and has a positive area."""
    return df.withColumn("usable", geometry.evaluate_once(geometry.is_usable("geom")))


def usable(df: DataFrame) -> DataFrame:
    """Filter to rows with a usable geometry, leaving ``geom`` unchanged."""
    return with_usable(df).where("usable").drop("usable")


def clearings(source: DataFrame) -> DataFrame:
    """Return the footprints of source rows that have a year label and a usable geometry."""
    return footprints(labelled(source))


def with_gid(df: DataFrame) -> DataFrame:
    """Add ``gid``, a 1-based row number within each biome and year, ordered by ``uid``."""
    return with_row_numbers(df, UNIT_KEY, "uid", "gid")


def cut_into_pieces(shapes: DataFrame, max_points: int = MAX_PIECE_POINTS) -> DataFrame:
    """Subdivide each numbered footprint, returning one row per piece, identified by ``fid``.

    Small pieces have tight bounding boxes and limit the cost of every downstream clip.
    """
    pieces = posexplode(geometry.subdivide("geom", max_points)).alias(
        "piece_no", "piece"
    )
    fid = labels.piece_id(col("gid"), col("biome"), col("piece_no"))
    exploded = shapes.select(*UNIT_KEY, "gid", "uid", pieces)
    return exploded.select(*UNIT_KEY, "gid", "uid", fid.alias("fid"), "piece.*")


def with_bitmap_position(df: DataFrame, number: str) -> DataFrame:
    """Add the bitmap position of the column ``number``: a 64-bit ``word`` index and ``bit`` mask.

    Aggregating with ``bit_or`` per word gives the exact set of values in up to 64 times fewer rows.
    """
    bit_mask = expr(f"shiftleft(1L, int({number} & 63))")
    return df.withColumns({"word": shiftright(number, 6), "bit": bit_mask})


def audit_pieces(units: DataFrame, staging: DataFrame, pieces: DataFrame) -> DataFrame:
    """Reconcile staged polygon and piece counts per unit; ``ok`` marks units ready for overlay.

    Polygon IDs are compared as bitmaps to reduce the number of shuffled rows.
    """
    staged_bits = with_bitmap_position(
        staging.select(*UNIT_KEY, "gid", "usable").where(isnotnull("usable")), "gid"
    )
    piece_bits = with_bitmap_position(pieces.select(*UNIT_KEY, "gid"), "gid")
    bitmaps = (
        staged_bits.unionByName(piece_bits, allowMissingColumns=True)
        .groupBy(*UNIT_KEY, "word")
        .agg(
            expr("bit_or(if(usable IS NOT NULL, bit, 0)) AS staged"),
            expr("bit_or(if(usable, bit, 0)) AS usable"),
            expr("bit_or(if(usable IS NULL, bit, 0)) AS cut"),
            count_if(isnull("usable")).alias("n_pieces"),
        )
    )
    bitmaps, metrics = scratch.checkpoint_with_metrics(
        bitmaps, strays=expr("some((cut & ~staged) != 0)")
    )
    if metrics["strays"]:
        # Exclude orphaned pieces, whose polygon is not in staging, from the count.
        grouped = bitmaps.join(piece_bits, [*UNIT_KEY, "word"], "left").groupBy(
            *bitmaps.drop("n_pieces").columns
        )
        bitmaps = grouped.agg(expr("count_if((bit & staged) != 0) AS n_pieces"))
    counts = bitmaps.groupBy(*UNIT_KEY).agg(
        expr("sum(bit_count(staged)) AS n_polygons"),
        expr("sum(bit_count(staged & cut)) AS n_cut"),
        expr("sum(bit_count(usable & ~cut)) AS n_missing"),
        F.sum("n_pieces").alias("n_pieces"),
    )
    audited = units.select(*UNIT_KEY).join(counts, UNIT_KEY, "left").fillna(0)
    return audited.withColumn("ok", (col("n_polygons") > 0) & (col("n_missing") == 0))
