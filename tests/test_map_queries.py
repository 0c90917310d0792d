"""Tests comparing mask, grid, map window, tile and size queries with brute-force results."""

import json
import math
from collections import defaultdict
from itertools import product

import pytest

from landledger.queries import maps, sizes
from landledger.sources.table import Table
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, explain_plan, collect_rows
from tests.support.world import threshold_overlap, with_fields, group, total


def test_dissolve_years(spark, world, tmp_path):
    expected, cumulative_mask = [], world.union([])
    for (year,), clearings in sorted(group(world.clearings, "map_year").items()):
        mask = world.union(c.ground for c in clearings)
        cumulative_mask |= mask
        expected.append(
            (year, len(clearings), total(clearings), mask.area, cumulative_mask.area)
        )
    assert_rows(maps.dissolve_years(spark, world.dir, str(tmp_path)), expected)
    stored_parts = group(
        collect_rows(Table(spark, str(tmp_path), maps.MASKS_LAYOUT).read()), "map_year"
    )
    for year, _, _, net_area, _ in expected:
        assert sum(wkb.area(part.geom) for part in stored_parts[year,]) == close_to(
            net_area
        )


def test_grid_density_pyramid(spark, world):
    areas_by_cell = defaultdict(list)
    for n, c in product((1, 8, 64), world.clearings):
        xmin, ymin, xmax, ymax = (math.floor(bound * n) for bound in c.ground.box)
        for x, y in product(range(xmin, xmax + 1), range(ymin, ymax + 1)):
            cell = world.rectangle(x / n, y / n, (x + 1) / n, (y + 1) / n)
            if area := threshold_overlap((c.ground & cell).area):
                areas_by_cell[n, x, y, c.map_year].append(area)
    expected = [
        (*cell, len(areas), sum(areas)) for cell, areas in areas_by_cell.items()
    ]
    assert_rows(maps.grid_density_pyramid(spark, world.dir), expected)


def test_map_window_query(spark, world, capsys):
    window = world.rectangle(-63, -7, -57, 1)
    expected = [
        (c.biome, c.uid, c.map_year, threshold_overlap((c.ground & window).area))
        for c in world.clearings
        if c.ground.meets(window)
    ]
    result_df = maps.map_window_query(spark, world.dir)
    assert_rows(result_df.drop("geom"), expected)
    assert all(
        wkb.area(row.geom) == close_to(row.area_deg2) for row in collect_rows(result_df)
    )
    plan = explain_plan(result_df, capsys)
    assert (
        "PartitionFilters: [(isnull(block_x" in plan
        and "PushedFilters: [IsNotNull(xm" in plan
    )


def test_map_tiles_preserve_total_area_at_every_zoom(spark, world, tmp_path):
    tiles = collect_rows(maps.export_map_tiles(spark, world.dir, out=str(tmp_path)))
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == len(tiles)
    clearings_by_year = group(world.clearings, "map_year")
    assert {tile.zoom for tile in tiles} == {4, 8, 12}
    for (year, _), zoom_tiles in group(tiles, "map_year", "zoom").items():
        assert total(zoom_tiles, "area_deg2") == pytest.approx(
            total(clearings_by_year[year,]), rel=1e-6
        )
    for tile in tiles:
        tile_path = f"{tile.map_year}/{tile.zoom}/{tile.tile_x}/{tile.tile_y}.geojson"
        features = json.loads((tmp_path / tile_path).read_text())["features"]
        assert len(features) == tile.n_features
        assert (
            sum(feature["properties"]["n_clearings"] for feature in features)
            == tile.n_clearings
        )
        for feature in features:
            for lon, lat in feature["geometry"]["coordinates"][0][0]:
                x = (lon + 180) / 360 * 2**tile.zoom
                y = (
                    0.5 - math.atanh(math.sin(math.radians(lat))) / math.tau
                ) * 2**tile.zoom
                assert (x - tile.tile_x, y - tile.tile_y) == pytest.approx(
                    (0.5, 0.5), abs=0.500001
                )


def test_small_geometries_are_aggregated_into_dots_only_when_enabled(spark, world):
    with_dots, without_dots = (
        collect_rows(maps.export_map_tiles(spark, world.dir, [4], n)) for n in (2, 0)
    )
    assert total(with_dots, "n_clearings") == total(without_dots, "n_clearings")
    assert (
        total(with_dots, "n_features")
        < 0.9 * len(world.clearings)
        < total(without_dots, "n_features")
    )


def test_size_class_totals(spark, world):
    limits = {"small": 1e-6, "medium": 1e-5, "large": 1e-4, "vast": math.inf}
    classified = [
        with_fields(
            c, size=next(name for name, limit in limits.items() if c.area < limit)
        )
        for c in world.clearings
    ]
    clearings_by_unit = group(classified, "biome", "map_year")
    expected = [
        (
            *key,
            len(clearings),
            total(clearings),
            total(clearings) / total(clearings_by_unit[key[:2]]),
        )
        + (sum(c.ground.perimeter for c in clearings),)
        for key, clearings in group(classified, "biome", "map_year", "size").items()
    ]
    assert_rows(sizes.size_class_totals(spark, world.dir), expected)


def test_size_quantiles(spark, world):
    clearings_by_unit = group(world.clearings, "biome", "map_year")
    rows = collect_rows(sizes.size_quantiles(spark, world.dir))
    assert len(rows) == len(clearings_by_unit)
    for row in rows:
        areas = sorted(c.area for c in clearings_by_unit[row.biome, row.map_year])
        n = len(areas)
        assert (row.n_clearings, row.max_deg2) == (n, close_to(areas[-1]))
        for quantile, estimate in [
            (0.5, row.p50_deg2),
            (0.9, row.p90_deg2),
            (0.99, row.p99_deg2),
        ]:
            lower_bound = areas[max(math.floor((quantile - 0.005) * n), 1) - 1]
            upper_bound = areas[min(math.ceil((quantile + 0.005) * n), n - 1)]
            assert lower_bound * (1 - 1e-6) <= estimate <= upper_bound * (1 + 1e-6)
