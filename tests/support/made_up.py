"""A small synthetic country with every kind of data quality issue, including corrupt geometries.

Geometries are built from rectangles on a power-of-two grid, so areas and adjacency are exact.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from itertools import count, pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq

from landledger.sources.store import LAYOUTS
from tests.support import wkb
from tests.support.regions import Region

PIXEL = 1 / 4096
YEARS = (2014, 2020, 2021, 2022, 2023)
BIOMES = {"north": 1, "dry_south": 2, "twin": 3, "nameless": 9}

# Clearings cluster on borders and corners, in a hole, at sea and on a map window's edge.
CLUSTER_CENTRES = [
    (-57, 0.5),
    (-57.4375, 0),
    (-57.75, 1),
    (-57.625, 0.75),
    (-56.5, 0.25),
    (-56, 1.25),
    (-56.25, -0.25),
    (-50, -9),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def write_table(path, name, rows):
    """Write tuples to Parquet using table ``name``'s schema, omitting missing trailing columns."""
    columns = list(LAYOUTS[name].columns.items())[: len(rows[0]) if rows else None]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class SyntheticCountry:
    """``tables`` holds each table's rows; ``footprints`` maps conforming WKB to its Region."""

    def __init__(self, seed=7):
        self._random = random.Random(seed)
        self.footprints = {wkb.multipolygon(): Region()}
        self.tables = _make_dimension_rows()
        self._add_zones()
        self.tables["source_polygons"] = self._source_polygons()
        self.tables["features"] = self._features()

    def _shape(self, *boxes, hole=None, **options):
        polygons = [[wkb.ring(*box)] for box in boxes]
        footprint = Region()
        for box in boxes:
            footprint |= Region(box)
        if hole:
            polygons[0].append(wkb.ring(*hole))
            footprint -= Region(hole)
        return self._known(wkb.multipolygon(*polygons, **options), footprint)

    def _known(self, geom, footprint):
        self.footprints[geom] = footprint
        return geom

    def _plot(self, x, y, spread=24):
        left, bottom = (self._random.randrange(-spread, spread, 4) for _ in range(2))
        width, height = (self._random.choice([2, 4, 4, 8, 8, 12, 16]) for _ in range(2))
        return _pixel_bbox(x, y, left, bottom, left + width, bottom + height)

    def _add_zones(self):
        make_shape = self._shape
        states = [
            make_shape((x, y, x + 1, y + 1))
            for x, y in product((-58, -57), (-0.5, 0.5))
        ]
        cells = product(pairwise([-58, -57.4375, -57, -56]), pairwise([0, 0.5, 1.5]))
        enclave = (-56.25, -0.375, -56.125, -0.25)
        districts = [make_shape((x0, y0, x1, y1)) for (x0, x1), (y0, y1) in cells] + [
            make_shape((-58, -0.5, -57.4375 - 4 * PIXEL, 0)),
            make_shape((-57.4375, -0.5, -56, 4 * PIXEL), hole=enclave),
            make_shape(enclave),
            None,
            wkb.multipolygon(),
        ]
        reserves = [
            make_shape((-57.75, 0.5, -57.25, 1), hole=(-57.625, 0.625, -57.5, 0.875)),
            make_shape((-57.875, 0.875, -57.75 + 8 * PIXEL, 1.125)),
            make_shape((-56.5, 0.125, -56.375, 0.375)),
            make_shape((-56.5, 0.125, -56.375, 0.375), order=">"),
            make_shape(
                (-56.1875, -0.3125, -56.125, -0.125),
                (-56.15625, -0.25, -56.0625, -0.0625),
            ),
            make_shape((-41, 4, -40, 5)),
        ]
        territories = [
            make_shape(
                (-56.75, 0, -56.5 + 4 * PIXEL, 0.25), (-56.75, 0.25, -56.625, 0.375)
            ),
            make_shape((-57.125, 0.375, -57, 0.5), (-56.875, 0.625, -56.75, 0.75)),
        ]
        layer_geoms = [
            (layer, geom)
            for layer, zones in enumerate([states, districts, reserves, territories], 1)
            for geom in zones
        ]
        names = [None, "", ' "Quoted"\\\n', "São João", "Twice", "Twice"]
        zones = [
            (gid, names[gid % 6], geom)
            for gid, (_, geom) in enumerate(layer_geoms, 100)
        ]
        zones.append((199, "in no layer", make_shape((-57.125, 0.25, -56.875, 0.75))))
        pairs = [(layer, gid) for gid, (layer, _) in enumerate(layer_geoms, 100)]
        pairs += [(2, 104), (4, 115), (None, 101), (2, 999), (1, None)]
        links = [(link_id, *pair) for link_id, pair in enumerate(pairs, 500)]
        registrations = [
            (dataset_id, link_id)
            for dataset_id in (1, 2)
            for link_id, *_ in links
            if (dataset_id, link_id) != (2, 507)
        ]
        registrations += [
            (1, 500),
            (1, 100),
            (77, 500),
            (None, 501),
            (1, None),
            (6, 500),
        ]
        self.tables |= {
            "loinames": zones,
            "loi_loinames": links,
            "data_loi_loinames": [
                (key, *pair) for key, pair in enumerate(registrations, 1000)
            ],
        }

    def _source_polygons(self):
        choice = self._random.choice
        make_shape = self._shape
        rows = [
            (
                choice(["north"] * 5 + list(BIOMES)),
                f"d{choice(YEARS)}",
                make_shape(self._plot(*centre)),
            )
            for centre in CLUSTER_CENTRES
            for _ in range(26)
        ]
        rows += [
            ("dry_south", f"d{choice(YEARS)}", make_shape(self._plot(*c)))
            for c in CLUSTER_CENTRES * 6
        ]
        square = _pixel_bbox(-57, 0.5, -4, -4, 4, 4)
        corners = wkb.ring(*square)
        spike = _pixel_bbox(-57, 0.5, 4, 4, 400, 400)[2:]
        equivalent_ring = wkb.close_ring(
            corners[2], corners[1], (-57, square[1]), corners[0], corners[3]
        )
        duplicates = [
            make_shape(square),
            make_shape(square, srid=4674, order=">"),
            self._known(wkb.multipolygon([equivalent_ring]), Region(square)),
            self._known(
                wkb.multipolygon([[*corners[:3], spike, *corners[2:]]]), Region(square)
            ),
        ]
        collapsed = self._known(
            wkb.multipolygon([wkb.close_ring((0, 0), (1, 1), (2, 2))]), Region()
        )
        rows += [
            ("north", "d2020", geom)
            for geom in [*duplicates, None, wkb.multipolygon(), collapsed]
        ]
        large_geom = make_shape(
            (-57.625, 0.25, -56.5, 0.75 + 4 * PIXEL),
            hole=(-57.25, 0.375, -56.75, 0.625),
        )
        collection = wkb.geometry_collection(
            wkb.point(1, 2), wkb.linestring((0, 0), (1, 1)), duplicates[0]
        )
        rows += [
            ("north", "d2021", duplicates[0]),
            ("dry_south", "d2020", duplicates[1]),
            (
                "north",
                "d2021",
                self._staircase(-57.4375 - 80 * PIXEL, -40 * PIXEL, 150),
            ),
            ("north", "d2014", large_geom),
            (
                "north",
                "d2022",
                make_shape(
                    self._plot(-56, 1.25), _pixel_bbox(-56, 1.25, -20, -20, 20, 0)
                ),
            ),
            ("dry_south", "d2021", wkb.box(*square, srid=4326)),
            ("dry_south", "d2021", wkb.box(*square)[:-7]),
            ("dry_south", "d2021", wkb.polygon(corners)),
            ("north", "water", collection),
        ]
        invalid_labels = [
            None,
            "",
            "D2020",
            " d2020",
            "d2020\n",
            "d２０２０",
            "r2020",
            "d20",
            'a "b",\r\n\\N',
        ]
        rows += [("north", label, duplicates[0]) for label in invalid_labels]
        self._random.shuffle(rows)
        uids = {biome: count(1, 30_011) for biome in BIOMES}
        return [
            (next(uids[b]), b, label, geom, self._published(label))
            for b, label, geom in rows
        ]

    def _published(self, label):
        year = next((year for year in YEARS if label == f"d{year}"), 2020)
        hours = self._random.choice(
            [0, 6, 12, 17, 30, 42, 2000, 12_000, 1 if year == 2022 else None]
        )
        return None if hours is None else utc(year, 11, 1) + timedelta(hours=hours)

    def _staircase(self, x, y, n_steps):
        boxes = [
            _pixel_bbox(x, y, 0, step, n_steps - step, step + 1)
            for step in range(n_steps)
        ]
        vertices = [
            corner for box in boxes for corner in [(box[2], box[1]), (box[2], box[3])]
        ]
        return self._known(
            wkb.multipolygon([wkb.close_ring((x, y), *vertices, (x, boxes[-1][3]))]),
            Region(*boxes),
        )

    def _features(self):
        choice = self._random.choice
        registrations = [
            row for row in self.tables["data_loi_loinames"] if row[1] in (1, 2)
        ]
        rows = []
        for _ in range(420):
            zone_id, dataset_id, _ = choice(registrations + registrations[:4] * 6)
            period_id = choice(
                [row[0] for row in self.tables["periods"] if row[1] == dataset_id]
            )
            geom = self._shape(self._plot(*choice(CLUSTER_CENTRES[:3]), spread=12))
            piece_id = (
                f"{self._random.randrange(6)}_{choice('ab')}{choice([period_id, 0])}"
            )
            created_at = utc(choice([2013, 2018, 2021, 2023]), 12, 1, 0, 0, 0, 123456)
            rows.append(
                (
                    period_id,
                    zone_id,
                    dataset_id * 10 + choice([1, 1, 1, 2]),
                    created_at,
                    piece_id,
                    geom,
                )
            )
        unusable_geoms = [wkb.multipolygon(), wkb.linestring((0, 0), (1, 1)), b"\x01"]
        faults = [
            (0, None),
            (0, 999),
            (0, 21),
            (1, 5),
            (2, None),
            (2, 99),
            (2, 21),
            (4, "7"),
        ]
        faults += [
            (3, utc(2024, 1, 1)),
            (4, "3_z"),
            *[(5, geom) for geom in unusable_geoms],
        ]
        for column_index, value in faults * 3:
            row = choice(rows[:420])
            rows.append((*row[:column_index], value, *row[column_index + 1 :]))
        return rows + self._random.sample(rows, 25)


def _pixel_bbox(x, y, left, bottom, right, top):
    return x + left * PIXEL, y + bottom * PIXEL, x + right * PIXEL, y + top * PIXEL


def _make_dimension_rows():
    def period_end(year):
        return date(year, 7, 31)

    return {
        "datasets": [
            (1, "CANOPY NORTH"),
            (2, "Canopy Dry South"),
            (3, "CANOPY TWIN"),
            (4, "canopy twin"),
            (5, "CANOPY NORTH "),
            (6, None),
        ],
        "periods": [
            (11, 1, period_end(2013), period_end(2014)),
            (12, 1, period_end(2014), period_end(2020)),
            (13, 1, date(2020, 8, 1), period_end(2021)),
            (14, 1, period_end(2021), period_end(2022)),
            (15, 1, period_end(2021), None),
            (21, 2, None, period_end(2020)),
            (22, 2, period_end(2022), period_end(2021)),
            (23, 2, period_end(2021), period_end(2022)),
            (24, 2, period_end(2020), period_end(2022)),
            (31, 3, period_end(2019), period_end(2020)),
            (90, None, period_end(2019), period_end(2020)),
        ],
        "classes": [(1, "deforestation"), (2, "Deforestation"), (3, None)],
        "data_class": [
            (11, 1, 1),
            (12, 1, 2),
            (21, 2, 1),
            (22, 2, 3),
            (23, 2, 8),
            (91, None, 1),
        ],
        "data_filter": [
            (1, 1, "all", None),
            (2, 1, 'área ≥ "5"', 5e-6),
            (3, 2, None, 0.0),
            (4, 2, "tiny", 1.25e-300),
            (5, 77, "all", None),
        ],
        "run_requests": _make_requests(),
        "run_control": [
            ("ingest", "north", 2020, "a", 5, "success", utc(2020, 11, 2)),
            ("ingest", "north", 2020, "a", 5, "success", utc(2020, 11, 2)),
            ("ingest", "north", 2020, "b", 5, "failed", utc(2024, 1, 1)),
            ("ingest", "north", 2021, None, 5, "success", utc(2024, 1, 1)),
            ("ingest", "north", 2021, "c", 5, "success", utc(2024, 1, 1)),
            ("ingest", "north", 2001, None, 5, "success", utc(2002, 1, 1)),
            ("ingest", "twin", 2020, "t", 5, "success", utc(2024, 1, 1)),
            ("ingest", None, 2020, "x", None, "success", utc(2024, 1, 1)),
            ("overlay", "north", 2020, "a", 5, "success", utc(2020, 11, 3)),
            ("overlay", "north", 2021, None, 5, "success", utc(2024, 1, 2)),
            ("overlay", "north", 2001, None, 5, "success", utc(2002, 1, 2)),
            ("publish", "north", None, None, 5, "success", utc(2022, 1, 1)),
            ("publish", "north", None, None, 0, "skipped", utc(2025, 1, 1)),
            ("publish", "dry%", None, None, 5, "success", utc(2024, 1, 1)),
            ("publish", "twin", None, None, 5, "success", utc(2024, 1, 1)),
        ],
    }


def _make_requests():
    locations = dict.fromkeys(
        ["view_name", "consolidated_data", "db_name", "table_name"], "x"
    )
    payloads = [
        (
            "'north, dry_south,\ttwin,,north,North,nameless'",
            json.dumps(
                {
                    b: {"year": year, "id_data": str(d), **locations}
                    for b, d in BIOMES.items()
                }
            ),
            json.dumps(
                {
                    b: {"years": [str(year)], "lois": [1, 2, 3, 4 + year % 2]}
                    for b in BIOMES
                }
            ),
        )
        for year in (*YEARS, 2025)
    ]
    payloads += [
        (None, "{}", "{}"),
        ("north", '{"north": {"year": 2020, "id_da', None),
        (
            "north,twin",
            '{"north": {"year": "next", "db_name": ""}}',
            '{"north": {"years": []}}',
        ),
    ]
    return [
        (request_id, utc(2025, 1, request_id), *payload)
        for request_id, payload in enumerate(payloads, 1)
    ]
