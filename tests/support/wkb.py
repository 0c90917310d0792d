"""A minimal WKB encoder and decoder, kept independent of the code under test."""

from __future__ import annotations

import io
import struct
from itertools import pairwise

SRID_FLAG, Z_FLAG = 0x20000000, 0x80000000


def ring(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]


def close_ring(*points):
    return [*points, points[0]]


def point(x, y):
    return _encode_header(1) + struct.pack("<2d", x, y)


def linestring(*points):
    return _encode_header(2) + _encode_points(points)


def polygon(*rings, order="<", flags=0):
    body = b"".join(_encode_points(points, order) for points in rings)
    return (
        _encode_header(3 | flags, order) + struct.pack(order + "I", len(rings)) + body
    )


def multipolygon(*polygons, srid=None, order="<", flags=0):
    """Encode a MultiPolygon. Each polygon is a list of rings, exterior ring first."""
    body = b"".join(polygon(*rings, order=order, flags=flags) for rings in polygons)
    return (
        _encode_header(6 | flags, order, srid)
        + struct.pack(order + "I", len(polygons))
        + body
    )


def geometry_collection(*members, srid=None):
    return (
        _encode_header(7, srid=srid)
        + struct.pack("<I", len(members))
        + b"".join(members)
    )


def box(*bounds, **options):
    return multipolygon([ring(*bounds)], **options)


def read_polygons(wkb):
    """Decode a 2D little-endian MultiPolygon without an SRID into a list of rings per polygon."""
    stream = io.BytesIO(wkb)

    def unpack(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_range(geom_type=None):
        assert geom_type is None or unpack("<BI") == (1, geom_type)
        return range(unpack("<I")[0])

    return [
        [[unpack("<2d") for _ in read_range()] for _ in read_range(3)]
        for _ in read_range(6)
    ]


def signed_area(points):
    """Return the signed area of a ring, positive if it is counterclockwise."""
    x0, y0 = points[0]
    return (
        sum(
            (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
            for (x1, y1), (x2, y2) in pairwise(points)
        )
        / 2
    )


def area(wkb):
    return sum(
        abs(signed_area(exterior)) - sum(abs(signed_area(hole)) for hole in holes)
        for exterior, *holes in read_polygons(wkb)
    )


def _encode_header(geom_type, order="<", srid=None):
    if srid is None:
        return struct.pack(order + "BI", order == "<", geom_type)
    return struct.pack(order + "BII", order == "<", geom_type | SRID_FLAG, srid)


def _encode_points(points, order="<"):
    body = b"".join(struct.pack(f"{order}{len(coords)}d", *coords) for coords in points)
    return struct.pack(order + "I", len(points)) + body
