"""Exact geometry operations for shapes made of axis-aligned rectangles."""

from __future__ import annotations

import math
from itertools import combinations, product


class Region:
    """The closed union of non-overlapping rectangles ``(xmin, ymin, xmax, ymax)``."""

    def __init__(self, *rectangles):
        self.rectangles = [r for r in rectangles if r[0] < r[2] and r[1] < r[3]]
        self.area = sum(map(_area, self.rectangles))
        coords = list(zip(*self.rectangles))
        self.box = (
            (min(coords[0]), min(coords[1]), max(coords[2]), max(coords[3]))
            if coords
            else None
        )

    def __and__(self, other):
        return Region(*self._commons(other))

    def __sub__(self, other):
        remainder = self
        for cutout in other.rectangles:
            remainder = Region(
                *[
                    part
                    for rect in remainder.rectangles
                    for part in _rect_difference(rect, cutout)
                ]
            )
        return remainder

    def __or__(self, other):
        return Region(*self.rectangles, *(other - self).rectangles)

    def distance(self, other):
        gaps = [
            (max(r[0] - r[2], 0), max(r[1] - r[3], 0)) for r in self._commons(other)
        ]
        return min(math.hypot(*gap) for gap in gaps)

    def meets(self, other):
        return self.distance(other) == 0

    def lies_in(self, other):
        return (self - other).area == 0

    def shared_border(self, other):
        """Return the length of the boundary shared by two non-overlapping regions."""
        return sum(map(_line_length, self._commons(other)))

    @property
    def perimeter(self):
        shared_length = sum(
            _line_length(_rect_intersection(a, b))
            for a, b in combinations(self.rectangles, 2)
        )
        return 2 * (sum(map(_line_length, self.rectangles)) - shared_length)

    @property
    def centroid(self):
        return tuple(
            sum(_area(r) * (r[axis] + r[axis + 2]) / 2 for r in self.rectangles)
            / self.area
            for axis in (0, 1)
        )

    def _commons(self, other):
        return [
            _rect_intersection(a, b)
            for a, b in product(self.rectangles, other.rectangles)
        ]


def box_distance(a, b):
    """Return the minimum distance between two bounding boxes."""
    return math.hypot(
        max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    )


def _area(r):
    return (r[2] - r[0]) * (r[3] - r[1])


def _rect_intersection(a, b):
    return max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), min(a[3], b[3])


def _line_length(r):
    return r[2] - r[0] + r[3] - r[1] if r[0] <= r[2] and r[1] <= r[3] else 0


def _rect_difference(rect, cutout):
    left, bottom, right, top = _rect_intersection(rect, cutout)
    if left >= right or bottom >= top:
        return [rect]
    xmin, ymin, xmax, ymax = rect
    return [
        (xmin, ymin, left, ymax),
        (right, ymin, xmax, ymax),
        (left, ymin, right, bottom),
        (left, top, right, ymax),
    ]
