"""Helpers for source year labels, period end dates and piece ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    make_date,
    regexp_extract,
    substring,
    substring_index,
    translate,
)

from landledger.conventions import PERIOD_END_DAY, PERIOD_END_MONTH

YEAR_PREFIX = "d"


def is_year_label(label: Column) -> Column:
    """Check whether ``label`` is exactly ``d`` followed by four ASCII digits.

    The separate prefix check can be pushed down to the scan.
    """
    return label.startswith(YEAR_PREFIX) & label.rlike(rf"\A{YEAR_PREFIX}[0-9]{{4}}\z")


def parse_year_label(label: Column) -> Column:
    """Extract the year from a year label."""
    return substring(label, len(YEAR_PREFIX) + 1, 4).try_cast("int")


def format_year_label(year: int) -> str:
    return f"{YEAR_PREFIX}{year:04d}"


def normalize_label(label: Column) -> Column:
    """Fix common typos in ``label``: surrounding whitespace and an uppercase prefix."""
    return translate(btrim(label, lit(" \t\n\v\f\r")), YEAR_PREFIX.upper(), YEAR_PREFIX)


def period_end(year: Column) -> Column:
    """Return the end date of the reporting period for ``year``."""
    return make_date(year, lit(PERIOD_END_MONTH), lit(PERIOD_END_DAY))


def piece_id(polygon_no: Column, biome: Column, piece_no: Column) -> Column:
    """Build a piece id of the form ``<polygon number>_<biome>#<piece number>``.

    The id is deterministic, so an overlay rerun can detect facts it has already written. It
    includes the biome because two biomes can share a dataset, and therefore a period.
    """
    return concat(polygon_no, lit("_"), biome, lit("#"), piece_no)


def is_first_piece(id_col: Column) -> Column:
    """Check whether a ``piece_id`` refers to piece 0, which every polygon with pieces has."""
    return id_col.endswith("#0")


def polygon_number(id_col: Column) -> Column:
    """Extract the text before a piece id's first underscore. Also works for other loaders' ids."""
    return substring_index(id_col, "_", 1)


def piece_biome(id_col: Column) -> Column:
    """Extract the biome from a ``piece_id``. Returns an empty string for other loaders' ids."""
    return regexp_extract(id_col, r"(?s)_(.*)#[0-9]+\z", 1)
