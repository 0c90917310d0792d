"""DataFrame assertion helpers that tolerate floating-point differences from summation order."""

from __future__ import annotations

from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from landledger.operators import documents
from landledger.operators.dimensions import Dimensions


def collect_rows(df):
    """Collect rows as namespace objects with timezone-aware timestamps."""
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    """Assert rows match in any order. ``expected`` is one or more tuples/dicts in column order."""
    expected = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in expected
    ]
    actual = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert expected, "the test's input exercises nothing"
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_site_is_current(site, store):
    """Assert that the published data files match the fact table."""
    published_df = site.read("data")
    expected_df = documents.data(Dimensions(store)).select(*published_df.columns)
    assert_rows(published_df, expected_df.toArrow().to_pylist())


def close_to(value):
    return pytest.approx(value, rel=1e-7, abs=1e-14)


def explain_plan(df, capsys, mode="simple"):
    df.explain(mode=mode)
    return capsys.readouterr().out


@contextmanager
def temporary_conf(spark, options):
    """Set Spark session options and restore their previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value):
    return close_to(value) if isinstance(value, float) else value
