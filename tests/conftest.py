from __future__ import annotations

import os
from pathlib import Path

import pytest

from landledger import session, settings
from landledger.sources.store import Store
from tests.support import made_up
from tests.support.compare import temporary_conf
from tests.support.world import World


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return session.start(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Hadoop spawns a chmod process for each local file that it writes.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone so that code relying on the session time zone fails.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )


@pytest.fixture(scope="session")
def world(tmp_path_factory):
    country = made_up.SyntheticCountry()
    data_dir = tmp_path_factory.mktemp("country")
    for name, rows in country.tables.items():
        made_up.write_table(data_dir / f"{name}.parquet", name, rows)
    return World(data_dir, country.footprints)


@pytest.fixture
def store(spark, world):
    """Return an empty store backed by the synthetic country's inputs and periods."""
    return Store(spark, world.dir).branch(copy=["periods"])


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the generated sample stores sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample stores")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small inputs: no broadcasts, salted keys, split cells."""
    conf_overrides = {
        settings.BROADCAST_BYTES.key: 0,
        settings.HOT_KEY_ROWS.key: 3,
        settings.DISSOLVE_CELL_BYTES.key: 500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_conf(spark, conf_overrides):
        yield
