from __future__ import annotations

import pytest

from tallyhouse.session import create_local_dataframe, start_session
from tallyhouse.sources.tables import TABLES
from tallyhouse.storage.scratch import ScratchDir
from tallyhouse.storage.warehouse import Warehouse
from tests.awkward_data import build_edge_case_tables
from tests.support import data_dir, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            # Keep even tiny inputs in several partitions to exercise cross-partition logic.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Some tests simulate shuffle output loss far more often than it would occur on a cluster.
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, given a schema or the name of a known table."""

    def create_df(schema, *rows):
        return create_local_dataframe(
            spark, rows, TABLES[schema].schema if schema in TABLES else schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_folders(spark, tmp_path_factory):
    """Return the paths of the smallest supplied dataset, a synthetic edge-case dataset and an empty dataset."""
    return {
        "supplied": data_dir("sf0.001"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["supplied", "awkward", "empty"])
def folder(request, data_folders):
    return data_folders[request.param]
